"""The stages of the sales jobs in DuckDB SQL."""

from tillwater.functions.parsing_sql import (
    NOT_BLANK,
    round_half_up_sql,
    trim_sql,
    total,
)
from tillwater.plans.sales.lines_sql import (
    PURCHASE_LINES_PARSE_STRICT,
    PURCHASES_LOAD,
    STRICT_FIELDS,
)
from tillwater.plans.sales.totals_sql import LENIENT_TOTALS, STRICT_TOTALS

SCAN_TEXT_LINES = "SELECT line_text FROM purchase_lines"

SCAN_TSV_HEADERLESS = f"SELECT * EXCLUDE (line_id) FROM ({PURCHASES_LOAD})"

TRIM_DROP_BLANK = f"""
SELECT line_id, {trim_sql("line_text")} AS line_text FROM purchase_lines WHERE {NOT_BLANK}"""

SPLIT_FIELDS = f"""
SELECT line_id, unnest(range(n_fields))::INTEGER AS field_no, unnest(fields) AS field_text
FROM ({STRICT_FIELDS}) WHERE n_fields > 0"""

ARITY_FILTER = f"SELECT line_id, n_fields FROM ({STRICT_FIELDS}) WHERE n_fields >= 6"

POSITIONAL_EXTRACT = f"""
SELECT line_id, fields[4] AS categorie, fields[5] AS amount_text
FROM ({STRICT_FIELDS}) WHERE n_fields >= 6"""

PARSE_AMOUNT_NULL_BAD = f"SELECT line_id, categorie, montant FROM ({PURCHASES_LOAD})"

ROUNDING_RULES = f"""
SELECT line_id, montant, {round_half_up_sql("montant", 2)} AS halves_away_from_zero,
    floor(100 * montant + 0.5) / 100 AS halves_upward
FROM ({PURCHASE_LINES_PARSE_STRICT})"""

SALES_TOTAL_LENIENT = LENIENT_TOTALS

SALES_RANKED = f"""
SELECT categorie, {total()} AS total_ventes FROM purchases GROUP BY categorie
ORDER BY total_ventes DESC NULLS LAST, categorie NULLS FIRST"""

SALES_KEY_ORDERED = (
    f"SELECT categorie, total_ventes FROM ({STRICT_TOTALS}) ORDER BY categorie"
)

SINK_KV_TEXT_ROUNDTRIP = (
    f"SELECT categorie, montant FROM ({PURCHASE_LINES_PARSE_STRICT})"
)

SINK_CSV_ROUNDTRIP = PARSE_AMOUNT_NULL_BAD
