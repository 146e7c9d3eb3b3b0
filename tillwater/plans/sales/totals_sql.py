"""Sales totals per category in DuckDB SQL."""

from tillwater.functions.parsing_sql import exact_sum_sql, normalise_name_sql, total
from tillwater.plans.sales.lines_sql import PURCHASE_LINES_PARSE_STRICT, PURCHASES_LOAD

_SALES_RANK_EXPR = (
    "row_number() OVER (ORDER BY total_ventes DESC NULLS LAST, categorie NULLS FIRST)"
)

STRICT_TOTALS = f"""
SELECT categorie, count(*) AS n_lines,
    floor(100 * {exact_sum_sql("montant")}::DOUBLE + 0.5) / 100 AS total_ventes
FROM ({PURCHASE_LINES_PARSE_STRICT}) GROUP BY categorie"""

LENIENT_TOTALS = f"""
SELECT categorie, count(*) AS n_lines, {total()} AS total_ventes
FROM ({PURCHASES_LOAD}) GROUP BY categorie"""

SALES_TOTAL_STRICT = f"SELECT categorie, total_ventes, {_SALES_RANK_EXPR} AS sales_rank FROM ({STRICT_TOTALS})"

SALES_REPORT = f"SELECT categorie, total_ventes, {_SALES_RANK_EXPR} AS sales_rank FROM ({LENIENT_TOTALS})"

SALES_RERUN_REPLACE = f"""
SELECT categorie, {total()} AS total_ventes
FROM purchases WHERE year(date_achat) = 2024 GROUP BY categorie"""

SALES_STRICT_LENIENT_RECONCILE = f"""
SELECT coalesce(nullif(s.categorie, ''), l.categorie) AS categorie,
    coalesce(s.n_lines, 0) AS strict_lines, coalesce(l.n_lines, 0) AS lenient_lines,
    s.total_ventes AS strict_total, l.total_ventes AS lenient_total,
    round(coalesce(l.total_ventes, 0) - coalesce(s.total_ventes, 0), 2) AS difference
FROM ({STRICT_TOTALS}) s FULL JOIN ({LENIENT_TOTALS}) l
    ON nullif(s.categorie, '') IS NOT DISTINCT FROM l.categorie"""

SALES_TOTAL_NORMALISED = f"""
WITH keyed AS (
    SELECT *, count(*) OVER (PARTITION BY categorie) AS n_spelled,
        {normalise_name_sql("categorie")} AS category_key
    FROM purchases)
SELECT category_key,
    first(categorie ORDER BY n_spelled DESC, categorie) FILTER (category_key IS NOT NULL) AS label,
    count(DISTINCT categorie) AS n_spellings, count(*) AS n_purchases, {total()} AS total_ventes
FROM keyed GROUP BY category_key"""
