"""Audit and repair of raw purchase lines in DuckDB SQL."""

from tillwater.functions.parsing_sql import number, total
from tillwater.plans.sales.lines_sql import (
    PURCHASE_LINES_PARSE_STRICT,
    PURCHASE_LINES_QUARANTINE,
)

PURCHASE_FILE_AUDIT = f"""
SELECT l.source_file, count(*) AS n_lines, count(kept.line_id) AS n_kept,
    count(*) FILTER (reason = 'blank') AS n_blank,
    count(*) FILTER (reason = 'too_few_fields') AS n_too_few_fields,
    count(*) FILTER (reason = 'bad_amount') AS n_bad_amount, {total()} AS total_ventes
FROM purchase_lines l
LEFT JOIN ({PURCHASE_LINES_PARSE_STRICT}) kept ON kept.line_id = l.line_id
LEFT JOIN ({PURCHASE_LINES_QUARANTINE}) rejected ON rejected.line_id = l.line_id
GROUP BY l.source_file"""

PURCHASE_LINES_REPAIR = rf"""
WITH cut AS (
    SELECT line_id,
        CASE WHEN contains(line_text, chr(9)) THEN chr(9)
            WHEN len(string_split(line_text, ';')) = 6 THEN ';'
            WHEN len(string_split(line_text, ',')) = 6 THEN ',' END AS separator,
        split_part(line_text, separator, 4) AS categorie,
        trim(split_part(line_text, separator, 5), ' ') AS amount,
        len(string_split(line_text, separator)) = 6
            AND NOT regexp_matches(split_part(line_text, separator, 6), '^\d') AS is_whole
    FROM ({PURCHASE_LINES_QUARANTINE}) WHERE separator IS NOT NULL)
SELECT line_id,
    CASE WHEN separator <> chr(9) THEN 'other_separator' WHEN amount LIKE '%,%' THEN 'decimal_comma'
        WHEN {number("amount")} IS NULL THEN 'decorated_amount'
        ELSE 'missing_field' END AS repair,
    categorie,
    CASE WHEN regexp_full_match(
            lower(amount), '\p{{Sc}}?-?\d+[.,]\d\d( (eur|euros?|gbp|net|paid|total|ttc|usd))?')
        THEN regexp_replace(replace(amount, ',', '.'), '[^-\d.]', '', 'g')::DOUBLE
        WHEN is_whole THEN {number("amount")} END AS montant
FROM cut WHERE isfinite(montant)"""
