"""Strict and lenient parsing of raw purchase lines in DuckDB SQL."""

from tillwater.functions.parsing_sql import (
    NOT_BLANK,
    date,
    number,
    split_quoted_fields_sql,
    trim_sql,
)

STRICT_FIELDS = f"""
SELECT *, string_split({trim_sql("line_text")}, chr(9)) AS fields,
    CASE WHEN {NOT_BLANK} THEN len(fields) ELSE 0 END::INTEGER AS n_fields
FROM purchase_lines"""

_STRICT_AMOUNT = number("fields[5]", allow_non_finite=True)

PURCHASE_LINES_PARSE_STRICT = f"""
SELECT line_id, fields[4] AS categorie, {_STRICT_AMOUNT} AS montant
FROM ({STRICT_FIELDS}) WHERE n_fields >= 6 AND montant IS NOT NULL"""

PURCHASE_LINES_QUARANTINE = f"""
SELECT line_id, source_file, line_no, line_text, n_fields,
    CASE WHEN n_fields = 0 THEN 'blank' WHEN n_fields < 6 THEN 'too_few_fields'
        WHEN {_STRICT_AMOUNT} IS NULL THEN 'bad_amount' END AS reason
FROM ({STRICT_FIELDS}) WHERE reason IS NOT NULL"""

PURCHASES_LOAD = f"""
SELECT line_id, {date("fields[1]")} AS date_achat, fields[2] AS heure, fields[3] AS ville,
    fields[4] AS categorie, {number("fields[5]")} AS montant, fields[6] AS paiement
FROM (SELECT line_id, {split_quoted_fields_sql(chr(9))} AS fields FROM purchase_lines WHERE {NOT_BLANK})"""
