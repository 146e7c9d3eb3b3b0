"""DuckDB SQL queries for loading and auditing raw water lines."""

from tillwater.functions.parsing_sql import (
    NOT_BLANK,
    parse_integer_sql,
    number,
    split_quoted_fields_sql,
)
from tillwater.schemas import WATER_HEADERS, WATER_MEASURES

_FIELDS = f"""
SELECT *, {split_quoted_fields_sql(",")} AS fields, line_no <> 1 AND {NOT_BLANK} AS is_row FROM water_lines"""

_MEASURES = ", ".join(
    f"{number(f'fields[{position}]')} AS {name}"
    for position, name in enumerate(WATER_MEASURES, 3)
)

_N_MATCHING_HEADERS = " + ".join(
    f"count(*) FILTER (line_no = 1 AND fields[{position}] = '{header}')"
    for position, header in enumerate(WATER_HEADERS, start=1)
)

WATER_LOAD = f"""
SELECT line_id, fields[1] AS country, {parse_integer_sql("fields[2]")} AS report_year, {_MEASURES}
FROM ({_FIELDS}) WHERE is_row"""

WATER_FILE_AUDIT = f"""
SELECT source_file, (9 - ({_N_MATCHING_HEADERS}))::INTEGER AS n_wrong_names,
    count(*) FILTER (line_no <> 1 AND NOT is_row) AS n_blank,
    count(*) FILTER (is_row) AS n_rows,
    count(*) FILTER (is_row AND len(fields) < 9) AS n_short,
    count(*) FILTER (is_row AND len(fields) > 9) AS n_long,
    count(*) FILTER (is_row AND fields[1] = 'Country' AND fields[2] = 'Year') AS n_repeated_headers
FROM ({_FIELDS}) GROUP BY source_file"""
