"""DuckDB reference SQL for the input profile."""

from tillwater.schemas import TABLE_SCHEMAS

INPUT_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS column_position,
        {len(TABLE_SCHEMAS[table])} AS n_columns, count(*) AS n_rows, count(*) - count({column}) AS n_null
    FROM {table}"""
    for table in ("purchases", "water_panel")
    for position, column in enumerate(TABLE_SCHEMAS[table].names, start=1)
)
