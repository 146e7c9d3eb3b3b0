"""DuckDB SQL queries for the water panel quality checks."""

from tillwater.functions.parsing_sql import round_half_up_sql
from tillwater.schemas import WATER_MEASURES

_SECTOR_SHARE_SUM = round_half_up_sql("agri_use + industrial_use + household_use", 2)

_RULES = {
    "missing_key": "WHERE country IS NULL OR report_year IS NULL",
    "year_out_of_range": "WHERE report_year NOT BETWEEN 2000 AND 2024",
    "missing_measure": "WHERE "
    + " OR ".join(f"{name} IS NULL" for name in WATER_MEASURES),
    "negative_measure": "WHERE "
    + " OR ".join(f"{name} < 0" for name in WATER_MEASURES),
    "share_over_100": "WHERE agri_use > 100 OR industrial_use > 100 OR household_use > 100",
    "shares_dont_add_up": f"WHERE {_SECTOR_SHARE_SUM} NOT BETWEEN 99 AND 101",
    "repeated_key": """WHERE country IS NOT NULL AND report_year IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY country, report_year) > 1""",
}

WATER_QUALITY_VIOLATIONS = " UNION ALL ".join(
    f"(SELECT country, report_year, '{name}' AS rule_name FROM water_panel {filter_clause})"
    for name, filter_clause in _RULES.items()
)

WATER_PANEL_COVERAGE = """
WITH years AS (
    SELECT country, report_year, count(*) AS n FROM water_panel
    WHERE country IS NOT NULL AND report_year BETWEEN 2000 AND 2024 GROUP BY ALL),
countries AS (
    SELECT country, sum(n)::BIGINT AS n_rows, count(*)::INTEGER AS n_years,
        min(report_year) AS first_year, max(report_year) AS last_year,
        count(*) FILTER (n > 1)::INTEGER AS n_repeated_years, list(report_year) AS reported
    FROM years GROUP BY country)
SELECT * EXCLUDE (reported),
    coalesce(array_to_string(
        list_filter(range(2000, 2025), lambda y: NOT list_contains(reported, y)), ','), '')
        AS missing_years
FROM countries"""
