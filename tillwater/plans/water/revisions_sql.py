"""DuckDB SQL queries for water panel revisions."""

from tillwater.functions.parsing_sql import AT_RISK
from tillwater.schemas import WATER_MEASURES

KEYED_REVISIONS = """
SELECT DISTINCT * FROM water_revisions WHERE country IS NOT NULL AND report_year IS NOT NULL"""

_LATEST_REVISIONS = f"""
SELECT DISTINCT ON (country, report_year) * FROM ({KEYED_REVISIONS})
ORDER BY issued_at DESC, revision_id DESC"""

_N_CHANGED = " + ".join(
    f"({name} IS DISTINCT FROM lag({name}) OVER versions)::INTEGER"
    for name in WATER_MEASURES
)

WATER_PANEL_UPSERT = f"""
SELECT * FROM water_panel ANTI JOIN ({_LATEST_REVISIONS}) USING (country, report_year)
UNION ALL BY NAME SELECT * EXCLUDE (issued_at) FROM ({_LATEST_REVISIONS})"""

WATER_REVISION_HISTORY = f"""
SELECT revision_id, country, report_year, row_number() OVER versions::INTEGER AS version_no,
    issued_at AS valid_from, lead(issued_at) OVER versions AS valid_to, total_consumption,
    CASE WHEN version_no > 1 THEN {_N_CHANGED} END AS n_changed
FROM ({KEYED_REVISIONS})
WINDOW versions AS (PARTITION BY country, report_year ORDER BY issued_at, revision_id)"""

WATER_YEARLY_VINTAGES = f"""
WITH issued AS (SELECT *, date_trunc('month', issued_at)::DATE AS month FROM ({KEYED_REVISIONS})),
vintages AS (
    SELECT report_year, month AS month_issued, count(DISTINCT country) AS n_revised
    FROM issued GROUP BY ALL
    UNION SELECT report_year, NULL, 0 FROM water_panel WHERE report_year IS NOT NULL),
winners AS (
    SELECT DISTINCT ON (month_issued, country, report_year) *
    FROM vintages JOIN issued USING (report_year) WHERE month <= month_issued
    ORDER BY issued_at DESC, revision_id DESC),
untouched AS (
    FROM vintages JOIN water_panel USING (report_year)
    ANTI JOIN winners USING (month_issued, country, report_year))
SELECT report_year, month_issued, n_revised,
    coalesce(sum(total_consumption), 0) AS total_consumption
FROM (FROM winners UNION ALL BY NAME FROM untouched) GROUP BY ALL"""

WATER_REVISION_RISK_CHANGES = f"""
WITH old AS (
    SELECT country, report_year, count(*) FILTER {AT_RISK} > 0 AS was
    FROM water_panel GROUP BY country, report_year)
SELECT country, report_year,
    CASE WHEN {AT_RISK} AND was IS NULL THEN 'new_key' WHEN {AT_RISK} AND NOT was THEN 'added'
        WHEN {AT_RISK} IS NOT TRUE AND was THEN 'removed' END AS change_kind,
    revision_id
FROM ({_LATEST_REVISIONS}) LEFT JOIN old USING (country, report_year) WHERE change_kind IS NOT NULL"""
