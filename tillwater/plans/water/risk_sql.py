"""DuckDB SQL queries for the water risk analyses, using brute force where that is clearest."""

from tillwater.functions.parsing_sql import AT_RISK
from tillwater.plans.water.report_sql import WATER_TOP_CONSUMERS

WATER_RISK_BY_COUNTRY = f"""
WITH countries AS (
    SELECT country, count(*) AS n_rows, count(*) FILTER {AT_RISK} AS n_risk,
        n_risk / n_rows AS risk_share, min(report_year) FILTER {AT_RISK} AS first_risk_year,
        max(report_year) FILTER {AT_RISK} AS last_risk_year
    FROM water_panel GROUP BY country)
SELECT *, EXISTS (FROM ({WATER_TOP_CONSUMERS}) t WHERE t.country IS NOT DISTINCT FROM c.country)
    AS is_top_consumer
FROM countries c WHERE n_risk > 0"""

WATER_RISK_BY_YEAR = f"""
SELECT report_year, count(*) AS n_rows, count(*) FILTER {AT_RISK} AS n_risk,
    count(DISTINCT country) FILTER {AT_RISK} AS n_risk_countries,
    coalesce(sum(total_consumption) FILTER {AT_RISK}, 0) AS risk_consumption,
    risk_consumption / nullif(sum(total_consumption), 0) AS consumption_share
FROM water_panel GROUP BY report_year"""

WATER_RISK_STREAKS = f"""
SELECT country, min(report_year) AS first_year, max(report_year) AS last_year,
    last_year - first_year + 1 AS n_years, max(groundwater_depletion) AS peak_depletion
FROM (
    SELECT *, report_year - dense_rank() OVER (PARTITION BY country ORDER BY report_year) AS run
    FROM water_panel WHERE country IS NOT NULL AND report_year IS NOT NULL AND {AT_RISK})
GROUP BY country, run"""

RISK_STATUS = f"""
SELECT country, report_year, bool_or{AT_RISK} AS at_risk FROM water_panel
WHERE country IS NOT NULL
    AND report_year + groundwater_depletion + agri_use + rainfall IS NOT NULL
GROUP BY country, report_year"""

WATER_RISK_TRANSITIONS = f"""
WITH status AS ({RISK_STATUS})
SELECT b.report_year,
    count(*) FILTER (NOT a.at_risk AND b.at_risk) AS n_entered,
    count(*) FILTER (a.at_risk AND NOT b.at_risk) AS n_left,
    count(*) FILTER (a.at_risk AND b.at_risk) AS n_stayed_at_risk,
    count(*) FILTER (NOT a.at_risk AND NOT b.at_risk) AS n_stayed_clear
FROM status a JOIN status b ON a.country = b.country AND a.report_year = b.report_year - 1
GROUP BY b.report_year"""

WATER_RISK_CRITERIA_OVERLAP = """
SELECT report_year, groundwater_depletion > 3 AS high_depletion, agri_use > 50 AS high_agri,
    rainfall < 1000 AS low_rainfall, count(*) AS n_rows, count(DISTINCT country) AS n_countries
FROM water_panel GROUP BY ALL"""

WATER_RISK_THRESHOLD_GRID = """
WITH grid AS (
    SELECT (2 + cell // 25 / 2)::DOUBLE AS depletion_above,
        (40 + cell // 5 % 5 * 5)::INTEGER AS agri_above,
        (600 + cell % 5 * 200)::INTEGER AS rainfall_below
    FROM range(125) AS t(cell))
SELECT grid.*, count(rainfall) AS n_risk, count(DISTINCT country) AS n_countries
FROM grid LEFT JOIN water_panel
    ON groundwater_depletion > depletion_above AND agri_use > agri_above
    AND rainfall < rainfall_below
GROUP BY ALL"""

WATER_RISK_FRONTIER = f"""
WITH cases AS (
    SELECT DISTINCT report_year, country, groundwater_depletion, agri_use, rainfall
    FROM water_panel WHERE country IS NOT NULL AND report_year IS NOT NULL AND {AT_RISK})
FROM cases a WHERE NOT EXISTS (
    FROM cases b
    WHERE b.report_year = a.report_year AND b.groundwater_depletion >= a.groundwater_depletion
        AND b.agri_use >= a.agri_use AND b.rainfall <= a.rainfall
        AND (b.groundwater_depletion > a.groundwater_depletion OR b.agri_use > a.agri_use
            OR b.rainfall < a.rainfall))"""
