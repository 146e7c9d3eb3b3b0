"""DuckDB SQL queries for the water report."""

from tillwater.functions.parsing_sql import AT_RISK, round_half_up_sql
from tillwater.plans.water.lines_sql import WATER_LOAD

ORDER_BY_CONSUMPTION_DESC = (
    "ORDER BY mean_consumption DESC NULLS LAST, country NULLS FIRST"
)

COUNTRY_MEANS = f"""
SELECT country, {round_half_up_sql("avg(total_consumption)", 3)} AS mean_consumption,
    count(report_year) AS n_years
FROM water_panel GROUP BY country"""

WATER_TOP_CONSUMERS = f"{COUNTRY_MEANS} {ORDER_BY_CONSUMPTION_DESC} LIMIT 10"

WATER_YEARLY_EVOLUTION = f"""
SELECT report_year, {round_half_up_sql("sum(total_consumption)", 2)} AS total_consumption,
    {round_half_up_sql("avg(per_capita)", 1)} AS mean_per_capita, count(country) AS n_countries
FROM water_panel GROUP BY report_year"""

WATER_RISK_LIST = f"""
SELECT country, report_year, {round_half_up_sql("total_consumption", 3)} AS total_consumption,
    {round_half_up_sql("groundwater_depletion", 2)} AS groundwater_depletion,
    {round_half_up_sql("agri_use", 1)} AS agri_use, {round_half_up_sql("rainfall", 1)} AS rainfall
FROM water_panel WHERE {AT_RISK}"""

WATER_REPORT = f"""
WITH water_panel AS ({WATER_LOAD})
SELECT dataset, country, report_year, consumption, per_capita, n, depletion, agri_use, rainfall
FROM (
    SELECT 'top10_consommateurs' AS dataset, *
    FROM ({WATER_TOP_CONSUMERS}) AS t(country, consumption, n)
    UNION ALL BY NAME
    SELECT 'evolution_annuelle' AS dataset, *
    FROM ({WATER_YEARLY_EVOLUTION}) AS t(report_year, consumption, per_capita, n)
    UNION ALL BY NAME
    SELECT 'pays_a_risque' AS dataset, *
    FROM ({WATER_RISK_LIST}) AS t(country, report_year, consumption, depletion))"""

DATASET_SIZES = f"""
SELECT 'top10_consommateurs' AS section, count(*) AS n FROM ({WATER_TOP_CONSUMERS})
UNION ALL SELECT 'evolution_annuelle', count(*) FROM ({WATER_YEARLY_EVOLUTION})
UNION ALL SELECT 'pays_a_risque', count(*) FROM ({WATER_RISK_LIST})"""

RISK_COUNT_BY_COUNTRY = (
    f"SELECT country, count(*) AS n FROM ({WATER_RISK_LIST}) GROUP BY 1"
)

RISK_COUNT_BY_YEAR = (
    f"SELECT report_year, count(*) AS n FROM ({WATER_RISK_LIST}) GROUP BY 1"
)

WATER_READBACK_REPORT = f"""
SELECT section, country, report_year, n FROM (
    FROM ({DATASET_SIZES})
    UNION ALL BY NAME SELECT 'risk_by_country' AS section, * FROM ({RISK_COUNT_BY_COUNTRY})
    UNION ALL BY NAME SELECT 'risk_by_year' AS section, * FROM ({RISK_COUNT_BY_YEAR}))"""
