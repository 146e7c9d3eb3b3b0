"""DuckDB SQL queries for the adjusted water metrics."""

from tillwater.functions.parsing_sql import normalise_name_sql

_REPORTS = """
SELECT country, report_year, avg(total_consumption) AS consumption FROM water_panel
WHERE country IS NOT NULL AND report_year BETWEEN 2000 AND 2024 AND total_consumption IS NOT NULL"""

_VALID_YEARLY_CONSUMPTION = (
    f"{_REPORTS} AND total_consumption > 0 AND isfinite(total_consumption) GROUP BY ALL"
)

WATER_TOP_CONSUMERS_CLEANED = rf"""
WITH reports AS (
    SELECT DISTINCT regexp_replace({normalise_name_sql("country")}, ' ?\(code \d+\)$', '') AS country_key,
        report_year, total_consumption AS value
    FROM water_panel WHERE report_year BETWEEN 2000 AND 2024 AND value > 0 AND isfinite(value)),
countries AS (
    SELECT country_key, median(consumption) AS usual, count(*) AS n_known
    FROM (SELECT country_key, report_year, avg(value) AS consumption FROM reports GROUP BY ALL)
    GROUP BY ALL)
SELECT country_key, avg(consumption) AS mean_consumption, count(*) AS n_years
FROM (
    SELECT country_key, report_year, avg(value) AS consumption
    FROM reports JOIN countries USING (country_key)
    WHERE n_known < 5 OR value / usual BETWEEN 1 / 3 AND 3 GROUP BY ALL)
GROUP BY country_key ORDER BY mean_consumption DESC, country_key LIMIT 10"""

WATER_LIKE_FOR_LIKE_GROWTH = f"""
WITH years AS ({_VALID_YEARLY_CONSUMPTION})
SELECT b.report_year, count(*) AS n_countries, sum(b.consumption) AS consumption,
    sum(a.consumption) AS consumption_before,
    sum(b.consumption - a.consumption) / sum(a.consumption) AS growth
FROM years a JOIN years b ON a.country = b.country AND a.report_year = b.report_year - 1
GROUP BY b.report_year"""

WATER_CONSUMPTION_SPIKES = f"""
WITH years AS ({_REPORTS} GROUP BY ALL),
countries AS (
    SELECT country, median(consumption) AS usual FROM years
    GROUP BY country HAVING count(*) >= 5 AND usual > 0)
SELECT country, report_year, consumption, usual, consumption / usual AS ratio
FROM years JOIN countries USING (country) WHERE ratio > 3 OR ratio < 1 / 3"""
