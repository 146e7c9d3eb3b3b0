"""DuckDB SQL queries for water consumption by country, year and sector."""

from tillwater.functions.parsing_sql import round_half_up_sql
from tillwater.plans.water.report_sql import COUNTRY_MEANS, ORDER_BY_CONSUMPTION_DESC

_YEARLY_CONSUMPTION = """
SELECT country, report_year, avg(total_consumption) AS consumption FROM water_panel
WHERE country IS NOT NULL AND report_year IS NOT NULL AND total_consumption IS NOT NULL
GROUP BY country, report_year"""

WATER_COUNTRY_MEANS = f"""
SELECT *, row_number() OVER ({ORDER_BY_CONSUMPTION_DESC}) AS country_rank FROM ({COUNTRY_MEANS})"""

WATER_TOP_CONSUMERS_PER_YEAR = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY report_year ORDER BY consumption DESC, country)
        ::INTEGER AS year_rank
    FROM (SELECT * REPLACE ({round_half_up_sql("consumption", 3)} AS consumption) FROM ({_YEARLY_CONSUMPTION})))
SELECT a.report_year, a.year_rank, a.country, a.consumption, b.year_rank AS previous_rank
FROM ranked a LEFT JOIN ranked b ON b.country = a.country AND b.report_year = a.report_year - 1
WHERE a.year_rank <= 10"""

WATER_YEAR_OVER_YEAR = f"""
WITH years AS ({_YEARLY_CONSUMPTION})
SELECT a.country, a.report_year, a.consumption,
    a.consumption / nullif(max(b.consumption) FILTER (b.report_year = a.report_year - 1), 0)
        AS year_ratio,
    avg(b.consumption) AS moving_mean, count(*)::INTEGER AS n_window_years
FROM years a JOIN years b
    ON b.country = a.country AND b.report_year BETWEEN a.report_year - 4 AND a.report_year
GROUP BY a.country, a.report_year, a.consumption"""

WATER_SECTOR_VOLUMES = """
SELECT report_year, sector, count(*) AS n_rows, sum(total_consumption * share / 100) AS volume,
    100 * volume / nullif(sum(total_consumption), 0) AS weighted_percent
FROM (
    SELECT report_year, total_consumption,
        unnest(['agriculture', 'industry', 'household']) AS sector,
        unnest([agri_use, industrial_use, household_use]) AS share
    FROM water_panel)
WHERE report_year IS NOT NULL AND total_consumption IS NOT NULL AND share IS NOT NULL
GROUP BY report_year, sector"""

WATER_PER_CAPITA_SPREAD = """
SELECT report_year, count(*) AS n_rows, quantile_cont(per_capita, 0.1) AS p10,
    quantile_cont(per_capita, 0.5) AS p50, quantile_cont(per_capita, 0.9) AS p90,
    sum((2 * i - n - 1) * per_capita) / (count(*) * sum(per_capita)) AS gini
FROM (
    SELECT *, row_number() OVER (PARTITION BY report_year ORDER BY per_capita) AS i,
        count(*) OVER (PARTITION BY report_year) AS n
    FROM water_panel WHERE report_year IS NOT NULL AND per_capita > 0)
GROUP BY report_year"""

WATER_GAP_FILL = f"""
WITH known AS (FROM ({_YEARLY_CONSUMPTION}) WHERE report_year BETWEEN 2000 AND 2024),
wanted AS (
    SELECT country, unnest(generate_series(min(report_year), max(report_year)))::INTEGER AS y
    FROM known GROUP BY country)
SELECT w.country, y AS report_year,
    a.consumption + (b.consumption - a.consumption) * (y - a.report_year)
        / greatest(b.report_year - a.report_year, 1) AS consumption,
    a.report_year <> y AS is_filled
FROM wanted w
ASOF JOIN known a ON w.country = a.country AND w.y >= a.report_year
ASOF JOIN known b ON w.country = b.country AND w.y <= b.report_year"""

WATER_CONSUMPTION_TREND = """
SELECT country, count(*) AS n_rows, regr_slope(total_consumption, report_year) AS slope,
    regr_intercept(total_consumption, report_year - 2030) AS projected_2030
FROM water_panel
WHERE country IS NOT NULL AND total_consumption IS NOT NULL AND report_year BETWEEN 2000 AND 2024
GROUP BY country HAVING count(DISTINCT report_year) > 1"""
