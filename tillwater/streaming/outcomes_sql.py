"""DuckDB reference queries for each stream's expected output once all rows have arrived."""

from tillwater.functions.parsing_sql import AT_RISK, total
from tillwater.plans.sales.totals_sql import STRICT_TOTALS
from tillwater.plans.water.report_sql import WATER_YEARLY_EVOLUTION
from tillwater.plans.water.revisions_sql import KEYED_REVISIONS, WATER_PANEL_UPSERT

_ON_TIME_PURCHASES_SQL = """
SELECT *, date_achat + try_cast(heure || ':00' AS TIME) AS bought_at FROM purchases
WHERE regexp_full_match(heure, '([01][0-9]|2[0-3]):[0-5][0-9]')
    AND received_at BETWEEN bought_at AND bought_at + INTERVAL 24 HOUR"""

STREAM_SALES_TOTALS = STRICT_TOTALS

STREAM_HOURLY_SALES = f"""
SELECT date_trunc('hour', bought_at) AS hour_start, categorie, count(*) AS n_purchases,
    {total()} AS total_ventes
FROM ({_ON_TIME_PURCHASES_SQL}) GROUP BY 1, 2"""

STREAM_CITY_TRADING_SESSIONS = f"""
WITH pauses AS (
    SELECT *, date_diff('minute', lag(bought_at) OVER city, bought_at) AS pause
    FROM ({_ON_TIME_PURCHASES_SQL}) WHERE ville IS NOT NULL
    WINDOW city AS (PARTITION BY ville ORDER BY bought_at)),
numbered AS (
    SELECT *, count(*) FILTER (pause > 120) OVER (PARTITION BY ville ORDER BY bought_at) AS run
    FROM pauses)
SELECT ville, min(bought_at) AS first_at, max(bought_at) AS last_at, count(*) AS n_purchases,
    {total()} AS total_ventes
FROM numbered GROUP BY ville, run"""

STREAM_PURCHASES_DEDUPLICATE = f"""
SELECT categorie, count(*) AS n_purchases, {total()} AS total_ventes
FROM (SELECT DISTINCT date_achat, heure, ville, categorie, montant, paiement FROM purchases)
GROUP BY categorie"""

STREAM_WATER_RISK_ALERTS = f"""
SELECT revision_id, issued_at, country, report_year,
    (SELECT count(DISTINCT p.report_year) FROM water_panel p
        WHERE p.country = r.country AND p.report_year < r.report_year AND {AT_RISK})
        AS n_earlier_risk_years
FROM ({KEYED_REVISIONS}) r WHERE {AT_RISK}"""

STREAM_WATER_YEARLY_EVOLUTION = f"""
WITH revised AS ({WATER_PANEL_UPSERT})
SELECT * FROM (WITH water_panel AS (FROM revised) {WATER_YEARLY_EVOLUTION})"""
