"""Sales over time in DuckDB SQL."""

from tillwater.functions.parsing_sql import total

SALES_MONTHLY_EVOLUTION = f"""
WITH months AS (
    SELECT categorie, date_trunc('month', date_achat)::DATE AS month_start,
        {total()} AS total_ventes
    FROM purchases WHERE date_achat IS NOT NULL AND montant IS NOT NULL GROUP BY 1, 2)
SELECT m.*, round(m.total_ventes - p.total_ventes, 2) AS month_change,
    m.total_ventes / nullif(y.total_ventes, 0) AS year_ratio
FROM months m
LEFT JOIN months p ON p.categorie IS NOT DISTINCT FROM m.categorie
    AND p.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN months y ON y.categorie IS NOT DISTINCT FROM m.categorie
    AND y.month_start = m.month_start - INTERVAL 12 MONTH"""

SALES_GROWTH_BRIDGE = f"""
SELECT categorie, count(*) FILTER (y = 2023) AS n_before, count(*) FILTER (y = 2024) AS n_after,
    coalesce({total("montant", "FILTER (y = 2023)")}, 0) AS total_before,
    coalesce({total("montant", "FILTER (y = 2024)")}, 0) AS total_after,
    CASE WHEN n_before = 0 THEN total_after ELSE total_before * (n_after - n_before) / n_before END
        AS volume_effect,
    total_after - total_before - volume_effect AS basket_effect
FROM (SELECT *, year(date_achat) AS y FROM purchases)
WHERE y IN (2023, 2024) AND montant IS NOT NULL GROUP BY categorie"""

SALES_DAILY_RUNNING = f"""
SELECT DISTINCT ville, date_achat,
    {total("montant", "OVER (PARTITION BY ville, date_achat)")} AS day_total,
    {total("montant", "OVER last_week")} AS trailing_week_total,
    {total("montant", "OVER this_year")} AS year_to_date
FROM purchases WHERE ville IS NOT NULL AND date_achat IS NOT NULL AND montant IS NOT NULL
WINDOW last_week AS (PARTITION BY ville ORDER BY date_achat RANGE INTERVAL 6 DAY PRECEDING),
    this_year AS (PARTITION BY ville, year(date_achat) ORDER BY date_achat)"""

CITY_REPORTING_GAPS = """
WITH days AS (SELECT DISTINCT ville, date_achat FROM purchases WHERE date_achat IS NOT NULL)
SELECT a.ville, a.date_achat + 1 AS gap_start, b.date_achat - 1 AS gap_end,
    (b.date_achat - a.date_achat - 1)::INTEGER AS n_days
FROM days a ASOF JOIN days b ON a.ville = b.ville AND a.date_achat < b.date_achat
WHERE n_days >= 3"""

PURCHASES_LATE_ARRIVALS = f"""
SELECT date_achat, count(*) AS n_purchases, count(*) FILTER (delay > 1) AS n_late,
    max(delay)::INTEGER AS max_delay_days,
    coalesce({total("montant", "FILTER (delay <= 1)")}, 0) AS on_time_total,
    coalesce({total("montant", "FILTER (delay > 1)")}, 0) AS late_total
FROM (SELECT *, received_at::DATE - date_achat AS delay FROM purchases)
WHERE date_achat IS NOT NULL GROUP BY date_achat"""
