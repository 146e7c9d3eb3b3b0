"""DuckDB reference SQL for the sales breakdowns."""

from tillwater.functions.parsing_sql import total
from tillwater.plans.sales.breakdowns import WEEKDAYS

SALES_BY_CITY = f"""
WITH cities AS (
    SELECT ville, count(*) AS n_purchases, {total()} AS total_ventes, avg(montant) AS mean_montant
    FROM purchases GROUP BY ville)
SELECT *, row_number() OVER ranking AS sales_rank,
    {total("coalesce(total_ventes, 0)", "OVER ranking")}
        / nullif({total("total_ventes", "OVER ()")}, 0) AS cumulative_share
FROM cities WINDOW ranking AS (ORDER BY total_ventes DESC NULLS LAST, ville NULLS FIRST)"""

SALES_CUBE = f"""
SELECT grouping(month_start, categorie, paiement)::INTEGER AS rolled_up,
    month_start, categorie, paiement, count(*) AS n_purchases, {total()} AS total_ventes
FROM (SELECT *, date_trunc('month', date_achat)::DATE AS month_start FROM purchases)
GROUP BY CUBE (month_start, categorie, paiement) HAVING count(*) > 0"""

SALES_TOP_CATEGORIES_PER_CITY = f"""
WITH cells AS (
    SELECT ville, categorie, count(*) AS n_purchases, {total()} AS total_ventes FROM purchases
    WHERE ville IS NOT NULL AND categorie IS NOT NULL AND montant IS NOT NULL GROUP BY ALL)
SELECT ville,
    row_number() OVER (PARTITION BY ville ORDER BY total_ventes DESC, categorie)::INTEGER
        AS category_rank,
    categorie, n_purchases, total_ventes,
    (n_purchases / sum(n_purchases) OVER (PARTITION BY ville))
        / (sum(n_purchases) OVER (PARTITION BY categorie) / sum(n_purchases) OVER ()) AS lift
FROM cells QUALIFY category_rank <= 3"""

SALES_PAYMENT_MIX = f"""
SELECT ville, paiement, count(*) AS n_purchases, {total()} AS total_ventes,
    count(*) / sum(count(*)) OVER (PARTITION BY ville) AS purchase_share,
    row_number() OVER (PARTITION BY ville ORDER BY count(*) DESC, paiement NULLS FIRST) = 1
        AS is_main
FROM purchases GROUP BY ville, paiement"""

_WEEKDAY_TOTALS = ", ".join(
    f"coalesce({total('montant', f'FILTER (isodow(date_achat) = {iso_weekday})')}, 0) AS {name}"
    for iso_weekday, name in enumerate(WEEKDAYS, start=1)
)

SALES_BY_HOUR_WEEKDAY = f"""
SELECT categorie, try_cast(heure[1:2] AS INTEGER) AS hour_of_day, {_WEEKDAY_TOTALS}
FROM purchases
WHERE date_achat IS NOT NULL AND montant IS NOT NULL
    AND regexp_full_match(heure, '([01][0-9]|2[0-3]):[0-5][0-9]')
GROUP BY categorie, hour_of_day"""
