"""Expected final state of the incremental tables, fully recomputed in DuckDB SQL."""

from tillwater.functions.parsing_sql import total
from tillwater.plans.sales.lines_sql import PURCHASES_LOAD

PURCHASES_APPEND_FILES = f"""
SELECT date_trunc('month', date_achat)::DATE AS month_start, categorie,
    count(*) AS n_purchases, {total()} AS total_ventes
FROM (FROM purchases UNION ALL BY NAME {PURCHASES_LOAD}) GROUP BY 1, 2"""

SALES_INCREMENTAL_TOTALS = f"""
SELECT date_achat, categorie, count(*) AS n_purchases, {total()} AS total_ventes,
    max(received_at) AS last_received_at
FROM purchases GROUP BY date_achat, categorie"""

# Totals that compaction must preserve, regardless of file layout.
SALES_PER_MONTH = f"""
SELECT date_trunc('month', date_achat)::DATE AS month_start,
    count(*) AS n_purchases, {total()} AS total_ventes
FROM purchases GROUP BY 1"""
