"""DuckDB reference SQL for purchase deduplication and amount outliers."""

from tillwater.functions.parsing_sql import round_half_up_sql

PURCHASES_DEDUPLICATE = """
SELECT *, count(*) OVER copies AS n_copies FROM purchases
WINDOW copies AS (PARTITION BY date_achat, heure, ville, categorie, montant, paiement)
QUALIFY row_number() OVER (copies ORDER BY received_at, purchase_id) = 1"""

PURCHASE_AMOUNT_OUTLIERS = f"""
WITH sorted AS (
    SELECT categorie, list(montant ORDER BY montant) AS amounts, count(*) AS n
    FROM purchases WHERE montant > 0 GROUP BY categorie),
quartiles AS (
    SELECT categorie, amounts[(n + 3) // 4] AS q1, amounts[(3 * n + 3) // 4] AS q3,
        {round_half_up_sql("q3 + 3 * (q3 - q1)", 2)} AS fence
    FROM sorted)
SELECT purchase_id, categorie, montant, q1, q3, fence
FROM purchases JOIN quartiles USING (categorie) WHERE montant > 0 AND montant > fence"""
