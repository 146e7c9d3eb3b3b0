"""DuckDB SQL query for correlations between water measures, recomputing ranks for each pair."""

from itertools import combinations

from tillwater.schemas import WATER_MEASURES

WATER_MEASURE_CORRELATIONS = " UNION ALL ".join(
    f"""SELECT '{a}' AS measure_a, '{b}' AS measure_b, count(*) AS n_rows,
        CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS pearson,
        CASE WHEN pearson IS NOT NULL THEN corr(rank_a, rank_b) END AS spearman
    FROM (
        SELECT {a}, {b},
            rank() OVER (ORDER BY {a}) + (count(*) OVER (PARTITION BY {a}) - 1) / 2 AS rank_a,
            rank() OVER (ORDER BY {b}) + (count(*) OVER (PARTITION BY {b}) - 1) / 2 AS rank_b
        FROM water_panel WHERE {a} IS NOT NULL AND {b} IS NOT NULL)"""
    for a, b in combinations(sorted(WATER_MEASURES), 2)
)
