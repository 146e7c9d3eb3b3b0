"""DuckDB SQL queries for country profiles and brute-force nearest-neighbour search."""

from tillwater.plans.water.peers import PROFILE_COLUMNS

_MEANS = ", ".join(f"avg({name}) AS {name}" for name in PROFILE_COLUMNS)

_STANDARDISED = ", ".join(
    f"coalesce(({name} - avg({name}) OVER ()) / nullif(stddev_pop({name}) OVER (), 0), 0)"
    for name in PROFILE_COLUMNS
)

COUNTRY_PROFILES = f"""
SELECT country, [{_STANDARDISED}] AS profile
FROM (SELECT country, {_MEANS} FROM water_panel GROUP BY country)
WHERE country IS NOT NULL AND {" + ".join(PROFILE_COLUMNS)} IS NOT NULL"""

WATER_SIMILAR_COUNTRIES = f"""
WITH profiles AS ({COUNTRY_PROFILES}),
pairs AS (
    SELECT a.country, b.country AS peer, list_distance(a.profile, b.profile) AS distance
    FROM profiles a JOIN profiles b ON a.country <> b.country)
SELECT country,
    row_number() OVER (PARTITION BY country ORDER BY distance, peer)::INTEGER AS peer_rank,
    peer, distance
FROM pairs QUALIFY peer_rank <= 5"""
