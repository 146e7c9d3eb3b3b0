"""DuckDB SQL query for the diff between two editions of the water panel."""

from tillwater.plans.water.lines_sql import WATER_LOAD
from tillwater.schemas import WATER_MEASURES

_MEASURES = ", ".join(WATER_MEASURES)
_VALUE_SETS = ", ".join(
    f"list_sort(list(DISTINCT {name})) AS {name}_set" for name in WATER_MEASURES
)
_N_CHANGED = " + ".join(
    f"(o.{name}_set IS DISTINCT FROM n.{name}_set)::INTEGER" for name in WATER_MEASURES
)


def _sets(relation: str) -> str:
    return f"""
SELECT country, report_year, count(*) AS n_rows, avg(total_consumption) AS consumption,
    list_sort(list([{_MEASURES}])) AS row_set, {_VALUE_SETS}
FROM (SELECT DISTINCT country, report_year, {_MEASURES} FROM {relation})
WHERE country IS NOT NULL AND report_year IS NOT NULL GROUP BY country, report_year"""


WATER_EDITION_CHANGES = f"""
SELECT country, report_year,
    CASE WHEN o.n_rows IS NULL THEN 'added' WHEN n.n_rows IS NULL THEN 'dropped'
        ELSE 'restated' END AS change_kind,
    coalesce(o.n_rows, 0) AS n_old, coalesce(n.n_rows, 0) AS n_new,
    o.consumption AS old_consumption, n.consumption AS new_consumption,
    CASE WHEN change_kind = 'restated' THEN {_N_CHANGED} END AS n_changed
FROM ({_sets("water_panel")}) o FULL JOIN ({_sets(f"({WATER_LOAD})")}) n
    USING (country, report_year)
WHERE o.row_set IS DISTINCT FROM n.row_set"""
