"""DuckDB SQL queries for each stage of the water report."""

from tillwater.functions.parsing_sql import AT_RISK
from tillwater.plans.water import report_sql
from tillwater.plans.water.lines_sql import WATER_LOAD
from tillwater.schemas import WATER_HEADERS

_HEADER_ALIASES = ", ".join(
    f'{name} AS "{header}"' for header, name in WATER_HEADERS.items()
)

SCAN_CSV_HEADER = f"SELECT {_HEADER_ALIASES} FROM ({WATER_LOAD})"

RENAME_COLUMNS = f"SELECT * EXCLUDE (line_id) FROM ({WATER_LOAD})"

SCAN_PARQUET = "SELECT * FROM water_panel"

ENTITY_MEAN_COUNT = report_sql.COUNTRY_MEANS

TOPK_ENTITIES = report_sql.WATER_TOP_CONSUMERS

YEARLY_EVOLUTION = (
    f"{report_sql.WATER_YEARLY_EVOLUTION} ORDER BY report_year NULLS FIRST"
)

RISK_FILTER = f"SELECT * FROM water_panel WHERE {AT_RISK}"

RISK_PROJECTION = report_sql.WATER_RISK_LIST

RISK_SORTED = f"{RISK_PROJECTION} ORDER BY country NULLS FIRST, report_year NULLS FIRST"

SINK_PARQUET_ROUNDTRIP = f"""
SELECT * FROM ({RISK_PROJECTION}) AS stored("Country", "Year", "ConsommationTotale_BCM",
    "DepressionNappes_%", "UsageAgricole_%", "Precipitation_mm")"""

RISK_COUNT_RANKED = (
    f"{report_sql.RISK_COUNT_BY_COUNTRY} ORDER BY n DESC, country NULLS FIRST"
)

RISK_COUNT_BY_YEAR = f"{report_sql.RISK_COUNT_BY_YEAR} ORDER BY report_year NULLS FIRST"

OUTPUT_SUMMARY = report_sql.DATASET_SIZES
