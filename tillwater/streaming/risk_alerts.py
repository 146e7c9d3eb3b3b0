"""Alert on incoming revisions that meet the risk criteria, adding each country's risk history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwater.functions.nulls import all_not_null
from tillwater.functions.risk import DEFAULT_RISK_RULE, RiskRule
from tillwater.operators.joins import Lookup
from tillwater.schemas import WATER_KEY
from tillwater.sources.batch_tables import AppendTable, partition_by_month
from tillwater.sources.replay import replay_as_stream
from tillwater.sources.tables import read_table
from tillwater.sources.workspace import create_working_dir
from tillwater.streaming.first_seen import get_new_rows
from tillwater.streaming.runner import run_until_caught_up, create_table_sink

_SCHEMA = (
    "revision_id bigint, issued_at timestamp_ntz, country string, report_year int, "
    "n_earlier_risk_years bigint, issued_on date"
)


def run_risk_alerts(
    revisions: DataFrame,
    panel: DataFrame,
    output_dir: str,
    rule: RiskRule = DEFAULT_RISK_RULE,
) -> DataFrame:
    """Append one alert per at-risk revision, ignoring duplicate deliveries, and return all alerts.

    Each alert includes the country's number of earlier at-risk years in the static panel.
    """
    is_at_risk = all_not_null(*WATER_KEY) & rule.condition()
    risk_years = Lookup(
        panel.filter(is_at_risk)
        .groupBy("country")
        .agg(F.collect_set("report_year").alias("years")),
        ["country"],
    )
    spark = revisions.sparkSession
    partitioning = partition_by_month(F.col("issued_on"))
    alerts_table = AppendTable(
        spark, f"{output_dir}/alerts", _SCHEMA, partitioning, sort_by=["issued_on"]
    )
    earlier_years = F.filter("years", lambda year: year < F.col("report_year"))
    n_earlier_years = F.zeroifnull(F.array_size(earlier_years)).cast("long")

    def append_new_alerts(batch_id: int, batch_df: DataFrame) -> None:
        new_alerts_df = risk_years.join_to(
            get_new_rows(alerts_table, batch_df, "issued_on"), "left"
        )
        alerts_table.append(
            batch_id, new_alerts_df.withColumn("n_earlier_risk_years", n_earlier_years)
        )

    issued_on = F.col("issued_at").cast("date").alias("issued_on")
    at_risk_df = revisions.filter(is_at_risk).select(
        "revision_id", "issued_at", *WATER_KEY, issued_on
    )
    run_until_caught_up(
        output_dir,
        alerts=create_table_sink(at_risk_df, alerts_table, append_new_alerts),
    )
    return alerts_table.read().drop("issued_on")


def stream_water_risk_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay all revisions as a stream and return the stored alerts."""
    output_dir = create_working_dir(spark, "risk-alerts")
    panel = read_table(spark, tables_dir, "water_panel")
    revisions = read_table(spark, tables_dir, "water_revisions")
    for stream_df in replay_as_stream(revisions, "revision_id"):
        alerts = run_risk_alerts(stream_df, panel, output_dir)
    return alerts
