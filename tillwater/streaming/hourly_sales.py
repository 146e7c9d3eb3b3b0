"""Aggregate the purchase stream by hour and category, sending rejected rows to a side output.

Each batch is aggregated separately and merged into the stored, unrounded sums under its batch id.
There is no watermark, so files may arrive in any order and in batches of any size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwater.functions.dates import wall_clock_time
from tillwater.functions.numbers import round_cents, sum_amounts
from tillwater.sources.batch_tables import MergeTable, partition_by_month
from tillwater.sources.replay import replay_as_stream
from tillwater.sources.tables import read_table
from tillwater.sources.workspace import create_working_dir
from tillwater.streaming.runner import run_until_caught_up, create_table_sink
from tillwater.streaming.timeliness import (
    filter_on_time_purchases,
    filter_rejected_purchases,
)

_SCHEMA = (
    "hour_start timestamp_ntz, categorie string, n_purchases bigint, montant double"
)


def _add_up(df: DataFrame) -> DataFrame:
    return df.groupBy("hour_start", "categorie").agg(
        F.sum("n_purchases").alias("n_purchases"),
        sum_amounts("montant").alias("montant"),
    )


class HourlyTotals:
    """Stored purchase counts and sales totals per hour and category."""

    def __init__(self, spark: SparkSession, output_dir: str):
        partitioning = partition_by_month(F.col("hour_start"))
        self.table = MergeTable(spark, f"{output_dir}/hourly", _SCHEMA, partitioning)

    def add(self, batch_id: int, purchases: DataFrame) -> None:
        """Merge a batch's on-time purchases into the totals, unless it is already committed."""
        hour_start = wall_clock_time(F.floor(F.col("minute") / 60) * 60)
        on_time_df = filter_on_time_purchases(purchases).withColumns(
            {"hour_start": hour_start, "n_purchases": F.lit(1)}
        )
        self.table.merge(
            batch_id,
            _add_up(on_time_df),
            lambda old, new: _add_up(old.unionByName(new)),
        )

    def read(self) -> DataFrame:
        """Return the totals as of the last committed batch, including hours that are still open."""
        total = round_cents("montant").alias("total_ventes")
        return self.table.read().select("hour_start", "categorie", "n_purchases", total)


def run_hourly_sales(purchases: DataFrame, output_dir: str) -> DataFrame:
    """Merge on-time rows into ``hourly``, append the rest to ``set_aside`` and return the totals."""
    totals = HourlyTotals(purchases.sparkSession, output_dir)
    projected_df = purchases.select(
        "received_at", "date_achat", "heure", "categorie", "montant"
    )
    rejected_writer = filter_rejected_purchases(purchases).writeStream.format("parquet")
    run_until_caught_up(
        output_dir,
        hourly=create_table_sink(projected_df, totals.table, totals.add),
        set_aside=rejected_writer.option("path", f"{output_dir}/set_aside"),
    )
    return totals.read()


def stream_hourly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay all purchases as a stream and return the hourly sales per category."""
    output_dir = create_working_dir(spark, "hourly-sales")
    for stream_df in replay_as_stream(
        read_table(spark, tables_dir, "purchases"), "received_at"
    ):
        hourly_sales_df = run_hourly_sales(stream_df, output_dir)
    return hourly_sales_df
