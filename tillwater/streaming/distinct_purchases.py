"""Deduplicate re-sent purchases in the incoming stream and store each purchase once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwater.plans.sales.totals import compute_category_totals
from tillwater.schemas import PURCHASE_FILE_SCHEMA
from tillwater.sources.batch_tables import AppendTable, partition_by_month
from tillwater.sources.replay import replay_as_stream
from tillwater.sources.tables import read_table
from tillwater.sources.workspace import create_working_dir
from tillwater.streaming.first_seen import get_new_rows
from tillwater.streaming.runner import run_until_caught_up, create_table_sink


def run_distinct_purchases(purchases_df: DataFrame, output_dir: str) -> DataFrame:
    """Append new purchases, deduplicated on their six file fields, and return the stored table."""
    table = AppendTable(
        purchases_df.sparkSession,
        f"{output_dir}/purchases",
        PURCHASE_FILE_SCHEMA,
        partition_by_month(F.col("date_achat")),
        sort_by=["date_achat"],
    )

    def append_new_rows(batch_id: int, batch_df: DataFrame) -> None:
        table.append(batch_id, get_new_rows(table, batch_df, "date_achat"))

    projected_df = purchases_df.select(PURCHASE_FILE_SCHEMA.names)
    run_until_caught_up(
        output_dir, purchases=create_table_sink(projected_df, table, append_new_rows)
    )
    return table.read()


def stream_purchases_deduplicate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream and deduplicate all purchases, then return purchase counts and sales per category."""
    output_dir = create_working_dir(spark, "distinct-purchases")
    purchases_df = read_table(spark, tables_dir, "purchases").drop("purchase_id")
    for stream_df in replay_as_stream(purchases_df, "received_at"):
        deduplicated_df = run_distinct_purchases(stream_df, output_dir)
    return compute_category_totals(deduplicated_df).withColumnRenamed(
        "n_lines", "n_purchases"
    )
