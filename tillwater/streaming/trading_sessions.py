"""Sessionize the purchase stream into periods of uninterrupted trading per city.

Spark's session windows only emit a session once it has closed, which may never happen for a busy
city. Open sessions are therefore stored in the table itself, in a partition that each batch
rewrites. Sessions that no on-time purchase can still extend move to a partition keyed by an upper
bound on their end minute. Only an out-of-order batch reopens such a partition, so the result is
independent of arrival order.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwater.functions.dates import wall_clock_time
from tillwater.functions.nulls import all_not_null
from tillwater.functions.numbers import round_cents, sum_amounts
from tillwater.operators.intervals import merge_intervals
from tillwater.sources.batch_tables import (
    NULL_PARTITION_VALUE,
    MergeTable,
    Partitioning,
)
from tillwater.sources.replay import replay_as_stream
from tillwater.sources.tables import read_table
from tillwater.sources.workspace import create_working_dir
from tillwater.streaming.runner import run_until_caught_up, create_table_sink
from tillwater.streaming.timeliness import ALLOWED_DELAY_HOURS, filter_on_time_purchases

SESSION_GAP_MINUTES = 120

_SCHEMA = "ville string, first_minute long, last_minute long, n_purchases long, montant double"


def _aggregate_partial_sessions(purchases: DataFrame) -> DataFrame:
    """Pre-aggregate purchases per city into time buckets too short to contain a session gap."""
    time_bucket = F.floor(F.col("minute") / SESSION_GAP_MINUTES).alias("block")
    partial_sessions = purchases.groupBy("ville", time_bucket).agg(
        F.min("minute").alias("first_minute"),
        F.max("minute").alias("last_minute"),
        F.count("*").alias("n_purchases"),
        sum_amounts("montant").alias("montant"),
    )
    return partial_sessions.drop("block")


def _merge_sessions(table: MergeTable, batch_id: int, purchases: DataFrame) -> None:
    min_minute, max_minute = purchases.agg(F.min("minute"), F.max("minute")).first()
    if min_minute is None:
        return
    close_cutoff = max_minute - 60 * ALLOWED_DELAY_HOURS - SESSION_GAP_MINUTES - 1
    rewrite_cutoff = min(min_minute - SESSION_GAP_MINUTES, close_cutoff)
    affected_partitions = [
        p
        for p in table.partitions()
        if p == NULL_PARTITION_VALUE or int(p) >= rewrite_cutoff
    ]
    sessions = merge_intervals(
        table.read(affected_partitions).unionByName(
            _aggregate_partial_sessions(purchases)
        ),
        ["ville"],
        ("first_minute", "last_minute"),
        SESSION_GAP_MINUTES,
        [
            F.sum("n_purchases").alias("n_purchases"),
            sum_amounts("montant").alias("montant"),
        ],
    )
    ended_by = F.when(F.col("last_minute") <= close_cutoff, close_cutoff)
    table.replace(
        batch_id, sessions.withColumn("ended_by", ended_by), affected_partitions
    )


def run_trading_sessions(purchases: DataFrame, output_dir: str) -> DataFrame:
    """Merge on-time purchases into the session table and return all sessions, open or closed."""
    partitioning = Partitioning("ended_by", F.col("ended_by"))
    table = MergeTable(
        purchases.sparkSession, f"{output_dir}/sessions", _SCHEMA, partitioning
    )
    valid_df = (
        filter_on_time_purchases(purchases)
        .filter(all_not_null("ville"))
        .select("ville", "minute", "montant")
    )
    writer = create_table_sink(valid_df, table, partial(_merge_sessions, table))
    run_until_caught_up(output_dir, sessions=writer)
    return table.read().select(
        "ville",
        wall_clock_time(F.col("first_minute")).alias("first_at"),
        wall_clock_time(F.col("last_minute")).alias("last_at"),
        "n_purchases",
        round_cents("montant").alias("total_ventes"),
    )


def stream_city_trading_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay all purchases as a stream and return each city's sessions with their sales totals."""
    output_dir = create_working_dir(spark, "trading-sessions")
    purchases = read_table(spark, tables_dir, "purchases")
    projected_df = purchases.select(
        "received_at", "date_achat", "heure", "ville", "montant"
    )
    for stream_df in replay_as_stream(projected_df, "received_at"):
        sessions = run_trading_sessions(stream_df, output_dir)
    return sessions
