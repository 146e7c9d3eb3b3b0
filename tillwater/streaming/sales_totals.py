"""Incrementally update the strict sales total per category as raw purchase files arrive."""

from pyspark.sql import DataFrame, SparkSession

from tillwater import limits
from tillwater.plans.sales.totals import compute_strict_totals
from tillwater.session import with_isolated_conf
from tillwater.sources.archive import restored_files
from tillwater.sources.batch_tables import SnapshotTable
from tillwater.sources.delimited import read_lines, stream_lines
from tillwater.sources.replay import REPLAY_BATCHES
from tillwater.sources.tables import read_table
from tillwater.sources.workspace import create_working_dir
from tillwater.streaming.runner import run_until_caught_up, create_table_sink


def run_sales_totals(lines: DataFrame, output_dir: str) -> DataFrame:
    """Aggregate a stream of raw lines, publish the totals after each batch and return the latest.

    The state is one unrounded sum per category; only the output is rounded.
    """
    # Limit the state partitions: spreading such a small state over all the shuffle partitions of a
    # large cluster would write thousands of near-empty files in every batch.
    n_partitions = str(limits.get_state_partitions(lines.sparkSession))
    totals = compute_strict_totals(
        with_isolated_conf(lines, {"spark.sql.shuffle.partitions": n_partitions})
    )
    totals_table = SnapshotTable(
        lines.sparkSession, f"{output_dir}/totals", totals.schema
    )
    writer = create_table_sink(totals, totals_table, totals_table.publish).outputMode(
        "complete"
    )
    run_until_caught_up(output_dir, totals=writer)
    return totals_table.read()


def stream_sales_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream all raw purchase files in micro-batches and return the published totals."""
    with restored_files(read_table(spark, tables_dir, "purchase_lines")) as files:
        files_per_batch = (
            len(read_lines(spark, files).inputFiles()) // REPLAY_BATCHES + 1
        )
        lines = stream_lines(spark, files, files_per_batch)
        return run_sales_totals(lines, create_working_dir(spark, "sales-totals"))
