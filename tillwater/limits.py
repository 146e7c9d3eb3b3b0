"""Size thresholds that select an operator's execution strategy. They never affect results.

Each can be set on the session, for example ``--conf spark.tillwater.rowsPerTask=250000``.
"""

from pyspark.sql import SparkSession


def _get_int_conf(spark: SparkSession, key: str, default: int) -> int:
    return int(spark.conf.get(f"spark.tillwater.{key}", str(default)))


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum uncompressed size of a broadcast lookup table."""
    return _get_int_conf(spark, "broadcastBytes", 64 << 20)


def get_max_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows per key assigned to a single task."""
    return _get_int_conf(spark, "rowsPerTask", 1_000_000)


def open_files(spark: SparkSession) -> int:
    """Return the limit on concurrent file writers, above which a task sorts its remaining rows."""
    return _get_int_conf(spark, "openFiles", 64)


def get_max_dense_unknowns(spark: SparkSession) -> int:
    """Return the maximum number of unknowns for a direct rather than iterative linear solve."""
    return _get_int_conf(spark, "denseUnknowns", 1024)


def get_state_partitions(spark: SparkSession) -> int:
    """Return the number of state store partitions, which is fixed when a stream first starts."""
    return _get_int_conf(spark, "statePartitions", 8)
