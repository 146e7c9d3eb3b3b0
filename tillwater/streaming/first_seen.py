"""Deduplicate incoming rows against the full history of an append-only table.

``dropDuplicates`` without a watermark would keep a second copy of the whole table as state, and
would shuffle every copy of a heavily duplicated row to one task. Here the table itself serves as
the state: duplicates within a batch are combined before the shuffle, and stored rows are shuffled
only if they are candidate matches.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwater import limits
from tillwater.sources.batch_tables import AppendTable

_BYTES_PER_HASH = 40
_NULL_DATE_SENTINEL = -(1 << 31)


def _build_date_filter(date_col: str, epoch_days: list[int]) -> Column:
    """Build a predicate matching the given epoch days that can be pushed down to Parquet."""
    dates_sql = ", ".join(
        f"date_from_unix_date({day})"
        for day in epoch_days
        if day != _NULL_DATE_SENTINEL
    )
    predicates = [F.expr(f"{date_col} IN ({dates_sql})")] if dates_sql else []
    return reduce(
        or_,
        predicates,
        F.isnull(date_col) if _NULL_DATE_SENTINEL in epoch_days else F.lit(False),
    )


def read_candidate_matches(
    table: AppendTable, batch_df: DataFrame, date_col: str
) -> DataFrame:
    """Read the stored rows that might match a row in ``batch_df``.

    Collects one count per calendar day to the driver, then reads those days in a single scan. Most
    of a batch falls on a few days, with the rest spread over many. To avoid shuffling a whole
    stored day for a handful of rows, the row hashes of the sparsest days are broadcast, up to the
    broadcast limit, and used to filter those days before the shuffle.
    """
    epoch_day_expr = F.coalesce(F.unix_date(date_col), F.lit(_NULL_DATE_SENTINEL))
    daily_counts_df = batch_df.groupBy(date_col).count()
    daily_counts = sorted(
        daily_counts_df.select(
            "count", epoch_day_expr, table.partitioning.label
        ).collect()
    )

    existing_partitions = table.partitions()
    sparse_days = []
    dense_days = []
    hash_budget = limits.get_max_broadcast_bytes(table.spark) // _BYTES_PER_HASH
    for n_rows, epoch_day, partition in daily_counts:
        if partition in existing_partitions:
            hash_budget -= n_rows
            (sparse_days if hash_budget >= 0 else dense_days).append(epoch_day)

    existing_df = table.read({partition for _, _, partition in daily_counts})
    row_hash = F.xxhash64(*batch_df.columns)
    hashes_df = (
        batch_df.filter(_build_date_filter(date_col, sparse_days))
        .select(row_hash.alias("_hash"))
        .distinct()
    )
    return (
        existing_df.filter(_build_date_filter(date_col, sparse_days + dense_days))
        .join(F.broadcast(hashes_df), row_hash == F.col("_hash"), "left")
        .filter(F.isnotnull("_hash") | _build_date_filter(date_col, dense_days))
        .select(batch_df.columns)
    )


def get_new_rows(table: AppendTable, batch_df: DataFrame, date_col: str) -> DataFrame:
    """Return the distinct rows not yet in the table, using null-safe equality on all batch columns.

    ``date_col`` is the date column by which the table is partitioned and sorted. A single
    aggregation does the work of both a ``distinct`` and an anti-join.
    """
    if table.last_batch() is None:
        return batch_df.distinct()
    return (
        batch_df.withColumn("is_new", F.lit(True))
        .union(
            read_candidate_matches(table, batch_df, date_col).withColumn(
                "is_new", F.lit(False)
            )
        )
        .groupBy(batch_df.columns)
        .agg(F.bool_and("is_new").alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
