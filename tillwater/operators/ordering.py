"""Row numbers, running totals and lag/lead for groups too large for one task.

A window function sends a whole group to one task, or the whole table if it has no partition keys.
These operators first range-partition on the group keys and sort order together, which splits even
a skewed group into normal-sized slices. Each slice is processed independently and then corrected
with aggregates from the other slices.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwater.sources.workspace import checkpoint

SortOrder = Sequence[Column | str]

_SLICE = "_slice"
_POSITION = "_position"
_GROUP = "_group"

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_POSITION_BITS = (1 << 33) - 1

# Slices are hash-partitioned across tasks, which is balanced only if each task gets several.
_SLICES_PER_TASK = 8


def _partition_by_range(rows: DataFrame, order: SortOrder) -> DataFrame:
    # Range bounds are sampled: without the checkpoint, each evaluation could partition differently.
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_BITS)
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return checkpoint(
        sorted_rows.withColumns({_SLICE: F.spark_partition_id(), _POSITION: position})
    )


def _bucket_by_quantile(rows: DataFrame, number: str) -> DataFrame:
    """Assign slice IDs by quantile bucket. Fixed bounds need neither a shuffle nor a checkpoint."""
    n_slices = _SLICES_PER_TASK * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    probabilities = [index / n_slices for index in range(1, n_slices)]
    bounds = rows.approxQuantile(number, probabilities, 0.5 / n_slices)
    # Zero ensures the two buckets that Bucketizer needs. NaN gets a final bucket, as it sorts last.
    splits = sorted({-np.inf, 0.0, *bounds, np.inf})
    bucketizer = Bucketizer(
        splits=splits, inputCol=number, outputCol=_SLICE, handleInvalid="keep"
    )
    return bucketizer.transform(rows).withColumn(_SLICE, F.col(_SLICE).cast("int"))


def sort_evenly(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Sort like ``orderBy``, but let tied or identical rows span partitions to avoid skew."""
    return (
        rows.withColumn(_SLICE, F.spark_partition_id())
        .orderBy(*order, _SLICE)
        .drop(_SLICE)
    )


def with_global_row_number(rows: DataFrame, order: SortOrder, name: str) -> DataFrame:
    """Add a global 1-based row number in the given order. Only one count per slice is collected."""
    sliced = _partition_by_range(rows, order)
    sizes = dict(sliced.groupBy(_SLICE).count().collect())
    offsets = np.cumsum(
        [1, *(sizes.get(index, 0) for index in range(max(sizes, default=0)))]
    )
    row_number = F.get(F.lit(offsets), _SLICE) + F.col(_POSITION)
    return sliced.select(*rows.columns, row_number.alias(name))


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, limit: int, name: str
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1.

    Spark applies the limit before the shuffle too, so a task receives at most ``limit`` rows of
    a group from each partition, however large the group is.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(name, row_number).filter(F.col(name) <= limit)


def with_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    *,
    running: Mapping[str, Column] | None = None,
    total: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
    by_quantiles: bool = False,
) -> DataFrame:
    """Add window columns per group of ``keys`` (the whole table if empty), in the given order.

    Each mapping goes from an output column name to its input expression. ``running`` is the
    cumulative sum including the current row and ``total`` the sum over the whole group, both
    treating nulls as zero; ``previous`` and ``following`` are lag and lead within the group.

    ``by_quantiles`` shuffles the rows once instead of twice, but scans them three times. Use it for
    materialized input with few groups, where ``order`` names one numeric column that is non-null
    and unique within each group.
    """
    group_key = F.struct(*keys) if keys else F.lit(0)
    if by_quantiles:
        [order_col] = order
        bucketed = _bucket_by_quantile(rows, order_col)
        helper_cols = {_GROUP: group_key, _POSITION: F.col(order_col)}
        sliced = bucketed.withColumns(helper_cols)
        # Do the window's shuffle now, before the helper and correction columns widen the rows.
        window_input = bucketed.repartition(*keys, _SLICE).withColumns(helper_cols)
    else:
        window_input = sliced = _partition_by_range(
            rows.withColumn(_GROUP, group_key), [*keys, *order]
        )

    slice_window = Window.partitionBy(*keys, _SLICE).orderBy(_POSITION)
    running_frame = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_frame = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    group_window = Window.partitionBy(_GROUP).orderBy(_SLICE)
    preceding_slices = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_slices = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    # Per output column: the slice's partial aggregate, the carry from other slices, and the result.
    partial_aggs, carry_cols, output_cols = {}, {}, {}
    for name, value in (running or {}).items():
        partial_aggs[name], carry_cols[name] = F.sum(value), F.sum(name).over(
            preceding_slices
        )
        output_cols[name] = F.zeroifnull(name) + F.zeroifnull(
            F.sum(value).over(running_frame)
        )
    for name, value in (total or {}).items():
        partial_aggs[name], carry_cols[name] = F.sum(value), F.sum(name).over(
            all_slices
        )
        output_cols[name] = F.coalesce(name, F.sum(value).over(full_frame), F.lit(0))
    for columns, boundary_agg, shift in (
        (previous, F.max_by, F.lag),
        (following, F.min_by, F.lead),
    ):
        for name, value in (columns or {}).items():
            partial_aggs[name], carry_cols[name] = boundary_agg(
                value, _POSITION
            ), shift(name).over(group_window)
            is_boundary = shift(_POSITION).over(slice_window).isNull()
            output_cols[name] = F.when(is_boundary, F.col(name)).otherwise(
                shift(value).over(slice_window)
            )

    # Small enough to broadcast: only a slice's first and last group can span slices, giving at most
    # two rows per slice. Quantile bucketing gives one row per slice for each of the few groups.
    corrections = (
        sliced.groupBy(_GROUP, _SLICE)
        .agg(*(value.alias(name) for name, value in partial_aggs.items()))
        .withColumns({**carry_cols, "_n_pieces": F.count("*").over(all_slices)})
        .filter(F.col("_n_pieces") > 1)
    )
    return window_input.join(F.broadcast(corrections), [_GROUP, _SLICE], "left").select(
        *rows.columns, *(value.alias(name) for name, value in output_cols.items())
    )
