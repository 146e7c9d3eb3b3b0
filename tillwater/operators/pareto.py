"""The exact Pareto front in three dimensions, per group, without comparing all pairs.

A point is dominated by another in its group that is at least as large on all three axes and larger
on at least one. Dominance is transitive, so dominated points can be pruned at any stage.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import product
from operator import and_, or_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwater import limits
from tillwater.operators.joins import join_lookup
from tillwater.operators.ordering import with_window_columns
from tillwater.sources.workspace import checkpoint

# Each pivot maximises its smallest scaled coordinate after offsetting up to two axes (in IQRs).
_PIVOT_OFFSETS = [
    offsets for offsets in product((0.0, 0.6), repeat=3) if not all(offsets)
]


def _sweep_front(points: pd.DataFrame, axes: list[str]) -> pd.DataFrame:
    """Return the distinct non-dominated points, using one descending sweep along the first axis.

    The sweep maintains the 2D front of the other two axes, with y ascending and z descending.
    """
    points = points.sort_values(axes, ascending=False)
    front_y = []
    front_z = []
    is_on_front = np.zeros(len(points), dtype=bool)
    for index, (y, z) in enumerate(points[axes[1:]].to_numpy().tolist()):
        start = end = bisect_left(front_y, y)
        if end < len(front_y):
            if front_z[end] >= z:
                continue
            end += front_y[end] == y
        while start and front_z[start - 1] <= z:
            start -= 1
        front_y[start:end], front_z[start:end] = [y], [z]
        is_on_front[index] = True
    return points[is_on_front]


def _sweep_front_per_group(
    points: DataFrame, keys: Sequence[str], axes: list[str]
) -> DataFrame:
    return points.groupBy(*keys).applyInPandas(
        lambda pdf: _sweep_front(pdf, axes), points.schema
    )


def _compute_partitioned_front(
    points: DataFrame, group: str, axes: list[str], bucket_size: int
) -> DataFrame:
    """Compute the front of distinct points when a group is too large to sweep in one task.

    Each axis is split by descending rank into equal-sized buckets (the ``_slab_*`` columns). A
    dominating point either shares one of the dominated point's three buckets, where a sweep finds
    it, or lies in a better bucket on every axis, which is detected from the bucket IDs alone.
    """
    bucket_cols = x, y, z = ["_slab_x", "_slab_y", "_slab_z"]
    bucketed = points
    for index, bucket_col in enumerate(bucket_cols):
        order = [F.desc(axis) for axis in axes[index:] + axes[:index]]
        bucketed = with_window_columns(
            bucketed, [group], order, running={bucket_col: F.lit(1)}
        )
        bucketed = bucketed.withColumn(
            bucket_col, F.floor((F.col(bucket_col) - 1) / bucket_size)
        )
    bucketed = checkpoint(bucketed)

    # For each (x, y) grid cell, find the best z bucket among points in better x and y buckets.
    max_bucket = F.max(x).over(Window.partitionBy(group))
    grid = (
        bucketed.select(group, x)
        .distinct()
        .withColumn(y, max_bucket)
        .repartition(group, x)
        .withColumn(y, F.explode(F.sequence(F.lit(0), y)))
        .join(
            bucketed.groupBy(group, x, y).agg(F.min(z).alias("_best_z")),
            [group, x, y],
            "left",
        )
    )
    for partition_col, order_col in ((x, y), (y, x)):
        window = Window.partitionBy(group, partition_col).orderBy(order_col)
        preceding_buckets = window.rowsBetween(Window.unboundedPreceding, -1)
        grid = grid.withColumn("_best_z", F.min("_best_z").over(preceding_buckets))

    is_dominated = F.coalesce(F.col("_best_z") < F.col(z), F.lit(False))
    candidates = (
        bucketed.join(grid, [group, x, y]).where(~is_dominated).select(bucketed.columns)
    )
    for bucket_col in bucket_cols:
        candidates = _sweep_front_per_group(candidates, [group, bucket_col], axes)
    return candidates.select(points.columns)


def prune_dominated_points(
    points: DataFrame, group: str, axes: Sequence[str]
) -> DataFrame:
    """Filter out, in the JVM, points dominated by one of a few pivot points in their group.

    Correctness does not depend on the choice of pivots. These are high on all axes after scaling
    by median and interquartile range, so together they dominate all but a few percent of the points.
    """
    quartiles = points.agg(
        *(F.percentile_approx(axis, [0.25, 0.5, 0.75], 100) for axis in axes)
    )
    scaled = []
    for axis, axis_quartiles in zip(axes, quartiles.first()):
        q1, median, q3 = axis_quartiles or (0, 0, 0)
        scaled.append((F.col(axis) - median) / (q3 - q1 or 1))

    def select_pivot(offsets: Sequence[float]) -> Column:
        min_coord = F.least(*(value + offset for value, offset in zip(scaled, offsets)))
        return F.max_by(F.struct(*axes), min_coord)

    def is_dominated_by(pivot_col: str) -> Column:
        at_most_pivot = reduce(
            and_, (F.col(axis) <= F.col(pivot_col)[axis] for axis in axes)
        )
        return at_most_pivot & (F.struct(*axes) != F.col(pivot_col))

    pivot_cols = [f"_champion_{index}" for index in range(len(_PIVOT_OFFSETS))]
    pivots = (
        points.groupBy(group)
        .agg(*map(select_pivot, _PIVOT_OFFSETS))
        .toDF(group, *pivot_cols)
    )
    with_pivots = join_lookup(points, pivots, [group])
    return with_pivots.where(~reduce(or_, map(is_dominated_by, pivot_cols))).select(
        points.columns
    )


def compute_pareto_front(
    points: DataFrame, group: str, axes: Sequence[str]
) -> DataFrame:
    """Return the distinct non-dominated points of each group. Values must not be null or NaN.

    After pivot pruning, each batch is reduced map-side to its local front, so that few candidates
    are shuffled. A group that still exceeds the per-task row limit is partitioned further.
    """
    axes = list(axes)
    points = prune_dominated_points(points.select(group, *axes), group, axes)

    def prune_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from (_sweep_front(pdf, axes) for _, pdf in batch.groupby(group))

    candidates = checkpoint(points.mapInPandas(prune_batches, points.schema).distinct())
    max_rows_per_task = limits.get_max_rows_per_task(points.sparkSession)
    if (
        candidates.groupBy(group)
        .count()
        .where(F.col("count") > max_rows_per_task)
        .isEmpty()
    ):
        return _sweep_front_per_group(candidates, [group], axes)
    return _compute_partitioned_front(candidates, group, axes, max_rows_per_task)
