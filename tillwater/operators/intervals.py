"""Merge overlapping or nearby integer intervals, such as years or minutes (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    bounds: tuple[str, str],
    max_gap: int,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap`` apart.

    ``bounds`` names the inclusive start and end columns, which are kept in the output. All
    intervals for a key are processed in one task, so pre-aggregate them to a calendar grain.
    """
    start, end = bounds
    window = Window.partitionBy(*keys).orderBy(start, end)
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    running_window = window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        intervals.withColumn(
            "_opens_run", F.col(start).cast("long") - prev_max_end > max_gap
        )
        .withColumn("_run", F.count_if("_opens_run").over(running_window))
        .groupBy(*keys, "_run")
        .agg(F.min(start).alias(start), F.max(end).alias(end), *aggregates)
        .drop("_run")
    )
