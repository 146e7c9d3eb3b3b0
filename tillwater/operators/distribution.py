"""Exact order statistics per group, without collecting a group's values in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwater.operators.ordering import with_window_columns


def value_positions(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and distinct value, with its position range in ascending order.

    ``first_position`` and ``last_position`` are 1-based; ``n_values`` is the size of the group.
    """
    frequency = F.col("n_copies")
    counts_df = df.groupBy(*keys, value_col).agg(F.count("*").alias("n_copies"))
    positions_df = with_window_columns(
        counts_df,
        keys,
        [value_col],
        running={"last_position": frequency},
        total={"n_values": frequency},
    )
    return positions_df.withColumn(
        "first_position", F.col("last_position") - frequency + 1
    )


def value_at(value_col: str, position: Column) -> Column:
    """Aggregate ``value_positions`` output to the value at an integer position."""
    in_range = position.between(F.col("first_position"), F.col("last_position"))
    return F.max(F.when(in_range, F.col(value_col)))


def interpolated_percentile(value_col: str, quantile: float) -> Column:
    """Aggregate ``value_positions`` output to a linearly interpolated percentile."""
    position = 1 + quantile * (F.col("n_values") - 1)
    lower = value_at(value_col, F.floor(position))
    upper = value_at(value_col, F.ceil(position))
    interpolated = lower + F.max(position - F.floor(position)) * (upper - lower)
    return F.when(upper == lower, lower).otherwise(interpolated)


def gini(value_col: str) -> Column:
    """Aggregate ``value_positions`` output to the Gini coefficient. Values must be positive."""
    value_total = F.col(value_col) * F.col("n_copies")
    weight = F.col("first_position") + F.col("last_position") - F.col("n_values") - 1
    return F.sum(weight * value_total) / (F.max("n_values") * F.sum(value_total))
