"""Pearson and Spearman correlations between columns, using pairwise complete observations.

A value's rank depends on the paired column, since rows with a null in either column are excluded.
Instead of sorting once per pair, the distinct values of all columns are sorted once, with a null
count per paired column, and every rank is derived from the cumulative counts. Ranks are stored as
one base rank plus an offset per paired column: offsets count only nulls, so they are small or zero
and compress well in a shuffle.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwater.operators.joins import fits_broadcast, salted_join
from tillwater.operators.ordering import with_window_columns
from tillwater.sources.tables import create_small_df
from tillwater.sources.workspace import checkpoint


def _count_values(rows: DataFrame) -> DataFrame:
    """Count rows and nulls in each paired column, per column index and value (including null)."""
    null_flags = {f"without_{name}": F.isnull(name) for name in rows.columns}
    return (
        rows.withColumns(null_flags)
        .select(
            *null_flags, F.posexplode(F.array(*rows.columns)).alias("column", "value")
        )
        .groupBy("column", "value")
        .agg(
            F.count("*").alias("n_rows"),
            *(F.count_if(flag).alias(flag) for flag in null_flags),
        )
    )


def _compute_mean_ranks(counts: DataFrame, paired_columns: Sequence[str]) -> DataFrame:
    """Compute each value's mean ``rank`` in its column and the offset to subtract for each pair."""
    running_sums = {
        f"{name}_so_far": F.col(name) for name in counts.drop("column", "value").columns
    }
    non_null = counts.filter(F.isnotnull("value"))
    ranked = with_window_columns(
        non_null, ["column"], ["value"], running=running_sums, by_quantiles=True
    )
    rank = F.col("n_rows_so_far") - (F.col("n_rows") - 1) / 2
    offsets = (
        (F.col(f"without_{name}_so_far") - F.col(f"without_{name}") / 2).alias(
            f"offset_{name}"
        )
        for name in paired_columns
    )
    return ranked.select("column", "value", rank.alias("rank"), *offsets)


def _with_ranks(rows: DataFrame) -> DataFrame:
    """Add ``<column>_rank`` for every column, and ``<column>_offset_<other>`` for every pair."""
    columns = rows.columns
    counts = checkpoint(_count_values(rows))
    ranks = checkpoint(_compute_mean_ranks(counts, columns))
    can_broadcast = dict(ranks.groupBy("column").agg(fits_broadcast(ranks)).collect())

    def get_column_values(name: str, df: DataFrame) -> DataFrame:
        column_values = df.filter(F.col("column") == columns.index(name))
        return column_values.drop("column").withColumnRenamed("value", name)

    def get_column_ranks(name: str) -> DataFrame:
        column_ranks = get_column_values(name, ranks).drop(f"offset_{name}")
        return column_ranks.toDF(
            name, *(f"{name}_{suffix}" for suffix in column_ranks.columns[1:])
        )

    # High-cardinality columns need a shuffle join, so join them first while rows are still narrow.
    for index, name in sorted(
        enumerate(columns), key=lambda entry: can_broadcast.get(entry[0], True)
    ):
        if can_broadcast.get(index, True):
            rows = rows.join(F.broadcast(get_column_ranks(name)), name, "left")
        else:
            key_counts = get_column_values(name, counts)
            rows = checkpoint(
                salted_join(
                    rows, get_column_ranks(name), [name], "left", key_counts=key_counts
                )
            )
    return rows


def _correlation(x: str, y: str) -> Column:
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def pairwise_correlations(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_rows``, ``pearson`` and ``spearman`` for each pair of columns.

    Each pair appears once, with ``column_a`` sorting before ``column_b`` by name. Both correlations
    are null if the pair has fewer than two complete rows, or either column is constant over them.
    """
    columns = sorted(columns)
    pairs = list(combinations(columns, 2))
    stack_args = ", ".join(
        f"{pair_id}, `{a}`, `{b}`, `{a}_rank` - `{a}_offset_{b}`, `{b}_rank` - `{b}_offset_{a}`"
        for pair_id, (a, b) in enumerate(pairs)
    )
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    correlations = (
        _with_ranks(rows.select(columns))
        .selectExpr(
            f"stack({len(pairs)}, {stack_args}) AS (pair, x, y, x_rank, y_rank)"
        )
        .filter(F.isnotnull("x") & F.isnotnull("y"))
        .groupBy("pair")
        .agg(
            F.count("*").alias("n_rows"),
            F.when(both_vary, _correlation("x", "y")).alias("pearson"),
            F.when(both_vary, _correlation("x_rank", "y_rank")).alias("spearman"),
        )
    )
    pair_rows = [(pair_id, a, b) for pair_id, (a, b) in enumerate(pairs)]
    all_pairs = create_small_df(
        rows.sparkSession, pair_rows, "pair int, column_a string, column_b string"
    )
    return (
        all_pairs.join(correlations, "pair", "left").drop("pair").fillna({"n_rows": 0})
    )
