"""Two-way fixed effects: decompose each value into a unit effect and an item effect.

Rows are first aggregated by unit and item. Eliminating the unit effects from the normal equations
leaves a graph Laplacian system over the items alone. With few items, the matrix is aggregated on
the cluster and solved directly. With many, it is never materialised and the conjugate gradient
method runs on DataFrames. Neither approach limits the number of units.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwater import limits
from tillwater.operators.joins import join_lookup
from tillwater.sources.tables import create_small_df
from tillwater.sources.workspace import checkpoint

RELATIVE_TOLERANCE = 1e-11
MAX_ITERATIONS = 10_000

_ENTRY_SCHEMA = "row long, column long, entry double"


def _weighted_mean(value: Column) -> Column:
    return F.sum(F.col("n") * value) / F.sum("n")


def _build_partial_system(
    batches: Iterator[pa.RecordBatch], n_items: int
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's sparse system entries. Column ``n_items`` is the right-hand side."""
    system = np.zeros((n_items, n_items + 1))
    for batch in batches:
        cells = batch.column("cells")
        unit = cells.value_parent_indices().to_numpy()
        item, n, mean = (field.to_numpy() for field in cells.flatten().flatten())
        unit_counts = np.bincount(unit, n)
        weights = np.zeros((len(batch), n_items))
        weights[unit, item] = n / np.sqrt(unit_counts[unit])
        demeaned = mean - (np.bincount(unit, n * mean) / unit_counts)[unit]
        system[:, :-1] += weights.T @ weights
        system[:, -1] += np.bincount(item, n * demeaned, n_items)
    rows, columns = system.nonzero()
    yield pa.record_batch(
        {"row": rows, "column": columns, "entry": system[rows, columns]}
    )


def _solve_directly(cells: DataFrame, items: list[str]) -> DataFrame:
    spark, n_items = cells.sparkSession, len(items)
    item_index_df = create_small_df(spark, enumerate(items), "number int, item string")
    entries = (
        cells.join(F.broadcast(item_index_df), "item")
        .groupBy("unit")
        .agg(F.collect_list(F.struct("number", "n", "mean")).alias("cells"))
        .select("cells")
        .mapInArrow(
            lambda batches: _build_partial_system(batches, n_items), _ENTRY_SCHEMA
        )
        .groupBy("row", "column")
        .agg(F.sum("entry"))
    )
    rows, columns, values = (column.to_numpy() for column in entries.toArrow().columns)
    system = np.zeros((n_items, n_items + 1))
    system[rows, columns] = values
    adjacency, rhs = system[:, :-1], system[:, -1]

    labels, new_labels = None, np.arange(n_items)
    while not np.array_equal(labels, new_labels):
        labels = new_labels
        new_labels = np.where(adjacency > 0, labels[labels], n_items).min(
            axis=1, initial=n_items
        )
    # Fix one item per connected component at zero so the solution is unique.
    is_free = labels != np.arange(n_items)
    np.fill_diagonal(adjacency, 0)
    laplacian = np.diag(adjacency.sum(axis=1)) - adjacency
    effects = np.zeros(n_items)
    effects[is_free] = np.linalg.solve(
        laplacian[np.ix_(is_free, is_free)], rhs[is_free]
    )
    solution = zip(items, effects.tolist(), (items[label] for label in labels))
    solution_df = create_small_df(
        spark, solution, "item string, item_effect double, component string"
    )
    return cells.join(F.broadcast(solution_df), "item")


def _find_item_components(cells: DataFrame) -> DataFrame:
    """Find connected components of items that share units, each labelled by its smallest item."""
    labels = checkpoint(
        cells.select("item", F.col("item").alias("component")).distinct()
    )
    min_label = F.min("component").alias("component")
    while True:
        unit_labels = (
            join_lookup(cells, labels, ["item"]).groupBy("unit").agg(min_label)
        )
        item_labels = checkpoint(
            join_lookup(cells, unit_labels, ["unit"]).groupBy("item").agg(min_label)
        )
        # Pointer jumping halves the length of long chains on each iteration.
        new_labels = join_lookup(
            item_labels, item_labels.toDF("component", "further"), ["component"]
        )
        new_labels = checkpoint(
            new_labels.select("item", F.col("further").alias("component"))
        )
        if new_labels.subtract(labels).isEmpty():
            return new_labels
        labels = new_labels


def _sum_within_units(cells: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Return each item's total weight and weighted sum of deviations from the unit means."""
    unit_means = cells.groupBy("unit").agg(
        _weighted_mean(F.col(value_col)).alias("unit_mean")
    )
    deviation = F.sum(F.col("n") * (F.col(value_col) - F.col("unit_mean")))
    joined_df = join_lookup(cells, unit_means, ["unit"])
    return joined_df.groupBy("item").agg(
        F.sum("n").alias("weight"), deviation.alias(output_col)
    )


def _solve_conjugate_gradient(cells: DataFrame) -> DataFrame:
    """Solve for item effects by conjugate gradient, preconditioned by each item's row count."""
    effect = F.col("item_effect")
    residual = F.col("residual")
    direction = F.col("direction")
    preconditioned = residual / F.col("weight")

    def collect_sum(df: DataFrame, value: Column) -> float:
        return df.agg(F.sum(value)).first()[0]

    initial_columns = {"item_effect": F.lit(0.0), "direction": preconditioned}
    state = checkpoint(
        _sum_within_units(cells, "mean", "residual").withColumns(initial_columns)
    )
    error = collect_sum(state, residual * preconditioned)
    tolerance = RELATIVE_TOLERANCE**2 * collect_sum(
        cells, F.col("n") * F.col("mean") ** 2
    )
    for _ in range(MAX_ITERATIONS):
        if error <= tolerance:
            solution_df = state.select("item", effect).join(
                _find_item_components(cells), "item"
            )
            return join_lookup(cells, solution_df, ["item"])
        cell_directions = join_lookup(cells, state.select("item", direction), ["item"])
        matvec_df = _sum_within_units(cell_directions, "direction", "image").drop(
            "weight"
        )
        state = checkpoint(state.drop("image").join(matvec_df, "item"))
        step = error / collect_sum(state, direction * F.col("image"))
        state = state.withColumns(
            {
                "item_effect": effect + step * direction,
                "residual": residual - step * F.col("image"),
            }
        )
        prev_error = error
        error = collect_sum(state, residual * preconditioned)
        state = state.withColumn(
            "direction", preconditioned + error / prev_error * direction
        )
    raise RuntimeError(f"The effects did not converge in {MAX_ITERATIONS} steps")


def fit_unit_effects(
    df: DataFrame, unit_col: str, item_col: str, value: Column
) -> DataFrame:
    """Return each unit's ``n_rows`` and least-squares ``effect``, controlling for item effects.

    ``value`` must be finite. Effects have a row-weighted mean of zero within each connected
    component of units that share items.
    """
    cells = checkpoint(
        df.groupBy(F.col(unit_col).alias("unit"), F.col(item_col).alias("item")).agg(
            F.count("*").alias("n"), F.avg(value).alias("mean")
        )
    )
    max_items = limits.get_max_dense_unknowns(df.sparkSession)
    items = sorted(
        row.item for row in cells.select("item").distinct().take(max_items + 1)
    )
    fits_on_driver = len(items) <= max_items
    solution_df = (
        _solve_directly(cells, items)
        if fits_on_driver
        else _solve_conjugate_gradient(cells)
    )

    adjusted_mean = _weighted_mean(F.col("mean") - F.col("item_effect"))
    unit_means = solution_df.groupBy("unit", "component").agg(
        F.sum("n").alias("n_rows"), adjusted_mean.alias("level")
    )
    component_means = solution_df.groupBy("component").agg(
        adjusted_mean.alias("centre")
    )
    return join_lookup(unit_means, component_means, ["component"]).select(
        F.col("unit").alias(unit_col),
        "n_rows",
        (F.col("level") - F.col("centre")).alias("effect"),
    )
