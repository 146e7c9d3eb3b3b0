"""Tests comparing the generic operators with brute-force results on skewed and degenerate inputs."""

import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, get_physical_plan
from tillwater.operators import correlation, joins, neighbours, ordering
from tillwater.operators.fixed_effects import fit_unit_effects
from tillwater.operators.intervals import merge_intervals
from tillwater.operators.joins import Lookup, salted_join
from tillwater.operators.kmeans import kmeans
from tillwater.operators.ordering import with_window_columns, with_global_row_number
from tillwater.operators.pareto import prune_dominated_points, compute_pareto_front
from tillwater.session import session_settings
from tillwater.sources.tables import create_small_df
from tillwater.sources.workspace import checkpoint

AXES = ["x", "y", "z"]


@pytest.fixture
def skewed(spark):
    """Return 600 rows: half share a hot key, a sixth have a null key, and some values are null."""
    key = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 3 > 0 THEN string(id % 50) END AS key"
    value = "CASE WHEN id % 7 > 0 THEN id % 11 END AS value"
    return spark.range(600, numPartitions=6).selectExpr("id", key, value)


def create_points_df(spark, points: np.ndarray):
    rows = [(f"p{index:05}", *point) for index, point in enumerate(points.tolist())]
    return create_small_df(spark, rows, "name string, x double, y double, z double")


def test_global_row_number_matches_unpartitioned_window(skewed, as_if_huge):
    order_by = [F.desc_nulls_last("value"), "id"]
    expected_df = skewed.withColumn(
        "rank", F.row_number().over(Window.orderBy(*order_by))
    )
    assert_rows_equal(with_global_row_number(skewed, order_by, "rank"), expected_df)


@pytest.mark.parametrize("keys", [["key"], []])
def test_window_columns_match_native_windows_across_range_partitions(
    skewed, as_if_huge, keys
):
    value = F.col("value")
    group_window = Window.partitionBy(*keys)
    ordered_window = group_window.orderBy(F.desc("id"))
    result_df = with_window_columns(
        skewed,
        keys,
        [F.desc("id")],
        running={"so_far": value},
        total={"overall": value},
        previous={"before": value},
        following={"after": value},
    )
    sums = (
        F.zeroifnull(F.sum(value).over(window))
        for window in (ordered_window, group_window)
    )
    lag_and_lead = (
        offset_fn(value).over(ordered_window) for offset_fn in (F.lag, F.lead)
    )
    assert_rows_equal(result_df, skewed.select("*", *sums, *lag_and_lead))


@pytest.mark.parametrize(
    "numbers",
    [[], [np.nan], [np.inf], [np.nan, np.inf, -np.inf, *map(float, range(-90, 90))]],
)
def test_window_columns_by_quantiles_match_native_windows(spark, as_if_huge, numbers):
    rows = [
        (key, x, n % 5 or None) for key in ("a", None) for n, x in enumerate(numbers)
    ]
    df = create_small_df(spark, rows, "key string, x double, value int")
    value = F.col("value")
    result_df = with_window_columns(
        df,
        ["key"],
        ["x"],
        running={"sum": value},
        previous={"before": value},
        by_quantiles=True,
    )
    ordered_window = Window.partitionBy("key").orderBy("x")
    expected = F.zeroifnull(F.sum(value).over(ordered_window)), F.lag(value).over(
        ordered_window
    )
    assert_rows_equal(result_df, df.select("*", *expected))


def test_pairwise_correlations_match_pandas_with_ties_duplicates_and_nulls(
    skewed, either_method
):
    df = skewed.union(skewed.where("id < 50")).selectExpr(
        "double(value) AS x",
        "IF(key = 'hot', IF(id % 4 = 0, 0D, -0D), id * 37 % 101 + length(key)) AS y",
        "IF(id % 5 > 0, double(id), NULL) AS z",
    )
    pdf, expected = df.toPandas(), []
    for a, b in combinations(AXES, 2):
        pair = pdf[[a, b]].dropna()
        expected.append((a, b, len(pair), pair.corr()[a][b], pair.rank().corr()[a][b]))
    assert_rows_equal(correlation.pairwise_correlations(df, AXES), expected)


def test_correlations_count_and_sort_values_only_once(skewed, as_if_huge, monkeypatch):
    shuffles = []

    def spy_checkpoint(df):
        shuffles.extend(
            re.findall(r"Arguments: (hash|range)partitioning", get_physical_plan(df))
        )
        return checkpoint(df)

    for module in (correlation, joins, ordering):
        monkeypatch.setattr(module, "checkpoint", spy_checkpoint)
    correlation.pairwise_correlations(skewed, ["id", "value"])
    # One shuffle to count values, one to sort them, two for per-range totals, and two per join.
    assert shuffles == ["hash"] * 8


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_huge, how):
    rows = [("hot", 1), ("hot", 2), ("7", 3), (None, 4), ("unused", 5)]
    lookup_df = create_small_df(spark, rows, "key string, label int")
    assert_rows_equal(
        salted_join(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


def test_salting_spreads_hot_key_across_partitions(spark, skewed, as_if_huge):
    joined_df = salted_join(
        skewed, create_small_df(spark, [["hot"]], "key string"), ["key"]
    )
    assert joined_df.select(F.spark_partition_id()).distinct().count() > 2


def test_salting_with_precomputed_counts_spreads_hot_and_null_keys(
    spark, skewed, as_if_huge
):
    counts_df = skewed.groupBy("key").agg(F.count("*").alias("n_rows"))
    lookup_df = create_small_df(spark, [["hot"]], "key string")
    joined_df = salted_join(skewed, lookup_df, ["key"], "left", key_counts=counts_df)
    key_partitions = set(joined_df.select("key", F.spark_partition_id()).collect())
    for key in ("hot", None):
        assert sum(row.key == key for row in key_partitions) > 2


def test_broadcast_threshold_uses_bytes_not_row_count(spark):
    with session_settings(spark, {"spark.tillwater.broadcastBytes": "1000"}):
        assert Lookup(
            create_small_df(spark, [["a"]] * 10, "key string"), ["key"]
        ).is_small
        long_text_df = create_small_df(
            spark, [("a", ["b" * 2000])], "key string, notes array<string>"
        )
        assert not Lookup(long_text_df, ["key"]).is_small


def test_intervals_merge_when_nested_duplicated_or_within_max_gap(spark):
    intervals = [(1, 10), (2, 3), (12, 12), (15, 16), (15, 16), (19, 19)]
    intervals_df = create_small_df(
        spark, [("a", *bounds) for bounds in intervals], "key string, lo int, hi int"
    )
    merged_df = merge_intervals(intervals_df, ["key"], ("lo", "hi"), 2, [F.count("*")])
    assert_rows_equal(merged_df, [("a", 1, 12, 3), ("a", 15, 16, 2), ("a", 19, 19, 1)])


def test_pareto_front_matches_brute_force(spark, either_method):
    rng = np.random.default_rng(3)
    xy = rng.integers(0, 12, (150, 2))
    groups = [
        rng.integers(0, 6, (120, 3)),
        np.column_stack([xy, rng.integers(0, 3, 150) - xy.sum(axis=1)]),
        np.ones((30, 3)),
        np.array([[np.inf, 0, 0], [0, 0, -np.inf], [1, 1, 1]]),
    ]
    rows, expected = [], set()
    for group, points in enumerate(groups):
        for point in points.astype(float).tolist():
            rows.append((group, *point))
            if not ((points >= point).all(axis=1) & (points > point).any(axis=1)).any():
                expected.add(rows[-1])
    points = create_small_df(
        spark, rows, "g int, x double, y double, z double"
    ).repartition(16)
    assert_rows_equal(compute_pareto_front(points, "g", AXES), expected)


def test_pruning_removes_most_points_without_pandas_udf(spark):
    axes = [(F.rand(seed) * 100**seed).alias(axis) for seed, axis in enumerate(AXES)]
    points_df = spark.range(40_000, numPartitions=1).select(
        (F.col("id") % 2).alias("g"), *axes
    )
    candidates_df = prune_dominated_points(checkpoint(points_df), "g", AXES)
    assert (
        "Pandas" not in get_physical_plan(candidates_df)
        and 0 < candidates_df.count() < 4000
    )


def clouds(n_points: int, seed: int = 5) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 4, (6, 3))
    return centres[rng.integers(6, size=n_points)] + rng.normal(size=(n_points, 3))


@pytest.mark.parametrize(
    "points",
    [
        pytest.param(
            np.vstack([clouds(3000), [[1e6, 0, 0]]]), id="clouds and an outlier"
        ),
        pytest.param(
            np.vstack([clouds(400), np.zeros((200, 3))]), id="a third at one place"
        ),
        pytest.param(
            np.indices((8, 8, 8), dtype=float).reshape(3, -1).T, id="ties everywhere"
        ),
        pytest.param(clouds(300) * [1, 0, 0], id="on a line"),
        pytest.param(clouds(3), id="too few"),
        pytest.param(clouds(1), id="alone"),
    ],
)
def test_nearest_neighbours_match_brute_force(spark, points):
    expected = []
    for index, point in enumerate(points):
        distances = np.linalg.norm(points - point, axis=1)
        nearest = [
            neighbour
            for neighbour in distances.argsort(kind="stable")[:6]
            if neighbour != index
        ][:5]
        for rank, neighbour in enumerate(nearest, start=1):
            expected.append(
                (f"p{index:05}", rank, f"p{neighbour:05}", float(distances[neighbour]))
            )
    result_df = neighbours.find_nearest_neighbours(
        create_points_df(spark, points), "name", AXES, 5
    )
    assert_rows_equal(result_df, expected)


@pytest.mark.parametrize(
    ("points", "n_clusters"),
    [
        (clouds(1500), 5),
        (np.random.default_rng(1).uniform(size=(900, 3)), 5),
        (np.vstack([np.zeros((900, 3)), clouds(4)]), 5),
        (np.repeat(clouds(3), 20, axis=0), 3),
        (clouds(1), 1),
    ],
)
def test_kmeans_converges_to_non_empty_clusters_numbered_by_min_name(
    spark, points, n_clusters
):
    rows = sorted(
        kmeans(create_points_df(spark, points), "name", AXES, 5, seed=1).collect()
    )
    labels = np.array([row.cluster_no for row in rows]) - 1
    assert list(dict.fromkeys(labels)) == list(range(n_clusters))

    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(n_clusters)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), labels]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances, abs=1e-9)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99


def test_kmeans_does_not_depend_on_partitioning(spark):
    points_df = create_points_df(spark, clouds(800))
    single_partition_df, multi_partition_df = (
        kmeans(points_df.repartition(n), "name", AXES, 5, seed=9) for n in (1, 7)
    )
    assert_rows_equal(single_partition_df, multi_partition_df)


def test_unit_effects_match_least_squares_per_connected_component(spark, either_method):
    chain = ["Ax", "Ax", "Ay", "Bx", "By", "By", "Cy", "Cz", "Dz"]
    components = [chain, ["Ev", "Fv", "Fv"], ["Gw"]]
    rng = np.random.default_rng(4)
    rows = []
    expected = []
    for cells in components:
        units, items = (sorted({cell[factor] for cell in cells}) for factor in (0, 1))
        design = np.array(
            [[name in cell for name in units + items] for cell in cells], dtype=float
        )
        values = rng.normal(size=len(cells))
        effects = np.linalg.lstsq(design, values, rcond=None)[0][: len(units)]
        counts = design.sum(axis=0)[: len(units)]
        centred = effects - np.average(effects, weights=counts)
        expected += zip(units, counts.astype(int).tolist(), centred.tolist())
        rows += [(*cell, value) for cell, value in zip(cells, values.tolist())]
    observations_df = create_small_df(
        spark, rows, "shop string, product string, value double"
    )
    assert_rows_equal(
        fit_unit_effects(observations_df, "shop", "product", F.col("value")), expected
    )
