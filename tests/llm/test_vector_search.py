"""Tests for top-k vector search against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import run_corpus_sql
from tests.support import assert_rows_equal
from tillwater.llm import queries, queries_sql
from tillwater.llm.cover_tree import CoverTree, DualTreeSearch
from tillwater.llm.vector_search import top_inner_products
from tillwater.sources.tables import create_small_df

SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_points(n_points: int, dim: int, spread: int) -> np.ndarray:
    rng = np.random.default_rng(dim)
    centres = rng.integers(-1000, 1000, (30, dim))
    return centres[rng.integers(0, 30, n_points)] + rng.integers(
        0, spread, (n_points, dim)
    )


def brute_force_top_k(
    query_id: int, query: np.ndarray, points: np.ndarray, k: int
) -> list[tuple]:
    scored = [
        (vec_id, score)
        for vec_id, score in enumerate((points @ query).tolist())
        if vec_id != query_id
    ]
    return sorted(scored, key=lambda entry: (-entry[1], entry[0]))[:k]


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree(np.random.default_rng(0).random((2000, 2)), leaf_size=8)
    for node, children in enumerate(tree.children):
        points = tree.points[tree.first[node] : tree.end[node]]
        assert (
            np.linalg.norm(points - tree.centres[node], axis=1).max()
            <= tree.radii[node] + 1e-12
        )
        if len(children):
            centres = tree.centres[children]
            scale = tree.radii[node] / 2
            distances = np.linalg.norm(centres[:, None] - centres, axis=2)
            assert (centres[0] == tree.centres[node]).all()
            assert (
                tree.radii[children].max()
                <= scale
                < distances[np.triu_indices(len(distances), 1)].min()
            )


@pytest.mark.parametrize(
    ("points", "most_scored"),
    [
        (make_clustered_points(3000, 3, 40), 0.15),
        (make_clustered_points(3000, 64, 20), 0.15),
        (make_clustered_points(3000, 8, 1), 0.3),
        (np.random.default_rng(1).integers(-2, 3, (1500, 40)), 1),
        (2**29 + np.random.default_rng(2).integers(0, 3, (400, 4)), 1),
    ],
    ids=["flat", "wide", "copies", "noise with ties", "beyond exact floats"],
)
def test_pruned_search_matches_brute_force(points, most_scored):
    ids = np.arange(len(points))
    search = DualTreeSearch(
        (ids[::5], points[::5]), (ids, points), k=5, leaf_size=16
    ).run()
    for query_id, result_ids, scores in list(
        zip(search.query_ids, search.found, search.scores)
    )[::3]:
        assert list(zip(result_ids, scores)) == brute_force_top_k(
            query_id, points[query_id], points, 5
        )
    assert search.n_scored <= most_scored * len(points) * len(points[::5])


def test_splitting_queries_and_candidates_into_blocks_preserves_results(spark):
    points = make_clustered_points(300, 4, 3)
    vectors_df = create_small_df(spark, enumerate((points / 4 + 0.1).tolist()), SCHEMA)
    result_df = top_inner_products(
        vectors_df.filter("vec_id < 120"), vectors_df, k=3, scale=4, block_values=256
    )
    assert_rows_equal(
        result_df,
        [
            (query_id, rank, *entry)
            for query_id in range(120)
            for rank, entry in enumerate(
                brute_force_top_k(query_id, points[query_id], points, 3), start=1
            )
        ],
    )


def test_handles_edge_case_vectors_and_empty_inputs(spark):
    invalid_rows = [
        (7, None),
        (8, [1, None]),
        (9, [math.nan]),
        (10, [-math.inf]),
        (None, [9]),
    ]
    rows = [
        (0, [1.9, -0.5]),
        (0, [1.9, -0.5]),
        (1, [3]),
        (2, []),
        (3, [2, 2]),
        (3, [2, 2]),
        *invalid_rows,
    ]
    vectors_df = create_small_df(spark, rows, SCHEMA).withColumns(
        {"score": F.lit(0), "vector": F.lit(0)}
    )
    queries_df = vectors_df.filter("vec_id NOT IN (1, 2, 3)")
    expected = [(0, 1, 1, 3), (0, 2, 2, 0), (0, 3, 3, 0), (0, 4, 3, 0)]
    assert_rows_equal(top_inner_products(queries_df, vectors_df, scale=1), expected)
    assert top_inner_products(vectors_df.limit(0), vectors_df).isEmpty()
    assert top_inner_products(vectors_df, vectors_df.limit(0)).isEmpty()


def test_scores_are_exact_for_large_norm_queries_and_candidates(spark):
    points = np.array([[1, 2], [10**7, 1], [-3, 1], [2, -1], [5, -(10**7)], [0, 0]])
    vectors_df = create_small_df(
        spark, enumerate(points.astype(float).tolist()), SCHEMA
    )
    expected = [
        (query_id, rank, *entry)
        for query_id, point in enumerate(1024 * points)
        for rank, entry in enumerate(
            brute_force_top_k(query_id, point, 1024 * points, 3), start=1
        )
    ]
    assert_rows_equal(
        top_inner_products(vectors_df, vectors_df, k=3, block_values=4), expected
    )


def test_long_overflow_raises_only_for_returned_scores(spark):
    queries_df = create_small_df(spark, [(0, [1.0, 1.0, 1.0])], SCHEMA)
    rows = [(1, [1e308, 3.0, -1e308]), (2, [-2.0]), (3, [-1e30]), (4, [1e30])]
    candidates_df = create_small_df(spark, rows, SCHEMA)
    result_df = top_inner_products(
        queries_df, candidates_df.filter("vec_id < 4"), k=2, scale=2
    )
    assert_rows_equal(result_df, [(0, 1, 1, 12), (0, 2, 2, -8)])
    with pytest.raises(Exception, match="Score of 4 for query 0 does not fit a long"):
        top_inner_products(queries_df, candidates_df, k=2, scale=2).collect()


def test_query_matches_reference_sql(spark, large_tables):
    expected = run_corpus_sql(queries_sql.NEAREST_VECTORS, large_tables)
    assert_rows_equal(queries.nearest_vectors(spark, large_tables), expected)
