"""Exact top-k search by inner product.

Queries and candidates are partitioned into blocks of bounded size. For each pair of blocks, a task
builds a cover tree on each side and runs a dual-tree search; a window then merges the top-k results.
Vectors whose scores could overflow 64 bits are scored separately with arbitrary-precision integers.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwater.llm.batches import column
from tillwater.llm.cover_tree import NO_SCORE, DualTreeSearch
from tillwater.operators.ordering import top_n_per_group

# Minimum rows per block when splitting candidates further to use all cores.
_MIN_BLOCK_SIZE = 2048
# Big integers are Python objects, so convert only this many vectors per side at a time.
_WIDE_ROWS = 512
# "overflow" is 1 for a score above the range of a long, -1 for one below it, and 0 otherwise.
_TOP_K_COLUMNS = ["query_id", "vec_id", "score", "overflow"]


def _quantise_vectors(
    df: DataFrame, id_column: str, vector: str, scale: int
) -> DataFrame:
    """Quantise valid rows' vectors, keeping the original in ``oversized`` if overflow is possible."""
    raw_vector = column(vector).cast("array<double>").alias("given")
    # This comparison rejects null and NaN components as well as infinite ones.
    is_finite = F.forall("given", lambda x: F.abs(x) < math.inf)
    # Large doubles are already integral, and floor() would clamp them to the range of a long.
    quantised = F.transform(
        "vector", lambda x: F.when(F.abs(x) < 2.0**53, F.floor(x)).otherwise(x)
    )
    sq_norm_bound = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2
    )
    return (
        df.select(column(id_column).cast("long").alias("id"), raw_vector)
        .filter(F.col("id").isNotNull() & is_finite)
        .withColumn("vector", F.transform("given", lambda x: x * scale))
        .withColumn("oversized", F.when(sq_norm_bound >= 2.0**63, F.col("given")))
        .select("id", quantised.alias("vector"), "oversized")
    )


def _to_matrix(block: pa.Table, dim: int) -> tuple[np.ndarray, np.ndarray]:
    lengths = pc.list_value_length(block["vector"]).to_numpy()
    matrix = np.zeros((len(block), dim))
    matrix[np.arange(dim) < lengths[:, None]] = pc.list_flatten(
        block["vector"]
    ).to_numpy()
    return block["id"].to_numpy(), matrix


def _iter_bigint_matrices(
    block: pa.Table, dim: int, scale: int
) -> Iterator[tuple[list, np.ndarray]]:
    """Yield batches of ids and vectors as Python ints, exact even if scaling overflows a double."""
    for batch in block.to_batches(_WIDE_ROWS):
        matrix = np.zeros((len(batch), dim), object)
        for values, row in zip(matrix, batch.to_pylist()):
            for i, x in enumerate(row["vector"]):
                values[i] = (
                    int(x) if math.isfinite(x) else int(row["oversized"][i]) * scale
                )
        yield batch["id"].to_pylist(), matrix


def _bigint_top_k(
    query_block: pa.Table,
    data_block: pa.Table,
    dim: int,
    scale: int,
    k: int,
    skip_own_id: bool,
) -> Iterator[tuple[int, int, int, int]]:
    """Yield each query's top ``k`` candidates by brute force, as rows of ``_TOP_K_COLUMNS``."""
    if not (len(query_block) and len(data_block)):
        return
    top_k = defaultdict(list)
    for ids, candidates in _iter_bigint_matrices(data_block, dim, scale):
        for query_ids, queries in _iter_bigint_matrices(query_block, dim, scale):
            for query_id, neg_score in zip(query_ids, -queries @ candidates.T):
                scored = [
                    pair
                    for pair in zip(neg_score, ids)
                    if not skip_own_id or pair[1] != query_id
                ]
                top_k[query_id] = heapq.nsmallest(k, top_k[query_id] + scored)
    for query_id, pairs in top_k.items():
        for neg_score, vec_id in pairs:
            overflow = (-neg_score >= 2**63) - (-neg_score < -(2**63))
            yield query_id, vec_id, 0 if overflow else -neg_score, overflow


def _assign_block(n_blocks: int) -> Column:
    # Include the partition id in the hash so that duplicate rows also spread across blocks.
    return F.pmod(
        F.xxhash64("id", "vector", F.spark_partition_id()), F.lit(n_blocks)
    ).cast("int")


def _replicate_to_all_blocks(n_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    *,
    k: int = 10,
    scale: int = 1024,
    id_column: str = "vec_id",
    vector: str = "embedding",
    skip_own_id: bool = True,
    block_values: int = 1 << 22,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Each component x is quantised to floor(``scale`` * x), so scores are exact integers. Ranks start
    at 1, with ties broken by the smaller id. A task holds about ``block_values`` components per side.

    Rows with a null id or vector, or with a null or non-finite component, are dropped. The search
    fails if a top-k score overflows a long. Shorter vectors are zero-padded. Candidates are not
    deduplicated; queries are deduplicated by id, keeping the greatest vector. If there are fewer
    than ``k`` candidates, all are returned; a query with no candidates produces no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    candidate_df = _quantise_vectors(candidates, id_column, vector, scale)
    query_df = _quantise_vectors(queries, id_column, vector, scale)
    max_vector = F.max(F.struct("vector", "oversized")).alias("greatest")
    query_df = query_df.groupBy("id").agg(max_vector).select("id", "greatest.*")
    (n_queries, query_dim), (n_candidates, candidate_dim) = (
        df.agg(F.count("*"), F.max(F.array_size(column(vector)))).first()
        for df in (queries, candidates)
    )
    dim = max(query_dim or 1, candidate_dim or 1)
    n_query_blocks, n_data_blocks = (
        max(1, -(-n_rows * dim // block_values)) for n_rows in (n_queries, n_candidates)
    )
    n_cores = candidates.sparkSession.sparkContext.defaultParallelism
    n_data_blocks = max(n_data_blocks, min(n_cores, n_candidates // _MIN_BLOCK_SIZE))

    def search_blocks(query_block: pa.Table, data_block: pa.Table) -> pa.Table:
        (regular_queries, oversized_queries), (regular_data, oversized_data) = (
            [
                block.filter(predicate(block["oversized"]))
                for predicate in (pc.is_null, pc.is_valid)
            ]
            for block in (query_block, data_block)
        )
        bigint_rows = [
            *_bigint_top_k(oversized_queries, data_block, dim, scale, k, skip_own_id),
            *_bigint_top_k(regular_queries, oversized_data, dim, scale, k, skip_own_id),
        ]
        block_top_k = np.array(bigint_rows, np.int64).reshape(-1, len(_TOP_K_COLUMNS)).T
        if len(regular_queries) and len(regular_data):
            inputs = _to_matrix(regular_queries, dim), _to_matrix(regular_data, dim)
            search = DualTreeSearch(*inputs, k, skip_own_id).run()
            row, rank = np.nonzero(search.scores != NO_SCORE)
            matches = [
                search.query_ids[row],
                search.found[row, rank],
                search.scores[row, rank],
            ]
            block_top_k = np.hstack([block_top_k, [*matches, np.zeros_like(row)]])
        return pa.table(list(block_top_k), _TOP_K_COLUMNS)

    query_df = query_df.withColumn("query_block", _assign_block(n_query_blocks))
    query_df = query_df.withColumn(
        "data_block", _replicate_to_all_blocks(n_data_blocks)
    )
    candidate_df = candidate_df.withColumn("data_block", _assign_block(n_data_blocks))
    candidate_df = candidate_df.withColumn(
        "query_block", _replicate_to_all_blocks(n_query_blocks)
    )
    block_keys = ["query_block", "data_block"]
    block_top_k = (
        query_df.groupBy(*block_keys)
        .cogroup(candidate_df.groupBy(*block_keys))
        .applyInArrow(
            search_blocks, ", ".join(f"{name} long" for name in _TOP_K_COLUMNS)
        )
    )
    order_by = [F.desc("overflow"), F.desc("score"), "vec_id"]
    ranked_df = top_n_per_group(block_top_k, ["query_id"], order_by, k, "rank")
    # Spark may evaluate this check before it applies the top-k filter.
    is_valid = (F.col("overflow") == 0) | (F.col("rank") > k)
    error = F.format_string(
        "Score of %d for query %d does not fit a long", "vec_id", "query_id"
    )
    validated_df = ranked_df.filter(
        F.when(is_valid, True).otherwise(F.raise_error(error))
    )
    return validated_df.select("query_id", "rank", "vec_id", "score")
