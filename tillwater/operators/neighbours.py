"""Exact k-nearest-neighbour (k-NN) search in low dimensions, without a cross join.

The space is partitioned into cells of roughly equal size. A search within a point's own cell gives
an upper bound on the distance to its true neighbours, so the point is replicated only to the cells
within that radius and the per-cell results are merged. The same k-d tree structure is used both to
partition the rows and to search within a task.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwater.operators.joins import join_lookup
from tillwater.operators.ordering import top_n_per_group
from tillwater.sources.workspace import checkpoint

POINTS_PER_CELL = 100_000
_POINTS_PER_LEAF = 128
# Together these cap the sample used to build the partition tree at about half a million points.
_SAMPLE_PER_CELL, _DEEPEST_CUT = 16, 15
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class _MedianTree:
    """A complete k-d tree with median splits; node ``i`` has the children ``2i`` and ``2i + 1``.

    Splits are made in a rotated space, so points that share a coordinate can still be separated.
    """

    rotation: np.ndarray
    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, depth: int) -> "_MedianTree":
        n_axes = points.shape[1]
        rotation = np.linalg.qr(np.random.default_rng(0).normal(size=(n_axes, n_axes)))[
            0
        ]
        axes = np.zeros(1 << depth, dtype=int)
        cuts = np.zeros(1 << depth)
        points_by_node = {1: points @ rotation}
        for node in range(1, 1 << depth):
            node_points = points_by_node.pop(node)
            axes[node] = axis = node_points.std(axis=0).argmax()
            left, right = np.array_split(node_points[node_points[:, axis].argsort()], 2)
            cuts[node] = (left[-1, axis] + right[0, axis]) / 2
            points_by_node[2 * node], points_by_node[2 * node + 1] = left, right
        return cls(rotation, axes, cuts)

    def _descend(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        points = points @ self.rotation
        n_leaves = len(self.cuts)
        indices = np.arange(len(points))
        nodes = np.ones(len(points), dtype=int)
        for _ in range(n_leaves.bit_length() - 1):
            offset = points[indices, self.axes[nodes]] - self.cuts[nodes]
            go_left = offset <= radii[indices]
            go_right = offset > -radii[indices]
            indices = np.concatenate([indices[go_left], indices[go_right]])
            nodes = np.concatenate([2 * nodes[go_left], 2 * nodes[go_right] + 1])
        return indices, nodes - n_leaves

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that contains each point."""
        indices, leaves = self._descend(points, np.zeros(len(points)))
        return leaves[indices.argsort()]

    def leaves_within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return paired point and leaf indices for every leaf a point's radius may overlap."""
        return self._descend(
            points, radii + _ROUNDING_MARGIN * (radii + abs(points).max(axis=1))
        )


def _search_knn(
    points: np.ndarray, queries: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distances and indices of each query's ``k`` nearest points.

    Ties are broken by index. With fewer than ``k`` points, distances are padded with infinity.
    """
    tree = _MedianTree.fit(points, (len(points) // _POINTS_PER_LEAF).bit_length())
    indices_by_leaf = pd.Series(points[:, 0]).groupby(tree.leaf_of(points)).indices

    def search_leaves(
        query_indices: np.ndarray, leaves: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        distances = np.full((len(queries), k), np.inf)
        indices = np.zeros((len(queries), k), int)
        for leaf, positions in pd.Series(query_indices).groupby(leaves).indices.items():
            query_idx = query_indices[positions]
            point_idx = indices_by_leaf.get(leaf, np.empty(0, dtype=int))
            leaf_distances = np.linalg.norm(
                queries[query_idx, None] - points[point_idx], axis=2
            )
            merged_distances = np.hstack([distances[query_idx], leaf_distances])
            merged_indices = np.hstack(
                [indices[query_idx], np.broadcast_to(point_idx, leaf_distances.shape)]
            )
            top_k = np.lexsort((merged_indices, merged_distances))[:, :k]
            distances[query_idx] = np.take_along_axis(merged_distances, top_k, axis=1)
            indices[query_idx] = np.take_along_axis(merged_indices, top_k, axis=1)
        return distances, indices

    own_leaf_distances, _ = search_leaves(
        np.arange(len(queries)), tree.leaf_of(queries)
    )
    return search_leaves(*tree.leaves_within(queries, own_leaf_distances[:, -1]))


def _build_partition_tree(coords: DataFrame) -> _MedianTree:
    """Fit a tree to a bounded sample of distinct coordinates, targeting at least one cell per core."""
    n_coords = coords.count()
    target_cells = max(
        n_coords / POINTS_PER_CELL, coords.sparkSession.sparkContext.defaultParallelism
    )
    depth = min(math.ceil(math.log2(target_cells)), _DEEPEST_CUT)
    fraction = min(1.0, (_SAMPLE_PER_CELL << depth) / max(n_coords, 1))
    sample = coords.sample(fraction, seed=0).toArrow().to_pandas().to_numpy()
    return _MedianTree.fit(
        sample, min(depth, (len(sample) // _SAMPLE_PER_CELL).bit_length())
    )


def find_nearest_neighbours(
    points: DataFrame, key: str, axes: Sequence[str], k: int
) -> DataFrame:
    """Return each point's ``k`` nearest neighbours as ``peer_rank``, ``peer`` and ``distance``.

    ``key`` is a unique string identifier and breaks ties; the axes must be finite. Points with
    identical coordinates share one query, and only the first ``k + 1`` of them are candidate
    neighbours.
    """
    axes = list(axes)
    k_with_self = k + 1  # the search also returns the query point itself
    candidates = checkpoint(
        top_n_per_group(points.select(key, *axes), axes, [key], k_with_self, "twin")
    )
    partition_tree = _build_partition_tree(
        candidates.where(F.col("twin") == 1).select(axes)
    )
    coord_schema = ", ".join(f"{axis} double" for axis in axes)

    @F.pandas_udf("int")
    def assign_cell(coords: pd.DataFrame) -> pd.Series:
        return pd.Series(partition_tree.leaf_of(coords.to_numpy()))

    def route_queries(cell_points: pd.DataFrame) -> pd.DataFrame:
        queries = cell_points.loc[cell_points["twin"] == 1, axes]
        distances, _ = _search_knn(
            cell_points[axes].to_numpy(), queries.to_numpy(), k_with_self
        )
        query_indices, cell_ids = partition_tree.leaves_within(
            queries.to_numpy(), distances[:, -1]
        )
        return queries.iloc[query_indices].assign(cell=cell_ids)

    def search_cell(queries: pd.DataFrame, cell_points: pd.DataFrame) -> pd.DataFrame:
        if cell_points.empty or queries.empty:
            return pd.DataFrame()
        cell_points = cell_points.sort_values(key)
        distances, indices = _search_knn(
            cell_points[axes].to_numpy(), queries[axes].to_numpy(), k_with_self
        )
        is_match = np.isfinite(distances)
        peers = cell_points[key].to_numpy()[indices[is_match]]
        return queries.iloc[is_match.nonzero()[0]].assign(
            peer=peers, distance=distances[is_match]
        )

    by_cell = candidates.withColumn("cell", assign_cell(F.struct(*axes))).groupBy(
        "cell"
    )
    cell_matches = (
        by_cell.applyInPandas(route_queries, f"{coord_schema}, cell int")
        .groupBy("cell")
        .cogroup(by_cell)
        .applyInPandas(
            search_cell, f"{coord_schema}, cell int, peer string, distance double"
        )
    )
    closest = (
        top_n_per_group(cell_matches, axes, ["distance", "peer"], k_with_self, "rank")
        .groupBy(axes)
        .agg(
            F.sort_array(F.collect_list(F.struct("distance", "peer"))).alias("closest")
        )
    )
    neighbours = F.slice(
        F.filter("closest", lambda neighbour: neighbour["peer"] != F.col(key)), 1, k
    )
    return (
        join_lookup(points, closest, axes)
        .select(key, F.posexplode(neighbours).alias("index", "other"))
        .select(
            key, (F.col("index") + 1).alias("peer_rank"), "other.peer", "other.distance"
        )
    )
