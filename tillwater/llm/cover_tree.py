"""Cover trees and dual-tree maximum inner product search within a single task.

Based on Curtin and Ram, "Dual-tree fast exact max-kernel search" (2014). Leaves hold many points
so that candidates that cannot be pruned are scored by matrix multiplication.
"""

import numpy as np

_RADIUS_SHRINK_FACTOR = 2.0
_MAX_CHILDREN = 16
# Relative tolerance on the bounds, so that floating-point rounding cannot prune an exact tie.
_TOLERANCE = 1e-6
_EXACT_FLOAT_LIMIT = 2.0**52
NO_SCORE = np.iinfo(np.int64).min


class CoverTree:
    """A tree of nested balls, built top-down, with each ball centred on one of its points.

    Child centres are chosen by farthest-first traversal, starting with the parent's centre
    (nesting), until every point is within half the parent's radius of one (covering). The centres
    are therefore more than that distance apart (separation). If this needs too many children, as
    in high dimensions, the children keep larger radii and splitting continues at the next level.
    Radii are computed from the points, so the bounds hold either way.

    Node ``i`` holds ``points[first[i]:end[i]]``; ``rows`` maps each point to its input index.
    """

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.points = points.astype(np.float64)
        self.rows = np.arange(len(points))
        nodes = [(0, len(points), self.points[0].copy())]
        radii, self.children = [], []
        for start, end, centre in nodes:
            sq_dists = np.square(self.points[start:end] - centre).sum(axis=1)
            child_nodes = (
                self._split(start, end, centre, sq_dists)
                if end - start > leaf_size
                else []
            )
            radii.append(np.sqrt(sq_dists.max()))
            self.children.append(np.arange(len(nodes), len(nodes) + len(child_nodes)))
            nodes.extend(child_nodes)
        self.first, self.end, self.centres = map(np.array, zip(*nodes))
        self.radii, self.norms = np.array(radii), np.linalg.norm(self.centres, axis=1)
        self.is_leaf = np.array([not len(children) for children in self.children])
        point_norms = np.linalg.norm(self.points, axis=1)
        self.longest = np.array(
            [point_norms[start:end].max() for start, end, _ in nodes]
        )

    def _split(
        self, start: int, end: int, centre: np.ndarray, sq_dists: np.ndarray
    ) -> list[tuple]:
        """Sort a node's points in place by assigned child and return the child nodes."""
        points, centres = self.points[start:end], [centre]
        centred = points - centre
        min_sq_dists = sq_dists.copy()
        assignments = np.zeros(len(points), np.int64)
        sq_cover_radius = sq_dists.max() / _RADIUS_SHRINK_FACTOR**2
        while min_sq_dists.max() > sq_cover_radius and len(centres) < _MAX_CHILDREN:
            farthest = min_sq_dists.argmax()
            new_sq_dists = (
                sq_dists + sq_dists[farthest] - 2 * (centred @ centred[farthest])
            )
            assignments[new_sq_dists < min_sq_dists] = len(centres)
            min_sq_dists = np.minimum(min_sq_dists, new_sq_dists)
            centres.append(points[farthest].copy())
        if len(centres) == 1:
            # All points are identical, so split them in half to keep the leaves small.
            centres, assignments[len(assignments) // 2 :] = [centre, centre], 1
        order = np.argsort(assignments, kind="stable")
        self.points[start:end], self.rows[start:end] = (
            points[order],
            self.rows[start:end][order],
        )
        offsets = start + np.searchsorted(
            assignments[order], np.arange(len(centres) + 1)
        )
        return list(zip(offsets[:-1], offsets[1:], centres))


class DualTreeSearch:
    """Find the top ``k`` candidates by inner product for each query, breaking ties by smaller id.

    Vectors must be integer-valued. After ``run``, row ``i`` of ``scores`` and ``found`` holds the
    results for ``query_ids[i]`` in descending score order, with scores padded by ``NO_SCORE``.
    ``n_scored`` counts the inner products computed.
    """

    def __init__(
        self,
        queries: tuple[np.ndarray, np.ndarray],
        candidates: tuple[np.ndarray, np.ndarray],
        k: int,
        exclude_self: bool = True,
        leaf_size: int = 128,
    ):
        self._queries = CoverTree(queries[1], leaf_size)
        self._data = CoverTree(candidates[1], leaf_size)
        self.query_ids, self._ids = (
            queries[0][self._queries.rows],
            candidates[0][self._data.rows],
        )
        self._skip_own_id = exclude_self
        self.scores = np.full((len(self.query_ids), k), NO_SCORE)
        self.found = np.zeros_like(self.scores)
        self.n_scored = 0
        max_score = self._queries.longest[0] * self._data.longest[0]
        self._number = np.float64 if max_score < _EXACT_FLOAT_LIMIT else np.int64

    def run(self) -> "DualTreeSearch":
        """Traverse both trees, visiting node pairs with higher centre scores first."""
        query_tree, data_tree = self._queries, self._data
        stack = [(0, np.zeros(1, np.int64))]
        while stack:
            query_node, data_nodes = stack.pop()
            upper_bounds, centre_scores = self._bounds(query_node, data_nodes)
            min_kth_score = self.scores[
                query_tree.first[query_node] : query_tree.end[query_node], -1
            ].min()
            order = np.argsort(centre_scores)
            data_nodes = data_nodes[order][upper_bounds[order] >= min_kth_score]
            if not len(data_nodes):
                continue
            leaves, inner_nodes = (
                data_nodes[data_tree.is_leaf[data_nodes]],
                data_nodes[~data_tree.is_leaf[data_nodes]],
            )
            if not query_tree.is_leaf[query_node] and (
                len(leaves)
                or query_tree.radii[query_node]
                >= data_tree.radii[inner_nodes].max() / _RADIUS_SHRINK_FACTOR
            ):
                stack.extend(
                    (child, data_nodes) for child in query_tree.children[query_node]
                )
                continue
            if len(leaves):
                self._score(query_node, leaves)
            stack.extend((query_node, data_tree.children[node]) for node in inner_nodes)
        return self

    def _bounds(
        self, query_node: int, data_nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query node's score upper bound and centre score against each data node."""
        query_tree, data_tree = self._queries, self._data
        query_radius = query_tree.radii[query_node]
        query_norm = query_tree.norms[query_node]
        data_radii = data_tree.radii[data_nodes]
        data_norms = data_tree.norms[data_nodes]
        centre_scores = data_tree.centres[data_nodes] @ query_tree.centres[query_node]
        radius_bounds = (
            centre_scores
            + query_radius * data_norms
            + data_radii * query_norm
            + query_radius * data_radii
        )
        norm_bounds = query_tree.longest[query_node] * data_tree.longest[data_nodes]
        tolerance = _TOLERANCE * (query_radius + query_norm) * (data_radii + data_norms)
        return np.minimum(radius_bounds, norm_bounds) + tolerance, centre_scores

    def _score(self, query_node: int, leaves: np.ndarray) -> None:
        """Score a query leaf against the given candidate leaves and update the top-k results."""
        query_tree, data_tree = self._queries, self._data
        query_slice = slice(query_tree.first[query_node], query_tree.end[query_node])
        candidate_indices = np.concatenate(
            [np.arange(data_tree.first[leaf], data_tree.end[leaf]) for leaf in leaves]
        )
        query_vectors = query_tree.points[query_slice]
        candidate_vectors = data_tree.points[candidate_indices]
        scores = (
            query_vectors.astype(self._number)
            @ candidate_vectors.astype(self._number).T
        ).astype(np.int64)
        self.n_scored += scores.size
        candidate_ids = self._ids[candidate_indices]
        if self._skip_own_id:
            scores[self.query_ids[query_slice, None] == candidate_ids] = NO_SCORE

        n_queries, k = self.scores[query_slice].shape
        row_indices, col_indices = np.nonzero(scores >= self.scores[query_slice, -1:])
        query_indices = np.concatenate(
            [np.repeat(np.arange(n_queries), k), row_indices]
        )
        merged_scores = np.concatenate(
            [self.scores[query_slice].ravel(), scores[row_indices, col_indices]]
        )
        merged_ids = np.concatenate(
            [self.found[query_slice].ravel(), candidate_ids[col_indices]]
        )
        order = np.lexsort((merged_ids, ~merged_scores, query_indices))
        top_k = order[
            np.searchsorted(query_indices[order], np.arange(n_queries))[:, None]
            + np.arange(k)
        ]
        self.scores[query_slice], self.found[query_slice] = (
            merged_scores[top_k],
            merged_ids[top_k],
        )
