"""Distributed connected components, without collecting the graph on a single machine.

Edges always point to the smaller id. Two steps alternate until the edges form stars, as in Kiveris
et al., "Connected Components in MapReduce and Beyond" (2014): each task contracts its local edges
into stars, then pointer jumping redirects each edge to its target's parent. The number of
iterations is logarithmic in the length of the longest chain.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwater import limits
from tillwater.llm.batches import to_numpy_arrays, map_batches, rebatch_by_keys
from tillwater.operators.joins import Lookup
from tillwater.sources.workspace import checkpoint


def _to_star_edges(src: np.ndarray, dst: np.ndarray) -> list[np.ndarray]:
    """Return an edge from each non-root node to the smallest node in its component."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    parent = np.arange(len(nodes))
    endpoints = node_indices.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
    is_non_root = parent != np.arange(len(nodes))
    return [nodes[is_non_root], nodes[parent[is_non_root]]]


def _contract_edges(edges_df: DataFrame) -> DataFrame:
    rows_per_batch = limits.get_max_rows_per_task(edges_df.sparkSession)

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in rebatch_by_keys(batches, ["node"], rows_per_batch):
            yield _to_star_edges(*to_numpy_arrays(batch, "node", "root"))

    sorted_df = edges_df.sortWithinPartitions("node")
    return checkpoint(map_batches(sorted_df, contract, "node long, root long"))


def _find_unconverged_nodes(edges_df: DataFrame) -> Lookup:
    """Map each node with an outgoing edge and a degree above one to its smallest target."""
    endpoints = F.array(
        F.struct(F.col("node").alias("root"), F.col("root").alias("onward")),
        F.struct(F.col("root"), F.lit(None).cast("long").alias("onward")),
    )
    node_stats_df = (
        edges_df.select(F.inline(endpoints))
        .groupBy("root")
        .agg(F.min("onward").alias("onward"), F.count("*").alias("degree"))
    )
    unconverged_df = node_stats_df.filter(
        F.col("onward").isNotNull() & (F.col("degree") > 1)
    )
    return Lookup(unconverged_df.drop("degree"), ["root"])


def connected_components(df: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest id in its component.

    ``df`` is an undirected edge list with two integer id columns. Self-loops, duplicate edges and
    edges with a null endpoint do not affect the result.
    """
    valid_df = df.toDF("node", "root").dropna()
    edges_df = _contract_edges(
        valid_df.select([F.col(name).cast("long") for name in valid_df.columns])
    )
    while not (unconverged := _find_unconverged_nodes(edges_df)).rows.isEmpty():
        new_root = F.coalesce("onward", "root").alias("root")
        redirected_df = unconverged.join_to(edges_df, "left").select("node", new_root)
        edges_df = _contract_edges(redirected_df.repartition("node"))
    return edges_df
