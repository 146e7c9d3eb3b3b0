"""Exact Jaccard similarity self-join of documents on word n-grams, using vertical partitioning.

The global n-gram ordering is partitioned into fragments, which splits each document into one
segment per fragment. The overlap of two documents is computed per fragment, and the partial
counts are summed per pair, as in Rong et al., "Fast and Scalable Distributed Set Similarity Joins
for Big Data Analytics" (2017). Lossless filters select the candidate pairs to verify.

Text is split on ASCII whitespace, A-Z is lowercased, and n-grams are compared by 64-bit hash. A
text with fewer than ``n`` words has one n-gram; a null or blank text has none and never matches.
The threshold is inclusive. Rows with the same ``doc_id`` are treated as one document, represented
by the text with the most n-grams. Rows with a null ``doc_id`` never match.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwater.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    find_run_offsets,
)
from tillwater.llm.batches import (
    map_text_column,
    rebatch_by_bytes,
    clean_text,
    column,
    map_batches,
    alias_by_position,
)
from tillwater.llm.components import connected_components
from tillwater.llm.jaccard_candidates import (
    CrossGroupCandidates,
    JaccardThreshold,
    find_hub_pairs,
    find_shared_postings,
)
from tillwater.llm.ngram_sets import NgramOrder, NgramSets
from tillwater.llm.tables import materialise_to_parquet
from tillwater.operators.joins import Lookup, join_lookup
from tillwater.sources.filesystem import Folder
from tillwater.sources.workspace import create_scratch_dir


@dataclass(frozen=True)
class JoinLayout:
    """Partitioning settings for the join. These affect performance only, not results."""

    n_fragments: int = 8
    # N-grams are ordered by frequency using 2 ** counter_bits counters, at 8 bytes each per task.
    counter_bits: int = 22
    # Maximum sets per block among those sharing a rare n-gram. Tasks compare two blocks at a time.
    block_size: int = 256


class _SelfJoin:
    """The stages of one self-join, with intermediate tables stored in a scratch directory."""

    def __init__(
        self,
        docs: DataFrame,
        n: int,
        similarity: float,
        layout: JoinLayout,
        scratch_dir: Folder,
    ):
        if n < 1:
            raise ValueError("An n-gram needs at least one word")
        self._threshold = JaccardThreshold(similarity)
        self._layout = layout
        self._scratch = scratch_dir
        self._texts = docs.select(
            clean_text("text").alias("text"), F.col("doc_id").cast("long")
        )
        self._order = NgramOrder(
            self._texts, n, layout.n_fragments, layout.counter_bits
        )
        self._profiles = materialise_to_parquet(self._profile(), scratch_dir)
        self._documents = materialise_to_parquet(self._with_first_copies(), scratch_dir)
        self._sets = self._distinct_sets()
        self._postings = materialise_to_parquet(
            find_shared_postings(self._sets, self._threshold), scratch_dir
        )

    def _profile(self) -> DataFrame:
        ngram_order = self._order
        threshold = self._threshold

        def profile_sets(texts: pa.Array) -> list:
            sets = NgramSets(texts, ngram_order)
            prefix_sizes = threshold.prefix_sizes(sets.sizes)
            prefix_keys = sets.keys[
                concat_ranges(sets.offsets[:-1], prefix_sizes)
            ].view(np.int64)
            prefixes = pa.LargeListArray.from_arrays(
                sizes_to_offsets(prefix_sizes), prefix_keys
            )
            return [sets.sizes, sets.fingerprints(), sets.bitmaps(), prefixes]

        schema = "size long, fingerprint binary, bitmap array<long>, prefix array<long>"
        return map_text_column(self._texts, "text", ["doc_id"], profile_sets, schema)

    def _with_first_copies(self) -> DataFrame:
        """Return one row per ID with ``first_copy``, the smallest ID with the same n-gram set."""
        documents_df = (
            self._profiles.filter(F.col("doc_id").isNotNull())
            .groupBy("doc_id")
            .agg(
                F.max(F.struct("size", "fingerprint")).alias("set"),
                F.count("*").alias("n_rows"),
            )
            .select("doc_id", "set.*", "n_rows")
        )
        duplicates_df = (
            documents_df.filter(F.col("size") > 0)
            .groupBy("fingerprint")
            .agg(F.min("doc_id").alias("first_copy"), F.count("*").alias("n_copies"))
            .filter(F.col("n_copies") > 1)
        )
        documents_df = join_lookup(
            documents_df, duplicates_df.drop("n_copies"), ["fingerprint"], "left"
        )
        return documents_df.withColumn("first_copy", F.coalesce("first_copy", "doc_id"))

    def _distinct_sets(self) -> DataFrame:
        """Return one profile per ``first_copy``. Only rows with duplicate IDs need a shuffle."""
        is_canonical = F.col("first_copy") == F.col("doc_id")
        has_duplicate_id = F.col("n_rows") > 1
        profiles_df = self._profiles.filter(F.col("doc_id").isNotNull())
        excluded_ids_df = self._documents.filter(
            ~is_canonical | has_duplicate_id
        ).select("doc_id")
        sets_df = join_lookup(profiles_df, excluded_ids_df, ["doc_id"], "left_anti")
        duplicate_ids_df = self._documents.filter(
            is_canonical & has_duplicate_id
        ).select("doc_id", "fingerprint")
        if duplicate_ids_df.isEmpty():
            return sets_df
        representatives_df = join_lookup(
            profiles_df, duplicate_ids_df, duplicate_ids_df.columns, "left_semi"
        )
        return sets_df.unionByName(representatives_df.dropDuplicates(["doc_id"]))

    def _segments(self, doc_ids_df: DataFrame) -> DataFrame:
        """Recompute the given documents' n-grams from their texts and split them by fragment."""
        ngram_order = self._order

        def split_into_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for batch in rebatch_by_bytes(batches):
                sets = NgramSets(batch["text"], ngram_order)
                row_indices = offsets_to_row_indices(sets.offsets)
                fragment = ngram_order.fragments(sets.keys)
                offsets = find_run_offsets(row_indices, fragment)
                ngrams = pa.LargeListArray.from_arrays(
                    offsets, sets.keys.view(np.int64)
                )
                expected = batch["fingerprint"].to_pylist()
                is_representative = np.array(
                    [a == b for a, b in zip(sets.fingerprints(), expected)]
                )
                keep_mask = is_representative[row_indices[offsets[:-1]]]
                row_indices = row_indices[offsets[:-1]][keep_mask]
                fragment = fragment[offsets[:-1]][keep_mask]
                doc_id = batch["doc_id"].take(row_indices)
                yield [
                    doc_id,
                    fragment,
                    sets.sizes[row_indices],
                    ngrams.filter(keep_mask),
                ]

        selected_df = self._documents.select("doc_id", "fingerprint").join(
            doc_ids_df, "doc_id"
        )
        texts_df = join_lookup(self._texts, selected_df, ["doc_id"]).select(
            "text", "doc_id", "fingerprint"
        )
        schema = "doc_id long, fragment int, size long, ngrams array<long>"
        return map_batches(texts_df, split_into_segments, schema).dropDuplicates(
            ["doc_id", "fragment"]
        )

    def links(self, candidates_df: DataFrame) -> DataFrame:
        """Sum each candidate pair's overlap across fragments and keep pairs meeting the threshold."""
        ordered_df = candidates_df.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        pairs_df = materialise_to_parquet(ordered_df.distinct(), self._scratch)
        doc_ids_df = pairs_df.select(
            F.explode(F.array("a", "b")).alias("doc_id")
        ).distinct()
        segments_df = self._segments(doc_ids_df)
        fragments = F.sequence(F.lit(0), F.lit(self._layout.n_fragments - 1))
        pair_segments_df = pairs_df.withColumn("fragment", F.explode(fragments))
        for side in "ab":
            side_df = segments_df.toDF(
                side, "fragment", f"size_{side}", f"ngrams_{side}"
            )
            pair_segments_df = pair_segments_df.join(side_df, [side, "fragment"])
        overlap = F.sum(F.size(F.array_intersect("ngrams_a", "ngrams_b"))).alias(
            "overlap"
        )
        overlaps_df = pair_segments_df.groupBy("a", "b", "size_a", "size_b").agg(
            overlap
        )
        return overlaps_df.filter(
            self._threshold.met_by(*map(F.col, ("overlap", "size_a", "size_b")))
        )

    def between(self, groups_df: DataFrame | None) -> CrossGroupCandidates:
        """Return candidates across the given components, or across all distinct sets if None."""
        members_df = self._sets.select(
            "doc_id", "bitmap", F.col("doc_id").alias("group")
        )
        if groups_df is not None:
            members_df = members_df.join(
                groups_df.toDF("doc_id", "root"), "doc_id", "left"
            )
            members_df = members_df.select(
                "doc_id", "bitmap", F.coalesce("root", "group").alias("group")
            )
        return CrossGroupCandidates(
            self._postings, members_df, self._threshold, self._layout.block_size
        )

    def components(self) -> DataFrame:
        """Find the similarity graph's connected components, skipping pairs already connected."""

        def verify_candidates(candidates_df: DataFrame) -> DataFrame:
            return materialise_to_parquet(
                self.links(candidates_df).select("a", "b"), self._scratch
            )

        hub_pairs_df = find_hub_pairs(self._postings, self._sets, self._threshold)
        groups_df = connected_components(verify_candidates(hub_pairs_df))
        # Merge large related groups using a few edges before generating all remaining candidates.
        while (remaining := self.between(groups_df)).is_crowded:
            if (
                new_edges_df := verify_candidates(remaining.pairs(best_only=True))
            ).isEmpty():
                break
            groups_df = connected_components(groups_df.union(new_edges_df))
        return connected_components(
            groups_df.union(verify_candidates(remaining.pairs()))
        )

    def membership(self) -> DataFrame:
        """Return each document with ``n_shingles``, ``n_rows`` and its set's ``first_copy``."""
        null_ids_df = self._profiles.filter(F.col("doc_id").isNull()).selectExpr(
            "doc_id", "size", "1L AS n_rows", "doc_id AS first_copy"
        )
        documents_df = self._documents.select(null_ids_df.columns)
        return documents_df.union(null_ids_df).withColumnRenamed("size", "n_shingles")


def find_similar_pairs(
    docs: DataFrame,
    *,
    n: int = 5,
    similarity: float = 0.8,
    layout: JoinLayout = JoinLayout(),
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct n-gram sets, and a mapping from documents to sets.

    The first DataFrame has ``a`` < ``b``, their ``overlap`` and their ``similarity``. The second
    has each ``doc_id`` with its ``n_shingles``, its input row count ``n_rows`` and ``first_copy``,
    the smallest ID with the same set. Only ``first_copy`` IDs appear in the pairs.
    """
    with create_scratch_dir(docs.sparkSession, "jaccard") as scratch_dir:
        self_join = _SelfJoin(docs, n, similarity, layout, scratch_dir)
        pairs_df = self_join.links(self_join.between(None).pairs()).selectExpr(
            "a", "b", "overlap", "overlap / (size_a + size_b - overlap) AS similarity"
        )
        return materialise_to_parquet(pairs_df), materialise_to_parquet(
            self_join.membership()
        )


def find_similarity_groups(
    docs: DataFrame,
    *,
    n: int = 5,
    similarity: float = 0.8,
    layout: JoinLayout = JoinLayout(),
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles``, ``component_id`` and input row count ``n_rows``.

    ``component_id`` is the smallest ID in the connected component, or null if ``doc_id`` is null.
    The result is identical to an all-pairs comparison, but a group of near duplicates needs only
    about one edge per member.
    """
    with create_scratch_dir(docs.sparkSession, "jaccard") as scratch_dir:
        self_join = _SelfJoin(docs, n, similarity, layout, scratch_dir)
        roots_df = self_join.components().toDF("first_copy", "root")
        members_df = join_lookup(
            self_join.membership(), roots_df, ["first_copy"], "left"
        )
        component_id = F.coalesce("root", "first_copy").alias("component_id")
        return materialise_to_parquet(
            members_df.select("doc_id", "n_shingles", component_id, "n_rows")
        )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    n: int = 5,
    similarity: float = 0.8,
    layout: JoinLayout = JoinLayout(),
) -> DataFrame:
    """Keep the document with the smallest ID in each similarity group, preserving all columns.

    Rows with the same ID are deduplicated to one with the longest text. Rows with a null ID are
    all kept.
    """
    groups_df = find_similarity_groups(docs, n=n, similarity=similarity, layout=layout)
    is_canonical = F.col("doc_id") == F.col("component_id")
    has_duplicate_id = F.col("n_rows") > 1
    df = docs.select(
        F.col("doc_id").cast("long"),
        F.octet_length("text").alias("length"),
        *alias_by_position([column(name) for name in docs.columns]),
    )
    passthrough_cols = df.columns[2:]
    excluded_ids = Lookup(
        groups_df.filter(~is_canonical | has_duplicate_id).select("doc_id"), ["doc_id"]
    )
    result_df = excluded_ids.join_to(df, "left_anti").select(passthrough_cols)
    duplicate_ids_df = groups_df.filter(is_canonical & has_duplicate_id).select(
        "doc_id"
    )
    if not duplicate_ids_df.isEmpty():
        longest_row = F.max_by(
            F.struct(*passthrough_cols), F.zeroifnull("length")
        ).alias("row")
        deduplicated_df = (
            join_lookup(df, duplicate_ids_df, ["doc_id"], "left_semi")
            .groupBy("doc_id")
            .agg(longest_row)
        )
        result_df = result_df.union(deduplicated_df.select("row.*"))
    return result_df.toDF(*docs.columns)
