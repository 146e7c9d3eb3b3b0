"""Generate candidate pairs of similar n-gram sets. None of the filters cause false negatives.

Two similar sets share several n-grams in their prefixes, the few rarest n-grams of each set. A
*posting* is one prefix n-gram of a set, with the set's ``size`` and its suffix length (``rest``)
from that n-gram on. From a shared n-gram on, two sets overlap by at most the shorter suffix. The
Hamming distance of their bitmaps is a lower bound on the number of n-grams in which they differ.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwater.llm.arrays import (
    balanced_slices,
    offsets_to_row_indices,
    concat_ranges,
    find_run_offsets,
)
from tillwater.llm.batches import to_numpy_arrays, map_batches, rebatch_by_keys
from tillwater.llm.ngram_sets import BITMAP_WORDS
from tillwater.operators.joins import Lookup
from tillwater.operators.ordering import top_n_per_group
from tillwater.sources.workspace import checkpoint

_PAIRS_AT_ONCE = 1 << 18
_HUBS_PER_SET = 2
# Prefixes are extended to contain this many of the n-grams that similar sets share. Long texts
# saturate their bitmaps and often share one rare n-gram by chance, but rarely several.
_WITNESSES = 4


class JaccardThreshold:
    """A minimum Jaccard similarity, checked with integer arithmetic on NumPy arrays or columns."""

    def __init__(self, similarity: float):
        fraction = Fraction(similarity).limit_denominator(1_000_000)
        if not 0 < fraction <= 1:
            raise ValueError(
                f"The similarity must be above 0 and at most 1, not {similarity}"
            )
        self._above, self._below = fraction.as_integer_ratio()

    def met_by(self, overlap, size_a, size_b):
        """Check whether sets with the given sizes and overlap meet the threshold."""
        return overlap * self._below >= (size_a + size_b - overlap) * self._above

    def prefix_sizes(self, sizes: np.ndarray) -> np.ndarray:
        """Return prefix lengths: the most n-grams a similar set can lack, plus ``_WITNESSES``."""
        return np.minimum(
            sizes, sizes * (self._below - self._above) // self._below + _WITNESSES
        )

    def witnessed_by(
        self, suffix_len: np.ndarray, size: np.ndarray, a, b
    ) -> np.ndarray:
        """Apply the positional filter to postings ``a`` and ``b``.

        A pair passes if its n-gram could be among the first that two similar sets share.
        """
        return self.met_by(
            np.minimum(suffix_len[a], suffix_len[b]) + _WITNESSES - 1, size[a], size[b]
        )


def find_shared_postings(sets_df: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return postings whose n-gram is also in the prefix of another set of compatible size.

    Postings are range-partitioned and sorted, which spreads even the most frequent n-gram over many
    tasks, and each is compared with its neighbours. Each is also assigned a ``hub`` among them, if
    that hub may be similar. The hub is the set with the fewest rarer n-grams, which is the least
    modified one in a group of near duplicates.
    """

    def filter_shared_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            ngram, doc_id, size_and_position = to_numpy_arrays(
                batch, "ngram", "doc_id", "place"
            )
            size, position = np.divmod(size_and_position, 1 << 32)
            matches_next = (ngram[1:] == ngram[:-1]) & threshold.met_by(
                size[:-1], size[:-1], size[1:]
            )
            # Always keep the first and last rows, which may have a neighbour in another batch.
            keep_mask = np.append(True, matches_next) | np.append(matches_next, True)
            run_id = np.cumsum(np.append(True, ~matches_next)[keep_mask])
            ngram = ngram[keep_mask]
            doc_id = doc_id[keep_mask]
            size = size[keep_mask]
            suffix_len = size - position[keep_mask]
            hub_indices = np.lexsort((doc_id, -suffix_len / size, run_id))[
                find_run_offsets(run_id)[run_id - 1]
            ]
            is_candidate = threshold.witnessed_by(
                suffix_len, size, slice(None), hub_indices
            )
            no_hub = ~is_candidate | (doc_id[hub_indices] == doc_id)
            yield [
                ngram,
                doc_id,
                size,
                suffix_len,
                pa.array(doc_id[hub_indices], mask=no_hub),
            ]

    exploded_df = sets_df.select(
        "doc_id", "size", F.posexplode("prefix").alias("position", "ngram")
    )
    # Pack size and position into one field: this is the largest shuffle, and a field costs 8 bytes.
    size_and_position = (F.shiftleft("size", 32) + F.col("position")).alias("place")
    postings_df = exploded_df.select("ngram", size_and_position, "doc_id")
    sorted_df = postings_df.repartitionByRange(
        *postings_df.columns
    ).sortWithinPartitions(postings_df.columns)
    schema = "ngram long, doc_id long, size long, rest long, hub long"
    return map_batches(sorted_df, filter_shared_postings, schema)


def find_hub_pairs(
    postings_df: DataFrame, sets_df: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Pair each set ``a`` with its most likely hubs ``b``. These few pairs form most groups."""
    candidates_df = postings_df.filter(F.col("hub").isNotNull()).selectExpr(
        "doc_id AS a", "hub AS b"
    )
    pairs_df = (
        candidates_df.groupBy("a", "b").count().filter(F.col("count") >= _WITNESSES - 1)
    )
    for side in "ab":
        side_df = sets_df.select("doc_id", "size", "bitmap").toDF(
            side, f"size_{side}", f"bits_{side}"
        )
        pairs_df = pairs_df.join(side_df, side)
    hamming_distance = sum(
        F.bit_count(F.col("bits_a")[word].bitwiseXOR(F.col("bits_b")[word]))
        for word in range(BITMAP_WORDS)
    )
    size_a, size_b = F.col("size_a"), F.col("size_b")
    filtered_df = pairs_df.filter(
        threshold.met_by(
            F.shiftright(size_a + size_b - hamming_distance, 1), size_a, size_b
        )
    ).select("a", "b", hamming_distance.alias("differing"))
    nearest_df = top_n_per_group(
        filtered_df, ["a"], ["differing", "b"], _HUBS_PER_SET, "choice"
    )
    return nearest_df.select("a", "b")


def _generate_cell_pairs(
    batch: pa.RecordBatch, threshold: JaccardThreshold, best_only: bool
) -> Iterator[list]:
    """Yield pairs of postings from different sides of the same cell that pass all filters."""
    ngram, low, high, side = to_numpy_arrays(batch, "ngram", "low", "high", "side")
    doc_id, group, size, suffix_len = to_numpy_arrays(
        batch, "doc_id", "group", "size", "rest"
    )
    bitmap = (
        batch["bitmap"].flatten().to_numpy().view(np.uint64).reshape(-1, BITMAP_WORDS)
    )
    cell_offsets = find_run_offsets(ngram, low, high)
    side_offsets = find_run_offsets(ngram, low, high, side)
    first_candidate = side_offsets[1:][offsets_to_row_indices(side_offsets)]
    n_candidates = (
        cell_offsets[1:][offsets_to_row_indices(cell_offsets)] - first_candidate
    )
    for chunk in balanced_slices(n_candidates, _PAIRS_AT_ONCE):
        a = np.repeat(np.arange(chunk.start, chunk.stop), n_candidates[chunk])
        b = concat_ranges(first_candidate[chunk], n_candidates[chunk])
        is_candidate = threshold.witnessed_by(suffix_len, size, a, b)
        is_candidate &= group[a] != group[b]
        a, b = a[is_candidate], b[is_candidate]
        hamming_distance = np.bitwise_count(bitmap[a] ^ bitmap[b]).sum(
            axis=1, dtype=np.int64
        )
        is_candidate = threshold.met_by(
            (size[a] + size[b] - hamming_distance) >> 1, size[a], size[b]
        )
        a = a[is_candidate]
        b = b[is_candidate]
        hamming_distance = hamming_distance[is_candidate]
        if best_only:
            a, b = np.concatenate([a, b]), np.concatenate([b, a])
            order = np.lexsort((np.tile(hamming_distance, 2), group[a]))
            best = order[find_run_offsets(group[a][order])[:-1]]
            a, b = a[best], b[best]
        pair_doc_ids = doc_id[a], doc_id[b]
        yield [np.minimum(*pair_doc_ids), np.maximum(*pair_doc_ids), size[a] + size[b]]


class CrossGroupCandidates:
    """Generate candidate pairs among sets not yet known to be in the same group.

    ``members_df`` holds each set's ``doc_id``, ``bitmap`` and ``group``. An n-gram with more than
    ``block_size`` postings is split into blocks, and a task compares one pair of blocks (a *cell*)
    at a time. *Major* blocks are never compared with each other. They hold either the n-gram's
    largest group or its *late* postings, whose suffix is too short to match any set as large as
    their own. As a result, cost is linear in the size of a large group of near duplicates, and
    texts sharing a template are compared only if the template alone nearly meets the threshold.
    """

    def __init__(
        self,
        postings_df: DataFrame,
        members_df: DataFrame,
        threshold: JaccardThreshold,
        block_size: int,
    ):
        self._postings = postings_df.drop("hub").join(members_df, "doc_id")
        self._threshold = threshold
        self._block_size = block_size
        self._is_late = ~self._reaches(F.col("size"))
        self._plan_blocks()
        if self.is_crowded:
            self._postings = checkpoint(self._promising_postings())
            self._plan_blocks()

    def _reaches(self, other_size: Column) -> Column:
        """Check whether a posting's suffix is long enough to match a set of ``other_size``."""
        return self._threshold.met_by(
            F.col("rest") + _WITNESSES - 1, F.col("size"), other_size
        )

    def _plan_blocks(self) -> None:
        """Plan blocks for frequent n-grams; set ``is_crowded`` if any has multiple minor blocks."""
        total = F.sum("count")
        n_late = F.sum("n_late")
        max_group_size = F.max("count")
        n_major = F.greatest(max_group_size, n_late)
        ngram_stats_df = (
            self._postings.groupBy("ngram", "group")
            .agg(
                F.count("*").alias("count"),
                F.count_if(self._is_late).alias("n_late"),
                F.min("size").alias("size"),
            )
            .groupBy("ngram")
            .agg(
                total.alias("total"),
                F.min("size").alias("smallest"),
                (n_late > max_group_size).alias("late_are_major"),
                F.max_by("group", "count").alias("largest_group"),
                F.ceil((total - n_major) / self._block_size)
                .cast("int")
                .alias("minor_blocks"),
                F.ceil(n_major / self._block_size).cast("int").alias("major_blocks"),
            )
        )
        self._split = Lookup(
            ngram_stats_df.filter(F.col("total") > self._block_size), ["ngram"]
        )
        self.is_crowded = not self._split.rows.filter(
            F.col("minor_blocks") > 1
        ).isEmpty()

    def _promising_postings(self) -> DataFrame:
        """Drop postings that cannot match the n-gram's smallest set, then sets with too few left."""
        min_size = F.col("smallest")
        n_remaining = F.col("n_left")
        return (
            self._split.join_to(self._postings, "left")
            .filter(min_size.isNull() | self._reaches(min_size))
            .withColumn("n_left", F.count("*").over(Window.partitionBy("doc_id")))
            .filter(
                (n_remaining >= _WITNESSES)
                | self._threshold.met_by(n_remaining, F.col("size"), n_remaining)
            )
            .select(self._postings.columns)
        )

    def pairs(self, best_only: bool = False) -> DataFrame:
        """Return candidate pairs ``a``, ``b``; with ``best_only``, each group's best per batch."""
        n_minor = F.col("minor_blocks")
        block = F.col("block")
        other_block = F.col("other")
        in_largest_group = F.col("group").eqNullSafe(F.col("largest_group"))
        is_major = F.when(F.col("late_are_major"), self._is_late).otherwise(
            in_largest_group
        )
        salt = F.hash("doc_id")
        major_block = F.when(is_major, n_minor + F.pmod(salt, F.col("major_blocks")))
        n_paired_blocks = F.when(is_major, n_minor).otherwise(
            n_minor + F.col("major_blocks")
        )
        cell_keys = ["ngram", "low", "high"]
        cells_df = (
            self._split.join_to(self._postings, "left")
            .fillna({"minor_blocks": 1, "major_blocks": 0})
            .filter(n_minor > 0)
            .withColumn("block", major_block.otherwise(F.pmod(salt, n_minor)))
            .withColumn("other", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
            .select(
                *("ngram", "doc_id", "group", "size", "rest", "bitmap"),
                F.least(block, other_block).alias("low"),
                F.greatest(block, other_block).alias("high"),
                F.when(block == other_block, F.col("group"))
                .otherwise(block)
                .alias("side"),
            )
            .repartition(*cell_keys)
            .sortWithinPartitions(*cell_keys, "side")
        )
        threshold = self._threshold

        def generate_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for batch in rebatch_by_keys(batches, cell_keys):
                yield from _generate_cell_pairs(batch, threshold, best_only)

        candidates_df = map_batches(
            cells_df, generate_candidates, "a long, b long, sizes long"
        )
        if not best_only:
            n_common = F.col("count")
            has_min_overlap = (n_common >= _WITNESSES) | threshold.met_by(
                n_common, F.col("sizes"), 0
            )
            candidates_df = (
                candidates_df.groupBy(candidates_df.columns)
                .count()
                .filter(has_min_overlap)
            )
        return candidates_df.select("a", "b")
