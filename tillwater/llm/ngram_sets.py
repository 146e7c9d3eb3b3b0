"""Sorted word n-gram sets per document, using a global ordering partitioned into fragments."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tillwater.llm.arrays import sizes_to_offsets, offsets_to_row_indices, reduce_rows
from tillwater.llm.batches import rebatch_by_bytes, map_batches
from tillwater.llm.words import SPLIT_ON_WHITESPACE, Words, mix64

BITMAP_WORDS = 8

_COUNTERS_PER_SLICE = 1 << 14


def _count_corpus_ngrams(texts: DataFrame, n: int, counter_bits: int) -> np.ndarray:
    """Count the n-grams in the corpus, bucketed by the leading ``counter_bits`` of their hash."""
    n_slices = max(1, (1 << counter_bits) // _COUNTERS_PER_SLICE)

    def compress_counts(counts: np.ndarray) -> bytes:
        # Group bytes of equal significance together to improve compression.
        return zstandard.compress(counts.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)

    def decompress_counts(compressed: bytes) -> np.ndarray:
        byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
            8, -1
        )
        return byte_planes.T.copy().view(np.int64).ravel()

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        counts = np.zeros(1 << counter_bits, np.int64)
        for batch in rebatch_by_bytes(batches):
            hashes, _ = Words(batch[0], SPLIT_ON_WHITESPACE).ngram_hashes(n)
            np.add.at(
                counts, (hashes >> np.uint64(64 - counter_bits)).view(np.int64), 1
            )
        if counts.any():
            yield [
                np.arange(n_slices),
                [compress_counts(part) for part in np.split(counts, n_slices)],
            ]

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        totals = {}
        for batch in batches:
            for slice_id, compressed in zip(*batch.to_pydict().values()):
                totals[slice_id] = totals.get(slice_id, 0) + decompress_counts(
                    compressed
                )
        yield [list(totals), [compress_counts(total) for total in totals.values()]]

    schema = "slice int, counts binary"
    partial_counts = map_batches(texts.select("text"), count_ngrams, schema)
    counts = np.zeros((n_slices, (1 << counter_bits) // n_slices), np.int64)
    for slice_id, compressed in map_batches(
        partial_counts.repartition("slice"), merge_counts, schema
    ).collect():
        counts[slice_id] = decompress_counts(compressed)
    return counts.ravel()


class NgramOrder:
    """Global n-gram ordering, rarest first, partitioned into fragments of equal total frequency.

    Corpus frequencies are tracked in 2 ** ``counter_bits`` hashed counters, which bounds the data
    collected and broadcast. An n-gram's sort key is its 64-bit hash with the counter index
    replaced by the counter's rank. The ordering does not affect the join result; more counters
    separate rare n-grams from common ones better and so produce fewer candidates.
    """

    def __init__(self, texts: DataFrame, n: int, n_fragments: int, counter_bits: int):
        self.n = n
        self._low_bits = np.uint64(64 - counter_bits)
        counts = _count_corpus_ngrams(texts, n, counter_bits)
        sort_order = np.argsort(
            counts.astype(np.min_scalar_type(counts.max())), kind="stable"
        )
        ranks = np.empty(len(counts), np.uint32)
        ranks[sort_order] = np.arange(len(counts), dtype=np.uint32)
        self._ranks = texts.sparkSession.sparkContext.broadcast(ranks)
        cum_counts = np.cumsum(counts[sort_order])
        pivot_ranks = np.searchsorted(
            cum_counts, cum_counts[-1] * np.arange(1, n_fragments) // n_fragments
        )
        self._pivots = pivot_ranks.astype(np.uint64) << self._low_bits

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Map n-gram hashes to sort keys. Distinct hashes get distinct keys."""
        counter_idx = hashes >> self._low_bits
        return hashes ^ (
            (counter_idx ^ self._ranks.value[counter_idx.view(np.int64)])
            << self._low_bits
        )

    def fragments(self, keys: np.ndarray) -> np.ndarray:
        """Return the fragment index of each key."""
        return np.searchsorted(self._pivots, keys, side="right")


class NgramSets:
    """Sorted, distinct n-gram keys per text: text ``i`` has ``keys[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, texts: pa.Array, order: NgramOrder):
        hashes, offsets = Words(texts, SPLIT_ON_WHITESPACE).ngram_hashes(order.n)
        keys = order.keys(hashes)
        for text_keys in np.split(keys, offsets[1:-1]):
            text_keys.sort()
        is_distinct = np.ones(len(keys) + 1, bool)
        is_distinct[1:-1] = keys[1:] != keys[:-1]
        is_distinct[offsets] = True
        self.keys = keys[is_distinct[:-1]]
        self.sizes = reduce_rows(np.add, is_distinct[:-1], offsets)
        self.offsets = sizes_to_offsets(self.sizes)

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit fingerprint per text. Equal sets have equal fingerprints."""
        mixed_keys = mix64(self.keys)
        sums = [
            reduce_rows(np.add, values, self.offsets)
            for values in (mixed_keys, mix64(mixed_keys))
        ]
        return [row.tobytes() for row in np.column_stack(sums)]

    def bitmaps(self) -> pa.Array:
        """Return an XOR bitmap per text, in which each n-gram toggles one bit.

        The Hamming distance between two bitmaps is a lower bound on the size of the symmetric
        difference of their sets.
        """
        n_bits = 64 * BITMAP_WORDS
        bit_idx = offsets_to_row_indices(self.offsets) * n_bits + (
            self.keys.view(np.int64) & (n_bits - 1)
        )
        flip_counts = np.bincount(bit_idx, minlength=len(self.sizes) * n_bits)
        bitmap_words = np.packbits((flip_counts & 1).astype(bool)).view(np.int64)
        return pa.FixedSizeListArray.from_arrays(bitmap_words, BITMAP_WORDS)
