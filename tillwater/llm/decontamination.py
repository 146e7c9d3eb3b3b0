"""Detect test set passages in a corpus, so that evaluation data does not leak into training.

Every word n-gram (window) of the normalised test items is added to an Aho-Corasick automaton.
Each text is normalised the same way and scanned once, and the matches are mapped back to
positions in the original text. Normalisation lower-cases A-Z and collapses every run of
non-alphanumeric ASCII characters to a single space.
"""

import string
from collections.abc import Sequence
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwater.llm.arrays import sizes_to_offsets, concat_ranges
from tillwater.llm.batches import (
    PerWorker,
    map_text_column,
    clean_text,
    column,
    alias_by_position,
    get_passthrough_columns,
)
from tillwater.llm.words import SPLIT_ON_PUNCTUATION, SPACE, Words
from tillwater.operators.joins import join_lookup
from tillwater.sources.workspace import checkpoint

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SPAN_FIELDS = ("first_word", "end_word", "start", "end")
_SPANS_TYPE = f"array<struct<{', '.join(f'{name}: long' for name in _SPAN_FIELDS)}>>"
_RESULT_COLUMNS = ("n_words", "n_hit", "spans", "item_ids")


class WindowMatcher:
    """An Aho-Corasick matcher that finds normalised windows and maps them to their source items."""

    def __init__(self, windows: pa.Table):
        encoded_windows, encoded_items = (
            windows[name].combine_chunks().dictionary_encode(null_encoding="encode")
            for name in ("window", "item_id")
        )
        self._item_ids = encoded_items.dictionary
        self._items = encoded_items.indices.to_numpy()[
            np.argsort(encoded_windows.indices.to_numpy())
        ]
        self._item_offsets = sizes_to_offsets(
            np.bincount(encoded_windows.indices.to_numpy())
        )
        phrases = encoded_windows.dictionary.to_pylist()
        self._widths = np.array([phrase.count(" ") + 1 for phrase in phrases], np.int64)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for window_idx, phrase in enumerate(phrases):
            # Latin-1 gives one character per byte, so match positions are byte offsets.
            self._automaton.add_word(
                f" {phrase} ".encode().decode("latin-1"), window_idx
            )
        self._automaton.make_automaton()

    def _matches(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, window index and exclusive end word index of each match."""
        codes = np.frombuffer(words.data, np.uint8)
        keep_mask = codes != SPACE
        keep_mask[words.starts + words.lengths] = True
        normalised = " " + codes[keep_mask].tobytes().decode("latin-1")
        matches = self._automaton.iter(normalised) if len(self._widths) else ()
        positions, window_idx = np.fromiter(matches, np.dtype((np.int64, 2))).T
        end_word = np.searchsorted(sizes_to_offsets(words.lengths + 1), positions)
        text_idx = np.searchsorted(words.offsets, end_word) - 1
        within_text = end_word - self._widths[window_idx] >= words.offsets[text_idx]
        return text_idx[within_text], window_idx[within_text], end_word[within_text]

    def _items_per_text(
        self, text_idx: np.ndarray, window_idx: np.ndarray, n_texts: int
    ) -> pa.Array:
        text_idx, window_idx = np.divmod(
            np.unique(text_idx << 32 | window_idx), 1 << 32
        )
        sizes = np.diff(self._item_offsets)[window_idx]
        item_idx = self._items[concat_ranges(self._item_offsets[window_idx], sizes)]
        text_idx, item_idx = np.divmod(
            np.unique(np.repeat(text_idx, sizes) << 32 | item_idx), 1 << 32
        )
        offsets = np.searchsorted(text_idx, np.arange(n_texts + 1))
        return pa.LargeListArray.from_arrays(offsets, self._item_ids.take(item_idx))

    def scan(self, texts: pa.Array) -> list:
        """Return the word count, matched spans and matching item ids of each text."""
        words = Words(texts, SPLIT_ON_PUNCTUATION)
        text_idx, window_idx, end_word = self._matches(words)
        spans = _merge_and_locate_spans(
            words, text_idx, end_word - self._widths[window_idx], end_word
        )
        return [
            words.counts,
            spans,
            self._items_per_text(text_idx, window_idx, len(texts)),
        ]


def _merge_and_locate_spans(
    words: Words, text_idx: np.ndarray, first: np.ndarray, end: np.ndarray
) -> pa.Array:
    """Merge overlapping or adjacent word ranges and compute their offsets within each text."""
    order = np.argsort(first, kind="stable")
    text_idx, first, max_end = (
        text_idx[order],
        first[order],
        np.maximum.accumulate(end[order]),
    )
    is_start = np.ones(len(text_idx), bool)
    is_start[1:] = (first[1:] > max_end[:-1]) | (text_idx[1:] != text_idx[:-1])
    text_idx, first, end = (
        text_idx[is_start],
        first[is_start],
        max_end[np.roll(is_start, -1)],
    )

    continuation_offsets = np.flatnonzero(
        np.frombuffer(words.data, np.uint8) >> 6 == 0b10
    )
    text_start, start, stop = (
        byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
        for byte_offsets in (
            words.text_starts[text_idx],
            words.starts[first],
            words.starts[end - 1] + words.lengths[end - 1],
        )
    )
    fields = [
        first - words.offsets[text_idx],
        end - words.offsets[text_idx],
        start - text_start,
        stop - text_start,
    ]
    return pa.LargeListArray.from_arrays(
        np.searchsorted(text_idx, np.arange(len(words.offsets))),
        pa.StructArray.from_arrays(fields, _SPAN_FIELDS),
    )


def build_item_windows(
    items: DataFrame,
    item_id: str,
    text_cols: Sequence[str],
    window_words: int,
    min_words: int,
) -> DataFrame:
    """Return each item's distinct normalised windows. A text shorter than a window is used whole."""
    fields_df = items.select(
        column(item_id).cast("string").alias("item_id"),
        F.explode(F.array(*map(clean_text, text_cols))).alias("text"),
    )
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words_df = fields_df.select(
        "item_id",
        F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0).alias("words"),
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    windows = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, window_words), " ")
    )
    eligible_df = words_df.filter(F.size("words") >= min_words)
    return eligible_df.select("item_id", F.explode(windows).alias("window")).distinct()


def _merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that are overlapping or adjacent."""

    def merge_or_append(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = reduce(
            lambda merged, field: merged.withField(
                field, F.greatest(last[field], span[field])
            ),
            ("end_word", "end"),
            last,
        )
        return F.when(
            span["first_word"] <= last["end_word"],
            F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended),
        ).otherwise(F.array_append(acc, span))

    return F.aggregate(
        F.array_sort(spans), F.array().cast(_SPANS_TYPE), merge_or_append
    )


def _scan_texts(
    texts_df: DataFrame, windows_df: DataFrame, keep: Sequence[str]
) -> DataFrame:
    matcher = PerWorker(texts_df.sparkSession, WindowMatcher, windows_df.toArrow())

    def scan_batch(batch: pa.Array) -> list:
        return matcher.get().scan(batch)

    schema = f"n_words long, spans {_SPANS_TYPE}, item_ids array<string>"
    return map_text_column(texts_df, "text", keep, scan_batch, schema)


def _scan_in_parts(
    texts_df: DataFrame, windows_df: DataFrame, keep: Sequence[str], n_partitions: int
) -> DataFrame:
    """Scan once per hash partition of the windows, checkpointing only matches, deduplicated by text."""
    windows_df = checkpoint(windows_df)
    partition_col = F.pmod(F.xxhash64("item_id", "window"), F.lit(n_partitions))
    texts_df = texts_df.withColumn("digest", F.sha2("text", 256))
    match_dfs = [
        checkpoint(
            _scan_texts(
                texts_df, windows_df.filter(partition_col == partition_id), ["digest"]
            )
            .filter(F.size("spans") > 0)
            .distinct()
        )
        for partition_id in range(n_partitions)
    ]
    merged_df = (
        reduce(lambda a, b: a.union(b), match_dfs)
        .groupBy("digest")
        .agg(
            _merge_spans(F.flatten(F.collect_list("spans"))).alias("spans"),
            F.array_distinct(F.flatten(F.collect_list("item_ids"))).alias("item_ids"),
        )
    )
    word_counts_df = _scan_texts(texts_df, windows_df.limit(0), [*keep, "digest"]).drop(
        "spans", "item_ids"
    )
    return join_lookup(word_counts_df, merged_df, ["digest"], "left").withColumns(
        {name: F.coalesce(name, F.array()) for name in ("spans", "item_ids")}
    )


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    *,
    window_words: int = 10,
    min_item_words: int = 1,
    item_id: str = "item_id",
    item_texts: Sequence[str] = ("text",),
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
    automaton_bytes: int = 4 << 20,
) -> DataFrame:
    """Return ``keep`` plus ``n_words``, ``n_hit`` (matched word count), ``spans`` and ``item_ids``.

    ``item_texts`` names an item's text columns, such as its question and answer; windows never
    cross columns. A span is a maximal run of matched words, given as zero-based, half-open ranges:
    ``first_word`` to ``end_word``, and ``start`` to ``end`` in code points of the original text.
    ``item_ids`` are distinct, sorted strings. An item text with fewer than ``min_item_words``
    words is ignored; raise this threshold if answers can be as short as "yes".

    The total size of the windows is computed before they are broadcast. If it exceeds
    ``automaton_bytes``, they are partitioned across several automata with one scan each, giving
    the same result. An automaton needs about 80 times the size of its windows in worker memory.

    Texts and items that are null or have no words never match. An item with a null id still
    matches words but is omitted from ``item_ids``. Duplicate items count once.
    """
    if min(window_words, min_item_words) < 1:
        raise ValueError("A window needs at least one word")
    windows_df = build_item_windows(
        items, item_id, item_texts, window_words, min_item_words
    )
    row_bytes = F.octet_length(F.concat_ws(" ", "window", "item_id"))
    n_partitions = -(
        -(windows_df.agg(F.sum(row_bytes)).first()[0] or 1) // automaton_bytes
    )

    keep = get_passthrough_columns(keep, _RESULT_COLUMNS)
    texts_df = docs.select(
        column(text).alias("text"), *alias_by_position([column(name) for name in keep])
    )
    passthrough_cols = texts_df.columns[1:]
    if n_partitions == 1:
        scanned_df = _scan_texts(texts_df, windows_df, passthrough_cols)
    else:
        scanned_df = _scan_in_parts(
            texts_df, windows_df, passthrough_cols, n_partitions
        )
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    item_ids = F.array_sort(F.array_compact("item_ids"))
    return scanned_df.select(
        *passthrough_cols, "n_words", n_hit, "spans", item_ids
    ).toDF(*keep, *_RESULT_COLUMNS)
