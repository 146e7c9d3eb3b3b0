"""Learn lexicons of class-indicative terms from examples and match them against texts.

A term is a lowercased word or a stem (its first few bytes), stored as a 64-bit hash. Stems let a
small training set generalise to unseen inflections and compounds.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwater.llm.arrays import offsets_to_row_indices, reduce_rows, find_run_offsets
from tillwater.llm.batches import (
    map_text_column,
    to_numpy_arrays,
    rebatch_by_bytes,
    map_batches,
)
from tillwater.llm.words import SPLIT_ON_PUNCTUATION, Words, hash_spans
from tillwater.sources.workspace import checkpoint

_STEM_BYTES = (4, 5, 6, 7, 8, 10)
# The lowest bit distinguishes stems from words. Zero is reserved as the "no term" sentinel.
_STEM_FLAG = np.uint64(1)
# Cap on the words counted per stem in one text, since further matches add no evidence.
_MAX_HITS_PER_TEXT = 4
# A term's minimum log-likelihood ratio and minimum positive-to-negative frequency ratio.
_MIN_EVIDENCE, _MIN_RATIO = 10.0, 8.0


class TextTerms:
    """Sparse index of the distinct words in each text and their terms.

    Word ``word[i]`` occurs ``repeats[i]`` times in text ``text[i]``. Row ``w`` of ``terms`` holds
    the hashes of word w and its stems.
    """

    def __init__(self, texts: pa.Array):
        self.lowered = pc.utf8_lower(texts)
        self.words = words = Words(self.lowered, SPLIT_ON_PUNCTUATION)
        word_ids, hashes = pd.factorize(words.hashes())
        occurrence_idx = np.empty(len(hashes), np.int64)
        occurrence_idx[word_ids] = np.arange(len(word_ids))
        starts = words.starts[occurrence_idx]
        lengths = words.lengths[occurrence_idx]

        self.terms = np.zeros((len(hashes), 1 + len(_STEM_BYTES)), np.uint64)
        self.terms[:, 0] = hashes & ~_STEM_FLAG
        for index, n_bytes in enumerate(_STEM_BYTES, start=1):
            eligible = np.flatnonzero(lengths >= n_bytes)
            stems = hash_spans(
                words.data, starts[eligible], np.full(len(eligible), n_bytes)
            )
            self.terms[eligible, index] = stems | _STEM_FLAG

        pairs = np.sort(offsets_to_row_indices(words.offsets) << 32 | word_ids)
        run_offsets = find_run_offsets(pairs)
        self.text, self.word = np.divmod(pairs[run_offsets[:-1]], 1 << 32)
        self.repeats = np.diff(run_offsets)
        self.n_distinct = np.bincount(self.text, minlength=len(texts))

    def places_in(self, lexicon: np.ndarray) -> np.ndarray:
        """Return the index of each of ``terms`` in an array of distinct terms, or -1 if absent."""
        return (
            pd.Index(lexicon).get_indexer(self.terms.ravel()).reshape(self.terms.shape)
        )

    def count(self, word_mask: np.ndarray) -> np.ndarray:
        """Count the distinct words selected by ``word_mask`` in each text."""
        return np.bincount(
            self.text[word_mask[self.word]], minlength=len(self.n_distinct)
        )

    def share(self, word_mask: np.ndarray) -> np.ndarray:
        """Return the selected fraction of each text's distinct or total words, whichever is larger."""
        hits = word_mask[self.word]
        n_hits = np.bincount(self.text[hits], self.repeats[hits], len(self.n_distinct))
        distinct_fraction = self.count(word_mask) / np.maximum(1, self.n_distinct)
        return np.maximum(distinct_fraction, n_hits / np.maximum(1, self.words.counts))


def words_to_terms(words: Sequence[str]) -> np.ndarray:
    """Return the exact-match term hashes for the given words."""
    return TextTerms(pa.array(words, pa.string())).terms[:, 0]


@dataclass
class Lexicon:
    """Terms and their frequency ratios between positive and negative texts."""

    terms: np.ndarray
    ratios: np.ndarray


def compute_min_hashes(words: Words) -> np.ndarray:
    """Return each text's MinHash over word trigrams, which most near-duplicates share."""
    return reduce_rows(np.minimum, *words.ngram_hashes(3)).view(np.int64)


def deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop most near-duplicates and return ``text``, ``target`` and the ``n_distinct`` word count.

    Without this, every rare word in a heavily duplicated text would look predictive of its class.
    """

    def compute_signatures(texts: pa.Array) -> list:
        text_terms = TextTerms(texts)
        return [compute_min_hashes(text_terms.words), text_terms.n_distinct]

    schema = "min_hash long, n_distinct long"
    hashed = map_text_column(
        examples, "text", ["text", "target"], compute_signatures, schema
    )
    representative = F.min(F.struct("text", "target", "n_distinct")).alias("example")
    duplicate_groups = hashed.groupBy("min_hash", F.round("target"))
    return checkpoint(duplicate_groups.agg(representative).select("example.*"))


def learn_lexicon(
    examples: DataFrame, max_terms: int, seed_terms: np.ndarray
) -> Lexicon:
    """Select the terms most associated with a high ``target`` (0 to 1) in deduplicated examples.

    Expects the output of ``deduplicate_examples``. With so many candidates, some correlate by
    chance, so terms outside ``seed_terms`` must also pass a significance threshold.
    """
    target = F.col("target")
    n_words = F.col("n_distinct")
    totals = examples.agg(
        F.sum(target * n_words), F.sum((1 - target) * n_words)
    ).first()
    if not all(totals):
        return Lexicon(np.empty(0, np.uint64), np.empty(0))

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in rebatch_by_bytes(batches):
            index = TextTerms(batch["text"])
            codes, terms = pd.factorize(index.terms.ravel())
            pairs = (
                codes.reshape(index.terms.shape)[index.word] << 32 | index.text[:, None]
            )
            pairs = np.sort(pairs[index.terms[index.word] != 0])
            run_offsets = find_run_offsets(pairs)
            term_ids, text_ids = np.divmod(pairs[run_offsets[:-1]], 1 << 32)
            hits = np.minimum(np.diff(run_offsets), _MAX_HITS_PER_TEXT)
            targets = to_numpy_arrays(batch, "target")[0][text_ids]
            weights = (targets, targets * hits, (1 - targets) * hits)
            yield [
                terms.view(np.int64),
                *(np.bincount(term_ids, x, len(terms)) for x in weights),
            ]

    schema = "term long, texts double, positive double, negative double"
    partials = map_batches(examples.select("text", "target"), count_terms, schema)
    term_counts = (
        partials.groupBy("term").sum(*partials.columns[1:]).toDF(*partials.columns)
    )
    positive = F.col("positive")
    negative = F.col("negative")
    log_likelihood_ratio = sum(
        F.zeroifnull(
            hits * F.log(hits / (positive + negative + 1e-12) * sum(totals) / total)
        )
        for hits, total in zip((positive, negative), totals)
    )
    is_significant = (F.col("texts") > 1.5) & (log_likelihood_ratio >= _MIN_EVIDENCE)
    is_seed = F.col("term").isin(seed_terms.view(np.int64).tolist())
    pseudocount = F.when(is_seed, 0.1).otherwise(0.5)
    ratio = positive / (negative + pseudocount) * totals[1] / totals[0]
    top_terms = (
        term_counts.where((is_significant | is_seed) & (ratio >= _MIN_RATIO))
        .orderBy(log_likelihood_ratio.desc(), "term")
        .limit(max_terms)
        .select("term", ratio.alias("ratio"))
        .toArrow()
        .sort_by("term")
    )
    return Lexicon(
        top_terms["term"].to_numpy().view(np.uint64), top_terms["ratio"].to_numpy()
    )
