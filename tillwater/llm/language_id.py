"""Hierarchical language identification: predict the family, then the language within it.

Each stage uses one-vs-one linear support vector machines (SVMs) over hashed byte n-grams. A
pairwise SVM, such as Spanish vs. Portuguese, only has to learn the features that separate its two
classes, and the second stage only evaluates the SVMs of the predicted family.

The classifier picks a language even for noise or an unseen script, with a confidence that grows
with text length. The model therefore also reports the fraction of n-grams seen in training.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwater.llm.batches import (
    map_text_column,
    clean_text,
    column,
    map_batches,
    share,
)
from tillwater.llm.linear import SparseRows, fit_weights, sigmoid, squared_hinge
from tillwater.llm.sampling import sample_per_class
from tillwater.llm.words import SPLIT_ON_NON_LETTERS, to_utf8_buffer
from tillwater.operators.ordering import top_n_per_group
from tillwater.sources.tables import create_small_df
from tillwater.sources.workspace import checkpoint

UNDETERMINED = "und"

# ISO 639-1 codes by family. Unlisted languages are grouped into one fallback family.
FAMILIES = {
    "Baltic": "lt lv".split(),
    "Celtic": "br cy ga gd".split(),
    "Dravidian": "kn ml ta te".split(),
    "Germanic": "af da de en fo fy is lb nb nl nn no sv".split(),
    "Indo-Aryan": "as bn gu hi mr ne or pa si ur".split(),
    "Malayo-Polynesian": "id jv mg ms su tl".split(),
    "Romance": "ca es fr gl it oc pt ro".split(),
    "Semitic": "am ar he mt".split(),
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk".split(),
    "Turkic": "az kk ky tk tr tt uz".split(),
    "Uralic": "et fi hu".split(),
}

MAX_LANGUAGES = 256

_OTHER_FAMILY = "Other"
# Odd hash multipliers, keyed by n-gram length in bytes.
_NGRAM_HASHES = {2: 0x9E3779B1, 3: 0x85EBCA77, 4: 0xC2B2AE3D}
_TWO_SPACES = 0x2020
_MAX_FEATURE_BITS, _MAX_WEIGHTS = 16, 1 << 24
# Familiarity uses only the longest n-grams, since even noise consists of common short ones.
_SEEN_LENGTHS, _SEEN_BITS = (4,), 22
_PASSAGE_CHARS, _BYTES_AT_ONCE = 200, 1 << 18
_COST, _STEPS = 1.0, 30


def _count_ngrams(
    texts: pa.Array,
    bits: int,
    step: int | None = None,
    lengths: Sequence[int] = (*_NGRAM_HASHES,),
) -> Iterator[SparseRows]:
    """Yield each text's hashed n-grams in chunks of ``step`` bytes (one chunk by default)."""
    data, offsets = to_utf8_buffer(pc.utf8_lower(texts), before=" ", after="   ")
    windows = np.ndarray(
        len(data), "<u4", data.translate(SPLIT_ON_NON_LETTERS) + b"   ", strides=(1,)
    )
    for start in range(0, len(data), step or len(data)):
        ngrams = windows[start:][:step]
        # Dropping n-grams that start with two spaces also prevents n-grams spanning two texts.
        positions = np.flatnonzero(ngrams & 0xFFFF != _TWO_SPACES)
        ngrams = ngrams[positions]
        columns = np.empty((len(positions), len(lengths)), np.intp)
        for index, length in enumerate(lengths):
            prefixes = ngrams & ((1 << 8 * length) - 1)
            columns[:, index] = (prefixes * np.uint32(_NGRAM_HASHES[length])) >> (
                32 - bits
            )
        row_offsets = np.searchsorted(positions, offsets - start) * len(lengths)
        yield SparseRows(columns.ravel(), row_offsets)


def _length_scale_factors(n_ngrams: np.ndarray) -> np.ndarray:
    """Return count scale factors that make margins grow with the square root of text length."""
    return np.maximum(1, n_ngrams) ** -0.5


@dataclass
class OneVsOneClassifier:
    """Multiclass classifier with one SVM per class pair; the pair's first class is positive."""

    classes: list[str]
    machines: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def decide(self, texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's top-voted class index and that class's lowest pairwise probability."""
        votes = np.zeros((len(texts), len(self.classes)))
        min_margins = np.full(votes.shape, np.inf)
        for pair, margin in zip(self.machines, self._margins(texts, bits)):
            margins = np.outer(margin, [1, -1])
            votes[:, pair] += margins > 0
            min_margins[:, pair] = np.minimum(min_margins[:, pair], margins)
        # Near zero, a squared hinge margin estimates 2p - 1, so sigmoid(2 * margin) approximates p.
        probs = sigmoid(2 * min_margins)
        class_idx = np.argmax(votes + probs / 2, axis=1)
        return class_idx, probs[np.arange(len(texts)), class_idx]

    def _margins(self, texts: pa.Array, bits: int) -> np.ndarray:
        sums = np.zeros((len(self.machines), len(texts)))
        n_ngrams = np.zeros(len(texts))
        for rows in _count_ngrams(texts, bits, _BYTES_AT_ONCE) if self.machines else ():
            sums += [
                rows.times(weights.astype(np.float64))
                for weights in self.machines.values()
            ]
            n_ngrams += np.diff(rows.offsets)
        return sums * _length_scale_factors(n_ngrams)


@dataclass
class LanguageModel:
    """A family classifier, a language classifier per family, and a mask of ``seen`` n-grams."""

    families: OneVsOneClassifier
    languages: list[OneVsOneClassifier]
    feature_bits: int
    seen: np.ndarray

    def predict(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's predicted language and the combined confidence of both stages."""
        language = np.full(len(texts), UNDETERMINED, object)
        score = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.languages and len(valid := np.flatnonzero(has_letter)):
            family, score[valid] = self.families.decide(
                texts.take(valid), self.feature_bits
            )
            for family_idx in np.unique(family):
                family_rows = valid[family == family_idx]
                classifier = self.languages[family_idx]
                class_idx, probs = classifier.decide(
                    texts.take(family_rows), self.feature_bits
                )
                language[family_rows] = np.array(classifier.classes, object)[class_idx]
                score[family_rows] *= probs
        return [language, score]

    def familiarity(self, texts: pa.Array) -> np.ndarray:
        """Return the fraction of each text's n-grams seen in any language's training passages."""
        n_seen, n_ngrams = np.zeros((2, len(texts)))
        for rows in _count_ngrams(texts, _SEEN_BITS, _BYTES_AT_ONCE, _SEEN_LENGTHS):
            n_seen += rows.times(self.seen)
            n_ngrams += np.diff(rows.offsets)
        return n_seen / np.maximum(1, n_ngrams)


def _flag_seen_ngrams(passages: DataFrame) -> np.ndarray:
    """Return a fixed-size boolean mask of the n-gram hashes that occur in the passages."""

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for rows in _count_ngrams(
                batch["text"], _SEEN_BITS, _BYTES_AT_ONCE, _SEEN_LENGTHS
            ):
                yield [np.unique(rows.columns)]

    ngrams = map_batches(
        passages.select("text"), extract_ngrams, "ngram int"
    ).distinct()
    seen = np.zeros(1 << _SEEN_BITS, bool)
    seen[ngrams.toArrow()["ngram"].to_numpy()] = True
    return seen


def _sample_training_passages(
    docs: DataFrame, n_documents: int, n_passages: int
) -> DataFrame:
    """Sample short passages from anywhere in the documents, so the model handles short texts."""
    sample = sample_per_class(docs, "lang", n_documents, F.col("text"))
    chunks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_PASSAGE_CHARS}}}"), 0)
    # Ordering by "turn" selects passages round-robin across documents.
    shuffled = F.array_sort(
        F.transform(chunks, lambda chunk: F.struct(F.hash(chunk), chunk))
    )
    passages = sample.select("lang", F.posexplode(shuffled).alias("turn", "passage"))
    passages = passages.select("lang", "turn", "passage.*").toDF(
        "lang", "turn", "draw", "text"
    )
    valid = passages.filter(F.col("text").rlike(r"\p{L}"))
    selected = top_n_per_group(
        valid, ["lang"], ["turn", "draw", "text"], n_passages, "number"
    )
    return checkpoint(selected.select("lang", "number", "text"))


def train_language_model(
    docs: DataFrame,
    *,
    text: str = "text",
    label: str = "lang",
    families: Mapping[str, Sequence[str]] = FAMILIES,
    documents_per_language: int = 4000,
    passages_per_class: int = 4000,
) -> LanguageModel:
    """Train the pairwise SVMs, one per task, on a bounded sample of labelled documents.

    At most ``documents_per_language`` documents per language are split into passages, and each SVM
    trains on at most ``passages_per_class`` passages per class. Rows with no label or no letters
    are ignored; if no rows remain, the model always predicts ``und``. The feature dimension shrinks
    as the number of SVMs grows, which caps the model size at 68 MB.
    """
    spark = docs.sparkSession
    labelled = docs.select(
        column(label).cast("string").alias("lang"), clean_text(text).alias("text")
    )
    passages = _sample_training_passages(
        labelled, documents_per_language, passages_per_class
    )
    codes = [
        row.lang for row in passages.select("lang").distinct().head(MAX_LANGUAGES + 1)
    ]
    if len(codes) > MAX_LANGUAGES:
        raise ValueError(f"Column {label} holds more than {MAX_LANGUAGES} languages")

    code_to_family = {
        code: family for family, members in families.items() for code in members
    }
    by_family: dict[str, list[str]] = {}
    for code in sorted(codes):
        by_family.setdefault(code_to_family.get(code, _OTHER_FAMILY), []).append(code)
    family_clf = OneVsOneClassifier(list(by_family))
    lang_clfs = [OneVsOneClassifier(members) for members in by_family.values()]

    # Define one task per class pair. A family's passage quota is split among its languages.
    tasks, assignments = [], []
    for clf in (family_clf, *lang_clfs):
        class_langs = [
            by_family[name] if clf is family_clf else [name] for name in clf.classes
        ]
        for pair in combinations(range(len(class_langs)), 2):
            for class_idx, sign in zip(pair, (1.0, -1.0)):
                quota = max(1, passages_per_class // len(class_langs[class_idx]))
                assignments += [
                    (len(tasks), code, sign, quota) for code in class_langs[class_idx]
                ]
            tasks.append((clf, pair))
    bits = min(_MAX_FEATURE_BITS, (_MAX_WEIGHTS // max(1, len(tasks))).bit_length() - 1)

    def fit_svm(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by([("lang", "ascending"), ("number", "ascending")])
        signs = examples["sign"].to_numpy()
        sample_weights = 0.5 / np.where(
            signs > 0, np.mean(signs > 0), np.mean(signs < 0)
        )
        [rows] = _count_ngrams(examples["text"].combine_chunks(), bits)
        rows.scales = _length_scale_factors(np.diff(rows.offsets))
        loss = squared_hinge(signs, _COST * sample_weights)
        weights = fit_weights(rows, loss, np.ones(1 << bits), _STEPS).astype("<f4")
        return pa.table({"duel": examples["duel"][:1], "weights": [weights.tobytes()]})

    quotas = create_small_df(
        spark, assignments, "duel int, lang string, sign double, quota int"
    )
    examples = passages.join(F.broadcast(quotas), "lang").filter(
        F.col("number") <= F.col("quota")
    )
    by_task = examples.repartition(2 * len(tasks) + 1, "duel").groupBy("duel")
    for task_id, weights in by_task.applyInArrow(
        fit_svm, "duel int, weights binary"
    ).collect():
        clf, pair = tasks[task_id]
        clf.machines[pair] = np.frombuffer(weights, "<f4")
    return LanguageModel(family_clf, lang_clfs, bits, _flag_seen_ngrams(passages))


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``familiarity`` based on the full text, without a shuffle.

    ``score`` is the prediction confidence among the trained languages, and ``familiarity`` is near
    0 for out-of-distribution text; both range from 0 to 1. Null texts and texts without letters get
    ``und``, with 0 for both. Ties are broken by language code in ascending order.
    """
    shared_model = share(docs.sparkSession, model)

    def predict_languages(texts: pa.Array) -> list:
        language, score = shared_model.get().predict(texts)
        return [language, score, shared_model.get().familiarity(texts) * (score > 0)]

    schema = "lang_pred string, score double, familiarity double"
    return map_text_column(docs, text, keep, predict_languages, schema)
