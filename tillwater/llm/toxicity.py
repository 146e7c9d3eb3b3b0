"""Score toxicity using weak supervision.

1. Lexicon and pattern voters (labelling functions) vote on every document. Labelled examples, if
   available, are used to learn a lexicon that supplements the given word lists.
2. A generative label model estimates the voters' accuracies and correlations from the votes on
   the whole corpus, and converts each document's votes into a probability.
3. A logistic regression is trained on those posterior labels. It also uses terms that no voter
   covers, so it generalises beyond them. The final score comes from this classifier alone.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwater.llm.arrays import sizes_to_offsets
from tillwater.llm.batches import map_text_column, clean_text, share
from tillwater.llm.label_model import LabelModel, fit_label_model
from tillwater.llm.lexicons import (
    Lexicon,
    TextTerms,
    deduplicate_examples,
    learn_lexicon,
    compute_min_hashes,
    words_to_terms,
)
from tillwater.llm.linear import SparseRows, cross_entropy, fit_weights, sigmoid
from tillwater.llm.sampling import sample_per_class
from tillwater.llm.toxicity_voters import PATTERNS, WORD_LISTS, Voters
from tillwater.llm.words import SPLIT_ON_PUNCTUATION, Words
from tillwater.sources.tables import create_empty_df, create_small_df
from tillwater.sources.workspace import checkpoint

# Bounds the number of distinct vote patterns collected to the driver.
MAX_VOTERS = 20

# A pooled feature is active when the terms meeting a ratio threshold also meet a frequency
# threshold, given as (minimum distinct words, minimum fraction of the text).
_RATIO_THRESHOLDS = (0, 30, 200)
_FREQUENCY_THRESHOLDS = (
    (1, 0),
    (1, 0.015),
    (2, 0),
    (2, 0.005),
    (2, 0.01),
    (2, 0.02),
    (3, 0),
)
_N_POOLED_FEATURES = 1 + len(_RATIO_THRESHOLDS) * len(_FREQUENCY_THRESHOLDS)
_TERM_RIDGE, _POOLED_RIDGE, _STEPS = 1.0, 0.1, 200


def _extract_features(texts: pa.Array, lexicon: Lexicon) -> SparseRows:
    """Build sparse features: an intercept, pooled features, and matching word counts per term.

    Pooled features capture signal from terms that are too rare to get much weight individually.
    """
    text_terms = TextTerms(texts)
    term_idx = text_terms.places_in(lexicon.terms)
    ratio = np.append(lexicon.ratios, -1.0)[term_idx].max(axis=1)
    pooled = [np.ones(len(texts), bool)]
    for min_ratio in _RATIO_THRESHOLDS:
        n_words, fraction = text_terms.count(ratio >= min_ratio), text_terms.share(
            ratio >= min_ratio
        )
        pooled += [
            (n_words >= min_words) & (fraction >= min_fraction)
            for min_words, min_fraction in _FREQUENCY_THRESHOLDS
        ]
    pooled_rows, pooled_columns = np.nonzero(np.column_stack(pooled))

    is_match = ratio[text_terms.word] >= 0
    match_idx = term_idx[text_terms.word[is_match]]
    rows = np.concatenate(
        [pooled_rows, text_terms.text[is_match][np.nonzero(match_idx >= 0)[0]]]
    )
    columns = np.concatenate(
        [pooled_columns, _N_POOLED_FEATURES + match_idx[match_idx >= 0]]
    )
    offsets = sizes_to_offsets(np.bincount(rows, minlength=len(texts)))
    return SparseRows(columns[np.lexsort((columns, rows))], offsets)


@dataclass
class ToxicityModel:
    """The final classifier and the label model over ``voters`` that produced its soft labels."""

    lexicon: Lexicon
    weights: np.ndarray
    voters: list[str]
    label_model: LabelModel

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return sigmoid(_extract_features(texts, self.lexicon).times(self.weights))


def _compute_sketches(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``key`` and ``min_hash`` for each distinct document."""

    def sketch_texts(texts: pa.Array) -> list:
        return [compute_min_hashes(Words(pc.utf8_lower(texts), SPLIT_ON_PUNCTUATION))]

    return checkpoint(
        map_text_column(
            docs, "text", ["doc_id", "key"], sketch_texts, "min_hash long"
        ).distinct()
    )


def _sample_examples(
    docs: DataFrame, sketches: DataFrame, targets: DataFrame, examples_per_class: int
) -> DataFrame:
    """Sample up to ``examples_per_class`` rows of ``targets`` per class and join in their texts.

    ``targets`` holds a join key into ``docs``, followed by a target. Exact duplicates and most
    near-duplicates are removed before sampling, so each group contributes at most one example.
    """
    labelled_sketches = sketches.join(targets, targets.columns[0])
    duplicate_groups = labelled_sketches.groupBy(
        "min_hash", F.round("target").alias("class")
    )
    representative = F.min(F.struct("key", "target")).alias("example")
    deduplicated = duplicate_groups.agg(representative).select("class", "example.*")
    sample = sample_per_class(deduplicated, "class", examples_per_class, F.col("key"))
    return deduplicate_examples(docs.join(F.broadcast(sample), "key"))


def _compute_posterior_labels(
    docs: DataFrame, gold_labels: DataFrame, voters: Voters
) -> tuple[DataFrame, LabelModel]:
    """Return each document's ``key`` and ``target``, along with the fitted label model.

    The target is the gold label if present, otherwise the probability of toxicity given the votes.
    """
    spark = docs.sparkSession
    shared_voters = share(spark, voters)

    def cast_votes(texts: pa.Array) -> list:
        return [shared_voters.get().cast(texts)]

    doc_votes = map_text_column(
        docs, "text", ["doc_id", "key"], cast_votes, "votes long"
    )
    doc_votes = checkpoint(doc_votes.join(gold_labels, "doc_id", "left").drop("doc_id"))
    pattern_counts = doc_votes.groupBy("votes", "target").count().toArrow()
    pattern_counts = pattern_counts.sort_by(
        [("votes", "ascending"), ("target", "ascending")]
    )
    patterns, labels, counts = (values.to_numpy() for values in pattern_counts.columns)
    votes = patterns[:, None] >> np.arange(len(voters.names)) & 1
    model = fit_label_model(votes, counts, labels)
    posteriors = dict(zip(patterns.tolist(), model.posterior(votes).tolist()))
    posterior_lookup = create_small_df(
        spark, posteriors.items(), "votes long, posterior double"
    )
    labelled = doc_votes.join(F.broadcast(posterior_lookup), "votes")
    return (
        labelled.select("key", F.coalesce("target", "posterior").alias("target")),
        model,
    )


def _fit_classifier(examples: DataFrame, lexicon: Lexicon, prior: float) -> np.ndarray:
    """Fit a logistic regression, reweighting the two sampled classes to match the class prior."""
    shared_lexicon = share(examples.sparkSession, lexicon)

    def extract_features(texts: pa.Array) -> list:
        features = _extract_features(texts, shared_lexicon.get())
        return [pa.LargeListArray.from_arrays(features.offsets, features.columns)]

    featurised = map_text_column(
        examples, "text", ["target"], extract_features, "columns array<int>"
    )
    sample = featurised.toArrow()
    targets = sample["target"].to_numpy()
    columns = sample["columns"].combine_chunks()
    features = SparseRows(
        columns.flatten().to_numpy(),
        sizes_to_offsets(columns.value_lengths().to_numpy()),
    )
    positive_rate = (np.sum(targets >= 0.5) + prior) / (len(targets) + 1)
    sample_weights = np.where(
        targets >= 0.5, prior / positive_rate, (1 - prior) / (1 - positive_rate)
    )
    ridge = np.repeat(
        [_POOLED_RIDGE, _TERM_RIDGE], [_N_POOLED_FEATURES, len(lexicon.terms)]
    )
    return fit_weights(features, cross_entropy(targets, sample_weights), ridge, _STEPS)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    *,
    word_lists: Mapping[str, Sequence[str]] = WORD_LISTS,
    patterns: Mapping[str, str] = PATTERNS,
    examples_per_class: int = 5000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Train a toxicity model on ``docs`` and optional ``labels``.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).

    The label model is fitted on the votes for all documents. Lexicons of up to ``max_terms`` terms
    and the classifier are fitted on at most ``examples_per_class`` distinct texts per class. Null
    labels and labels with no matching document are ignored; a document with conflicting labels
    counts as toxic. A model trained on an empty corpus scores every text 0.5.
    """
    if labels is None:
        labels = create_empty_df(
            docs.sparkSession, StructType.fromDDL("doc_id long, toxic int")
        )
    docs = docs.select("doc_id", clean_text("text").alias("text"))
    docs = docs.withColumn("key", F.xxhash64("doc_id", "text"))
    is_toxic = F.max(F.col("toxic").cast("boolean")).cast("double")
    gold_labels = labels.groupBy("doc_id").agg(is_toxic.alias("target")).dropna()
    gold_labels = checkpoint(
        gold_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sketches = _compute_sketches(docs)

    seed_terms = np.unique(
        words_to_terms([word for words in word_lists.values() for word in words])
    )
    voter_lexicon = learn_lexicon(
        _sample_examples(docs, sketches, gold_labels, examples_per_class),
        max_terms,
        seed_terms,
    )
    voters = Voters(word_lists, patterns, voter_lexicon)
    if len(voters.names) > MAX_VOTERS:
        raise ValueError(
            f"At most {MAX_VOTERS} voters are supported, not {len(voters.names)}"
        )
    posteriors, label_model = _compute_posterior_labels(docs, gold_labels, voters)

    examples = _sample_examples(docs, sketches, posteriors, examples_per_class)
    expanded_lexicon = learn_lexicon(examples, max_terms, seed_terms)
    # Keep seed terms that the examples do not support, but give them the lowest ratio (0).
    missing_terms = np.setdiff1d(seed_terms, expanded_lexicon.terms)
    lexicon = Lexicon(
        np.append(expanded_lexicon.terms, missing_terms),
        np.pad(expanded_lexicon.ratios, (0, len(missing_terms))),
    )
    weights = _fit_classifier(examples, lexicon, label_model.prior)
    return ToxicityModel(lexicon, weights, voters.names, label_model)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, based only on the full text and without a shuffle.

    A null or empty text gets the same score as any text with no lexicon matches.
    """
    shared_model = share(docs.sparkSession, model)

    def score_texts(texts: pa.Array) -> list:
        return [shared_model.get().score(texts)]

    return map_text_column(docs, text, keep, score_texts, "score double")
