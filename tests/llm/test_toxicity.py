"""Tests for the label model on simulated votes and the toxicity classifier on held-out texts."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text
from tillwater.llm import queries
from tillwater.llm.label_model import fit_label_model
from tillwater.llm.lexicons import Lexicon, words_to_terms
from tillwater.llm.tables import read_corpus_table
from tillwater.llm.toxicity import score_toxicity, train_toxicity_model
from tillwater.llm.toxicity_voters import PATTERNS, WORD_LISTS, Voters
from tillwater.sources.tables import create_small_df


def test_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(200_000) < 0.2
    recall, false_positive_rate = np.array(
        [[0.6, 0.8, 0.7, 0.5, 0.75], [0.15, 0.02, 0.05, 0.01, 0.03]]
    )
    votes = rng.random((len(y_true), 5)) < np.where(
        y_true[:, None], recall, false_positive_rate
    )
    correlated_votes = votes[:, :1] ^ (rng.random((len(y_true), 2)) < 0.01)
    patterns, counts = np.unique(
        np.hstack([votes, correlated_votes]) @ (1 << np.arange(7)), return_counts=True
    )
    model = fit_label_model(
        patterns[:, None] >> np.arange(8) & 1, counts, counts * np.nan
    )

    estimated_precision, estimated_recall = model.accuracies()
    assert model.prior == pytest.approx(0.2, abs=0.01)
    assert estimated_recall[:5] == pytest.approx(recall, abs=0.03)
    assert estimated_precision[:5] == pytest.approx(
        [y_true[fired].mean() for fired in votes.T], abs=0.03
    )
    assert model.correlations()[0, 5] > 0.9 and abs(model.correlations()[1, 2]) < 0.05
    # Three correlated labeling functions carry less weight than three independent ones.
    cases = np.array([[1, 0, 0, 0, 0, 1, 1, 0], [0, 1, 1, 1, 0, 0, 0, 0]])
    correlated_prob, independent_prob = model.posterior(cases)
    assert correlated_prob < 0.1 and independent_prob > 0.9


def test_labeling_functions_fire_only_on_matching_text():
    voters = Voters(WORD_LISTS, PATTERNS, Lexicon(np.empty(0, np.uint64), np.empty(0)))
    cases = {
        "You are such an IDIOT!": {"insults", "personal_attack"},
        "Shut up or I will hurt you": {"silencing", "threat"},
        "vile sh*t": {"contempt", "masked_profanity"},
        "An oxymoron, or a foolproof idiom": set(),
    }
    for votes, expected in zip(voters.cast(pa.array(cases.keys())), cases.values()):
        assert {
            name for bit, name in enumerate(voters.names) if votes >> bit & 1
        } == expected


def random_text_with_words(seed: int, *words: str) -> str:
    return " ".join([random_text(80, seed), *words])


def test_classifier_learns_unlisted_words_without_labels(spark):
    rng = random.Random(1)
    slang = ["zorgle", "wuzzock", "quuxer"]
    word_lists = [
        WORD_LISTS[name]
        for name in ("insults", "contempt", "dehumanising", "profanity")
    ]
    toxic_texts = [
        random_text_with_words(
            n,
            *map(rng.choice, rng.sample(word_lists, 2 + n % 2)),
            *rng.sample(slang, n % 3),
        )
        for n in range(80)
    ]
    model = train_toxicity_model(
        documents(
            spark, toxic_texts + [random_text_with_words(n) for n in range(100, 600)]
        )
    )
    clean_score, listed_score, unlisted_score = model.score(
        pa.array(
            [
                random_text_with_words(-1),
                random_text_with_words(-1, "vile", "moron", "scum"),
                random_text_with_words(-1, *slang),
            ]
        )
    )
    assert clean_score < 0.1 and min(listed_score, unlisted_score) > 0.7


def test_learns_another_language_from_few_labels_with_edge_case_rows(spark):
    toxic_texts = [
        random_text_with_words(n, f"Würxt{n}a", f"würxt{n}b", f"würxt{n}c")
        for n in range(40)
    ]
    texts = [
        *toxic_texts,
        *(random_text_with_words(n) for n in range(100, 400)),
        *EDGE_CASE_TEXTS,
    ]
    docs_df = documents(spark, texts).withColumns(
        {"target": F.lit("clash"), "score": F.lit("clash")}
    )
    docs_df = docs_df.union(
        docs_df.withColumn("doc_id", F.when(F.col("doc_id") > 20, F.col("doc_id")))
    )
    labels = [(n, int(n < 40)) for n in range(0, 340, 4)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9999, 1),
    ]
    model = train_toxicity_model(
        docs_df, create_small_df(spark, labels, "doc_id long, toxic int")
    )

    rows = score_toxicity(docs_df, model, keep=["text", "score"]).collect()
    assert len(rows) == 2 * len(texts)
    assert all((row.score >= 0.7) == (row.text in toxic_texts) for row in rows)
    text_with_toxic_suffix = " ".join(
        [*[random_text_with_words(-1)] * 900, "WÜRXTEN würxtig würxtchen"]
    )
    assert model.score(pa.array([text_with_toxic_suffix]))[0] >= 0.7


def test_duplicates_do_not_dominate_training_sample(spark):
    # The toxic words are made up for the test.
    rare_texts = [
        random_text_with_words(n, "zorgle", "wuzzock", "quuxer") for n in range(20)
    ]
    duplicates = [
        random_text_with_words(50, "yurxt", "vrozz", *[f"v{n}"] * (n % 2))
        for n in range(1000)
    ]
    texts = [
        *rare_texts,
        *duplicates,
        *(random_text_with_words(n) for n in range(100, 400)),
    ]
    labels = [(n, int(n < len(rare_texts + duplicates))) for n in range(len(texts))]
    labels = create_small_df(spark, labels, "doc_id long, toxic int")
    model = train_toxicity_model(documents(spark, texts), labels, examples_per_class=50)
    assert np.isin(
        words_to_terms(["zorgle", "wuzzock", "quuxer"]), model.lexicon.terms
    ).all()


def test_model_trained_on_empty_input_returns_neutral_scores(spark):
    model = train_toxicity_model(documents(spark, []))
    assert model.score(pa.array(["", "idiot"])) == pytest.approx([0.5, 0.5])


def test_held_out_precision_and_recall_on_sample_corpus(spark, large_tables):
    labels_df = read_corpus_table(spark, large_tables, "labels")
    held_out_df = (
        queries.document_toxicity(spark, large_tables)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    true_positives = F.sum(F.col("toxic") * F.col("predicted"))
    precision, recall = held_out_df.agg(
        true_positives / F.sum("predicted"), true_positives / F.sum("toxic")
    ).first()
    assert precision >= 0.95 and recall >= 0.88
