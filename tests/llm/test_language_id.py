"""Test language identification on held-out texts."""

import random
import string

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text
from tests.support import assert_rows_equal
from tillwater.llm import queries
from tillwater.llm.language_id import identify_languages, train_language_model
from tillwater.llm.tables import read_corpus_table
from tillwater.sources.tables import create_small_df

# Synthetic languages with real codes. Related languages share an alphabet and 90% of their tokens.
ALPHABETS = {
    "es": "aeiolnrs",
    "pt": "aeiolnrs",
    "it": "aeiolnrs",
    "ru": "аеиклмно",
    "uk": "аеиклмно",
}
ALPHABETS["xx"] = "qwxyzkuv"


def random_language_text(lang: str, seed: int, n_words: int = 150) -> str:
    rng = random.Random(f"{lang}{seed}")
    shared_vocab, lang_vocab = (
        random_text(40, vocab_seed, ALPHABETS[lang]).split()
        for vocab_seed in (0, sum(lang.encode()))
    )
    return " ".join(
        rng.choice(lang_vocab if rng.random() < 0.1 else shared_vocab)
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, random_language_text(lang, seed))
        for lang in ALPHABETS
        for seed in range(60)
    ]
    rows += [
        (None, random_language_text("es", 0)),
        ("es", None),
        ("zz", "12345"),
        *[rows[0]] * 9,
    ]
    return train_language_model(
        create_small_df(spark, rows, "lang string, text string")
    )


def test_trains_classifiers_only_for_family_pairs_and_related_language_pairs(model):
    assert sorted(model.families.classes) == ["Other", "Romance", "Slavic"]
    assert len(model.families.machines) == 3
    classifier_counts = {
        tuple(submodel.classes): len(submodel.machines) for submodel in model.languages
    }
    assert classifier_counts == {("es", "it", "pt"): 3, ("ru", "uk"): 1, ("xx",): 0}


def test_distinguishes_closely_related_languages(model):
    labels = [lang for lang in ALPHABETS for _ in range(30)]
    predicted, _ = model.predict(
        pa.array(random_language_text(lang, 100 + n) for n, lang in enumerate(labels))
    )
    assert (predicted == labels).mean() >= 0.97


def test_prediction_uses_full_text_and_ignores_other_rows_in_batch(model):
    mostly_russian = (
        f"{random_language_text('es', 1, 5000)} {random_language_text('ru', 1, 50_000)}"
    )
    single_result, batch_result = (
        model.predict(pa.array([*other_texts, mostly_russian]))
        for other_texts in ([], ["a"])
    )
    assert [values[-1] for values in batch_result] == ["ru", single_result[1][0]]


def test_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 + 3 € 😀"]
    docs = documents(spark, texts).withColumn("score", F.lit("clash"))
    rows = sorted(identify_languages(docs, model, keep=["doc_id", "score"]).collect())
    has_no_letters = [not any(map(str.isalpha, text or "")) for text in texts]
    assert (
        [row.lang_pred == "und" for row in rows]
        == [row.score == 0 for row in rows]
        == has_no_letters
    )
    assert all(0 <= row.score <= 1 and 0 <= row.familiarity <= 1 for row in rows)
    assert not any(row.familiarity for row in rows if row.lang_pred == "und")


def test_familiarity_is_low_for_noise_and_unknown_scripts_but_high_for_short_texts(
    model,
):
    unknown_texts = [
        random_text(5000, 1, string.ascii_letters + string.digits),
        random_text(5000, 1, "αβγδεζηθ"),
    ]
    known_texts = [
        random_language_text(lang, 500, n_words)
        for lang in ALPHABETS
        for n_words in (3, 60_000)
    ]
    assert model.familiarity(pa.array(unknown_texts)).max() < 0.1
    assert model.familiarity(pa.array(known_texts)).min() > 0.7


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], ("und", 0.0, 0.0)),
        ([("fi", "sana")], ("fi", 1.0, 0.0)),
        ([("en", "word")], ("en", 1.0, 1.0)),
    ],
)
def test_handles_zero_or_one_training_language(spark, rows, expected):
    trivial_model = train_language_model(
        create_small_df(spark, rows, "lang string, text string")
    )
    assert_rows_equal(
        identify_languages(documents(spark, ["word"]), trivial_model), [(0, *expected)]
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample_tables):
    docs = read_corpus_table(spark, sample_tables, "documents")
    held_out_df = (
        queries.document_languages(spark, sample_tables)
        .filter("held_out")
        .join(docs, "doc_id")
    )
    n_rows, accuracy = held_out_df.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert n_rows > 200 and accuracy >= 0.98
