"""Test decontamination against a brute-force sliding-window reference implementation."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, run_corpus_sql, documents, random_text
from tests.support import assert_rows_equal, get_physical_plan
from tillwater.llm import queries, queries_sql
from tillwater.llm.decontamination import find_contamination
from tillwater.sources.tables import create_small_df

ITEMS_SCHEMA = "item_id long, text string"


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(
    text: str | None, items: list[tuple], window_words: int
) -> tuple:
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        size = min(window_words, len(item_words))
        windows = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        } - {()}
        for i in range(len(words)):
            if tuple(words[i : i + size]) in windows:
                hit_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


def test_single_and_multiple_automata_match_brute_force(spark):
    rng = random.Random(4)

    def generate_text(n_fragments: int) -> str:
        return "".join(
            rng.choices(
                ["a ", "A,", "b\n", "é ", "É ", "ab ", "- ", "c"], k=n_fragments
            )
        )

    items = [(n, generate_text(rng.randint(3, 12))) for n in range(5, 15)]
    items += [
        items[0],
        (None, "a a b"),
        (20, None),
        (21, "?!"),
        (22, "中文"),
        (23, "x x"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "x",
        "x",
        *(generate_text(40) for _ in range(60)),
        random_text(30_000, 1) + " a a b",
    ]
    docs = documents(spark, texts).coalesce(1)
    benchmark_df = create_small_df(spark, items, ITEMS_SCHEMA)
    single_automaton_rows, multi_automaton_rows = (
        find_contamination(
            docs, benchmark_df, window_words=4, automaton_bytes=size
        ).collect()
        for size in (1 << 20, 150)
    )
    assert_rows_equal(multi_automaton_rows, single_automaton_rows)
    assert_rows_equal(
        [
            (row.doc_id, row.n_words, row.n_hit, row.item_ids)
            for row in single_automaton_rows
        ],
        [
            (doc_id, *brute_force_contamination(text, items, 4))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_span_offsets_index_original_text(spark):
    text = "😀 é: WHAT is,  the\nanswer?  Surely not… It is Forty-Two, née six."
    benchmark_df = create_small_df(
        spark,
        [("q1", "What is the answer?", "forty two née")],
        "id string, q string, a string",
    )
    docs = documents(spark, [text]).withColumn("spans", F.lit("clash"))
    result_df = find_contamination(
        docs, benchmark_df, item_id="id", item_texts=["q", "a"], keep=docs.columns
    )
    [row] = result_df.collect()
    assert [row.text[s.start : s.end] for s in row.spans] == [
        "WHAT is,  the\nanswer",
        "Forty-Two, née",
    ]
    assert (row.n_hit, row.item_ids) == (7, ["q1"])
    assert "Exchange" not in get_physical_plan(result_df)


@pytest.mark.parametrize(
    ("min_item_words", "n_hit"), [(1, [1, 5]), (4, [0, 4]), (5, [0, 0])]
)
def test_min_item_words_applies_to_each_text_column(spark, min_item_words, n_hit):
    benchmark_df = create_small_df(
        spark, [(1, "Is the sea salty?", "Yes")], "item_id int, q string, a string"
    )
    docs = documents(spark, ["Yes, we deliver.", "Is the sea salty? Yes."])
    result_df = find_contamination(
        docs, benchmark_df, item_texts=["q", "a"], min_item_words=min_item_words
    )
    assert_rows_equal(result_df.select("doc_id", "n_hit"), list(enumerate(n_hit)))


@pytest.mark.parametrize(("texts", "items"), [([], [(1, "a")]), (["a b"], [])])
def test_empty_tables_produce_no_hits(spark, texts, items):
    result_df = find_contamination(
        documents(spark, texts), create_small_df(spark, items, ITEMS_SCHEMA)
    )
    assert_rows_equal(result_df, [(0, 2, 0, [], [])] * len(texts))


def test_query_matches_reference_sql(spark, sample_tables):
    expected = run_corpus_sql(queries_sql.BENCHMARK_CONTAMINATION, sample_tables)
    assert any(contaminated for *_, contaminated in expected)
    assert_rows_equal(queries.benchmark_contamination(spark, sample_tables), expected)
