"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, run_corpus_sql, documents, random_text
from tests.support import assert_rows_equal
from tillwater.llm import jaccard_candidates, jaccard_join, queries, queries_sql
from tillwater.llm.jaccard_join import (
    JoinLayout,
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_groups,
)
from tillwater.llm.ngram_sets import NgramOrder, NgramSets
from tillwater.session import session_settings
from tillwater.sources.tables import create_small_df

# Use few counters and small blocks so that frequent n-grams appear in prefixes and force splitting.
TINY_LAYOUT = JoinLayout(n_fragments=3, counter_bits=4, block_size=4)
SMALL_LAYOUT = JoinLayout(counter_bits=16)


def mutate_text(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randint(0, 1)] = [f"new{rng.randrange(999)}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


def families() -> list[str | None]:
    rng = random.Random(8)
    chain = [random_text(40, 0)]
    for _ in range(25):
        chain.append(mutate_text(chain[-1], 2, rng))
    near_duplicates = [
        mutate_text(random_text(n, n), rng.randint(0, 4), rng)
        for n in (8, 30, 70)
        for _ in range(25)
    ]
    short_texts = [" ".join(rng.choices("abB", k=rng.randint(1, 7))) for _ in range(40)]
    templated_texts = [
        f"{random_text(70, -1)} {random_text(rng.randint(5, 20), 100 + n)}"
        for n in range(60)
    ]
    templated_texts += [mutate_text(text, 1, rng) for text in templated_texts[:15]]
    boundary_cases = ["p q r s t u", "p q r s t", "P  q\nr s"]
    texts = [
        *chain,
        *near_duplicates,
        *short_texts,
        *templated_texts,
        *boundary_cases,
        *EDGE_CASE_TEXTS,
    ]
    texts += [random_text(9000, 3), random_text(8000, 3)]
    return rng.sample(texts, len(texts))


def brute_force_similar_pairs(
    texts: list[str | None],
) -> tuple[list[set], dict[tuple[int, int], int]]:
    word_lists = [(text or "").encode().lower().split() for text in texts]
    ngram_sets = [
        {tuple(w[i : i + 2]) for i in range(max(len(w) - 1, bool(w)))}
        for w in word_lists
    ]
    return ngram_sets, {
        (a, b): len(x & y)
        for (a, x), (b, y) in combinations(enumerate(ngram_sets), 2)
        if x and Fraction(len(x & y), len(x) + len(y) - len(x & y)) >= Fraction(4, 5)
    }


def test_finds_all_similar_pairs_of_distinct_sets(spark):
    texts = families()
    ngram_sets, expected_pairs = brute_force_similar_pairs(texts)
    canonical_ids = [
        ngram_sets.index(ngrams) if ngrams else doc_id
        for doc_id, ngrams in enumerate(ngram_sets)
    ]
    with session_settings(spark, {"spark.tillwater.broadcastBytes": "0"}):
        pairs_df, members_df = find_similar_pairs(
            documents(spark, texts), n=2, layout=TINY_LAYOUT
        )
    assert_rows_equal(
        members_df,
        [(n, len(ngrams), 1, canonical_ids[n]) for n, ngrams in enumerate(ngram_sets)],
    )
    assert_rows_equal(
        pairs_df,
        [
            (a, b, overlap, overlap / len(ngram_sets[a] | ngram_sets[b]))
            for (a, b), overlap in expected_pairs.items()
            if (canonical_ids[a], canonical_ids[b]) == (a, b)
        ],
    )


def test_groups_match_connected_components_of_similar_pairs(spark):
    texts = families()
    ngram_sets, edges = brute_force_similar_pairs(texts)
    component_ids = list(range(len(texts)))
    for a, b in edges:
        low, high = sorted((component_ids[a], component_ids[b]))
        component_ids = [
            low if component == high else component for component in component_ids
        ]
    groups_df = find_similarity_groups(documents(spark, texts), n=2, layout=TINY_LAYOUT)
    assert_rows_equal(
        groups_df,
        [(n, len(ngrams), component_ids[n], 1) for n, ngrams in enumerate(ngram_sets)],
    )


def test_large_near_duplicate_group_generates_few_candidates_per_document(
    spark, monkeypatch
):
    candidate_counts = []
    original_links = jaccard_join._SelfJoin.links

    def links_spy(join, candidates):
        candidate_counts.append(candidates.count())
        return original_links(join, candidates)

    monkeypatch.setattr(jaccard_join._SelfJoin, "links", links_spy)
    rng = random.Random(2)
    base_text = random_text(150, 1)
    texts = [f"{mutate_text(base_text, 2, rng)} end{n}" for n in range(3000)]
    groups_df = find_similarity_groups(
        documents(spark, [base_text, *texts]), layout=SMALL_LAYOUT
    )
    assert_rows_equal(groups_df.groupBy("component_id").count(), [(0, 3001)])
    assert sum(candidate_counts) < 4 * len(texts)


def test_dissimilar_texts_with_shared_template_are_pruned_before_pairing(
    spark, monkeypatch
):
    row_counts = []
    original_map_batches = jaccard_candidates.map_batches

    def map_batches_spy(df, func, schema):
        if "side" in df.columns:
            row_counts.append(df.count())
        return original_map_batches(df, func, schema)

    monkeypatch.setattr(jaccard_candidates, "map_batches", map_batches_spy)
    # Any two texts share 196 n-grams, so they match if their unique suffixes total at most 49 words.
    suffix_lengths = [18 + n % 40 for n in range(3000)]
    texts = [
        f"{random_text(200, 0)} own{n} {random_text(length - 1, n + 1)}"
        for n, length in enumerate(suffix_lengths)
    ]
    groups_df = find_similarity_groups(documents(spark, texts)).select(
        "doc_id", "component_id"
    )
    assert_rows_equal(
        groups_df,
        [(n, 0 if length + 18 <= 49 else n) for n, length in enumerate(suffix_lengths)],
    )
    assert row_counts and sum(row_counts) < len(texts)


def test_fragments_are_balanced_and_ordered_by_ascending_frequency(spark):
    texts = [f"{random_text(60, seed)} every text ends so" for seed in range(100)]
    order = NgramOrder(documents(spark, texts), n=4, n_fragments=4, counter_bits=16)
    ngram_sets = NgramSets(pa.array(texts), order)
    assert np.ptp(np.bincount(order.fragments(ngram_sets.keys))) < 10
    assert len(set(ngram_sets.keys[ngram_sets.offsets[1:] - 1])) == 1


def test_deduplication_keeps_one_row_per_group_and_per_id(spark):
    text = random_text(100, 1)
    other_text = random_text(100, 2)
    expected = [
        (1, text),
        (3, other_text),
        (None, text),
        (None, text),
        (5, None),
        (6, ""),
    ]
    rows = [
        (2, f"{text} more"),
        (2, text),
        (1, text),
        (3, "short"),
        (4, other_text),
        (5, None),
        *expected,
    ]
    docs = create_small_df(spark, rows, "doc_id long, text string")
    docs = docs.withColumns({"component_id": F.lit("clash"), "length": F.lit(0)})
    assert_rows_equal(
        drop_near_duplicates(docs, layout=SMALL_LAYOUT),
        [(*row, "clash", 0) for row in expected],
    )


def test_query_matches_reference_sql(spark, sample_tables):
    expected = run_corpus_sql(queries_sql.NEAR_DUPLICATE_GROUPS, sample_tables)
    assert_rows_equal(queries.near_duplicate_groups(spark, sample_tables), expected)
