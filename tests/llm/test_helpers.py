"""Test the array, word, sampling and graph helpers against pure Python equivalents."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import assert_rows_equal
from tillwater.llm.arrays import balanced_slices
from tillwater.llm.batches import map_text_column, rebatch_by_keys
from tillwater.llm.components import connected_components
from tillwater.llm.sampling import sample_per_class
from tillwater.llm.words import SPLIT_ON_WHITESPACE, Words
from tillwater.sources.tables import create_small_df


@given(st.lists(st.integers(0, 50)), st.integers(1, 80))
def test_slices_cover_input_and_exceed_budget_by_less_than_one_item(sizes, budget):
    slices = [
        sizes[row_slice] for row_slice in balanced_slices(np.array(sizes, int), budget)
    ]
    assert sum(slices, []) == sizes
    assert all(part and sum(part[:-1]) < budget for part in slices)


@given(
    st.lists(
        st.lists(st.sampled_from(["a", "A", "É", "b" * 8, "c" * 33, " ", "\n", "\0"]))
    )
)
def test_ngram_hashes_match_iff_ngrams_are_equal(text_parts):
    texts = ["".join(parts) for parts in text_parts]
    hashes, offsets = Words(
        pa.array(["skipped", *texts])[1:], SPLIT_ON_WHITESPACE
    ).ngram_hashes(3)
    word_lists = [re.findall(r"[^ \n]+", text.replace("A", "a")) for text in texts]
    ngrams = [
        [tuple(w[i : i + 3]) for i in range(max(len(w) - 2, bool(w)))]
        for w in word_lists
    ]
    assert np.diff(offsets).tolist() == [len(text_ngrams) for text_ngrams in ngrams]
    all_ngrams = sum(ngrams, [])
    assert len(set(zip(all_ngrams, hashes))) == len(set(all_ngrams)) == len(set(hashes))


@given(st.lists(st.integers(0, 5)), st.integers(1, 4), st.integers(1, 9))
def test_rebatching_never_splits_key_groups(keys, batch_rows, min_rows):
    table = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    batches = [
        b["key"].to_pylist()
        for b in rebatch_by_keys(table.to_batches(batch_rows), ["key"], min_rows)
    ]
    assert sum(batches, []) == sorted(keys)
    assert sum(len(set(batch)) for batch in batches) == len(set(keys))


def test_map_text_column_handles_special_column_names_and_invalid_utf8(spark):
    df = spark.sql(
        "SELECT 1 AS `a.b`, 2 AS _0, 3 AS SIZE, CAST(X'61FF' AS STRING) AS text"
    )
    result_df = map_text_column(
        df, "text", df.columns[:3], lambda texts: [texts], "size string"
    )
    assert (result_df.columns, result_df.collect()) == (
        ["a.b", "_0", "size"],
        [(1, 2, "a�")],
    )


def test_sample_is_capped_per_class_and_independent_of_partitioning(spark):
    class_col = (
        F.when(F.col("id") < 5, "rare").when(F.col("id") > 9, "common").alias("kind")
    )
    single_partition_sample, multi_partition_sample = (
        sample_per_class(
            spark.range(0, 9000, 1, n).select("id", class_col), "kind", 50, F.col("id")
        )
        for n in (1, 7)
    )
    assert Counter(row.kind for row in single_partition_sample.collect()) == {
        "rare": 5,
        "common": 50,
    }
    assert_rows_equal(single_partition_sample, multi_partition_sample)


def test_connected_components_handles_chains_stars_and_degenerate_edges(
    spark, either_method
):
    chain = random.Random(1).sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(-3, 40)),
        (7, 99),
        (50, 50),
    ]
    edges_df = create_small_df(
        spark, [*edges, (None, 60)], "a long, b long"
    ).repartition(5)
    expected = [(node, 100) for node in range(101, 160)] + [
        (n, -3) for n in (*range(-2, 40), 99)
    ]
    assert_rows_equal(connected_components(edges_df), expected)
