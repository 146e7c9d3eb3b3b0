"""Tests for token counting and sequence packing against the reference tokenizer libraries."""

import zlib
from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from tests.llm.support import EDGE_CASE_TEXTS, run_corpus_sql, documents, random_text
from tests.support import assert_rows_equal, get_physical_plan
from tillwater.llm import queries
from tillwater.llm.encoding import Encoder, get_tokenizer_path
from tillwater.llm.packing import pack_documents, write_buckets
from tillwater.llm.token_counts import count_tokens

BYTE_BPE, WORD_BPE, PIECES = VOCABULARIES = (
    "byte_bpe_50k.json",
    "word_bpe_49k.json",
    "piece_bpe_32k.model",
)
FRAGMENTS = [*" \n\t\r\x85\xa0 　́'.,!1Aé中😀Σ▁", "  ", "the", "s", "<|endoftext|>"]


@cache
def library_encoder(name: str):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=get_tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def forgetful_encoder(name: str) -> Encoder:
    return Encoder(
        Path(get_tokenizer_path(name)).read_bytes(), Path(name).suffix, memo_bytes=500
    )


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_chunked_encoding_matches_whole_text_encoding(name, texts):
    encoder = forgetful_encoder(name)
    ids, offsets = encoder.ids(pa.array(texts))
    assert encoder.cut_before == (b" " if name == PIECES else b" \n,.!?")
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
        library_encoder(name)(text) for text in texts
    ]


def test_does_not_split_text_when_tokens_span_words():
    tokenizer = Tokenizer(models.BPE({"f": 0, " ": 1, "f ": 2}, [("f", " ")]))
    encoder = Encoder(tokenizer.to_str().encode(), ".json")
    assert encoder.ids(pa.array(["f f"]))[0].tolist() == [2, 0]


@pytest.mark.parametrize("name", [BYTE_BPE, PIECES])
def test_counts_all_tokens_in_edge_case_and_long_texts(spark, name):
    texts = [*EDGE_CASE_TEXTS, random_text(60_000, 1)]
    docs_df = documents(spark, texts).withColumn("n_tokens", F.lit("clash")).coalesce(1)
    counts_df = count_tokens(
        docs_df, get_tokenizer_path(name), keep=["doc_id", "n_tokens"], batch_bytes=4096
    )
    sizes = (
        (len((t or "").encode()), len(library_encoder(name)(t or ""))) for t in texts
    )
    assert_rows_equal(counts_df, [(doc_id, *size) for doc_id, size in enumerate(sizes)])


def test_splits_documents_into_power_of_two_sequences(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *(random_text(n, n) for n in range(40))]
    docs_df = (
        documents(spark, texts).withColumn("length", F.lit("clash")).repartition(2)
    )
    packed_df = pack_documents(
        docs_df,
        get_tokenizer_path(WORD_BPE),
        end_id=2,
        max_length=32,
        keep=["doc_id", "length"],
    )
    write_buckets(packed_df.coalesce(1), str(tmp_path / "buckets"))
    rows = spark.read.parquet(str(tmp_path / "buckets")).orderBy("start").collect()

    for doc_id, text in enumerate(texts):
        ids, doc_rows = [*library_encoder(WORD_BPE)(text or ""), 2], [
            r for r in rows if r.doc_id == doc_id
        ]
        lengths = [32] * (len(ids) // 32) + [
            bit for bit in (16, 8, 4, 2, 1) if len(ids) & bit
        ]
        assert [(row.length, row.doc_tokens) for row in doc_rows] == [
            (n, len(ids)) for n in lengths
        ]
        assert [row.start for row in doc_rows] == np.cumsum([0, *lengths[:-1]]).tolist()
        assert (
            np.frombuffer(b"".join(row.ids for row in doc_rows), "<u4").tolist() == ids
        )

    assert len({row.sequence_id for row in rows}) == len(rows)
    batches = defaultdict(list)
    for row in rows:
        batches[row.batch_id].append(1 << row.bucket)
    assert all(
        len(set(lengths)) == 1 and sum(lengths) <= 32 for lengths in batches.values()
    )
    assert sum(sum(lengths) < 32 for lengths in batches.values()) <= 2 * 5


def test_packs_rows_with_duplicate_or_null_ids_separately(spark):
    docs_df = documents(spark, ["", "", ""]).withColumn(
        "doc_id", F.when(F.col("doc_id") > 0, 7)
    )
    rows = pack_documents(
        docs_df.coalesce(1), get_tokenizer_path(WORD_BPE), end_id=2
    ).collect()
    assert [row.doc_id for row in rows] == [None, 7, 7]
    assert len({row.sequence_id for row in rows}) == 3


def test_empty_input_returns_no_rows_and_invalid_arguments_raise(spark):
    empty_df = documents(spark, [])
    path = get_tokenizer_path(WORD_BPE)
    assert (
        count_tokens(empty_df, path).isEmpty()
        and pack_documents(empty_df, path, end_id=2).isEmpty()
    )
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(empty_df, path, end_id=2, max_length=1000)
    with pytest.raises(ValueError, match="Expected a"):
        count_tokens(empty_df, get_tokenizer_path("byte_bpe_50k.tiktoken"))


def test_queries_match_reference_tokenizers_without_a_shuffle(spark, sample_tables):
    texts = dict(run_corpus_sql("SELECT doc_id, text FROM documents", sample_tables))
    counts_df = queries.document_token_counts(spark, sample_tables)
    packed_df = queries.packed_sequences(spark, sample_tables)
    assert "Exchange" not in get_physical_plan(counts_df) + get_physical_plan(packed_df)

    sizes = (
        (doc_id, len(text.encode()), len(library_encoder(BYTE_BPE)(text)))
        for doc_id, text in texts.items()
    )
    assert_rows_equal(counts_df, [(*size, size[2] > 1024) for size in sizes])
    ids = {
        doc_id: np.array([*library_encoder(WORD_BPE)(text), 2], "<u4")
        for doc_id, text in texts.items()
    }
    rows = packed_df.collect()
    assert sum(row.length for row in rows) == sum(map(len, ids.values()))
    assert all(
        r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length])
        for r in rows
    )
