"""End-to-end pipeline tests on a corpus seeded with documents for each filter stage to drop."""

import string

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import random_text
from tests.support import assert_rows_equal
from tests.test_recovery import simulate_executor_loss
from tillwater.llm.encoding import get_tokenizer_path
from tillwater.llm.tables import DOCUMENT_COLUMNS, read_corpus_table
from tillwater.sources.tables import create_small_df

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
}


def write_corpus(spark, corpus_dir, **tables) -> str:
    for name, schema in SCHEMAS.items():
        df = create_small_df(spark, tables.get(name, []), schema).withColumn(
            "score", F.lit("clash")
        )
        df.coalesce(2).write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_pipeline_drops_expected_documents_per_stage_and_packs_rest(
    spark, tmp_path, monkeypatch
):
    alphabets = {"en": "abcdefghij", "fr": "klmnopqrsé"}
    benchmark_text = random_text(30, 999)
    langs = {n: "fr" if n % 2 else "en" for n in range(300)}
    texts = {n: random_text(120, n, alphabets[langs[n]]) for n in range(200)}
    # The insults are synthetic test data.
    expected_drops = {
        "toxicity": {
            n: f"{random_text(90, n)} stupid worthless idiot" for n in range(200, 230)
        },
        "language_id": {240: None, 241: "", 242: "1234 --- 5678"},
        "ngram_jaccard_join": {
            250: texts[0],
            251: texts[1].upper().replace("É", "é"),
            252: f"{texts[2]} ab",
        },
        "decontamination": {
            260: f"{random_text(300, 260, alphabets['en'])}\n{benchmark_text.title()}"
        },
    }
    clean_texts = dict(texts)
    for cases in expected_drops.values():
        texts |= cases
    rows = [
        (n, text, None if n == 5 else langs[n], None, None) for n, text in texts.items()
    ]
    labels = [(n, int(n in expected_drops["toxicity"])) for n in range(0, 230, 2)]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        documents=[*rows, rows[7]],
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )

    stage_inputs = []

    def instrument_stage(stage):
        def wrapper(session, docs, sf_dir):
            simulate_executor_loss(session)
            stage_inputs.append(
                (docs.columns, {row.doc_id for row in docs.select("doc_id").collect()})
            )
            return stage(session, docs, sf_dir)

        return wrapper

    stages = [(name, instrument_stage(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    sequences = (
        corpus_pipeline.run(spark, corpus_dir).orderBy("doc_id", "start").collect()
    )

    for (name, _), (_, input_ids), (columns, output_ids) in zip(
        stages, stage_inputs, stage_inputs[1:]
    ):
        assert (name, input_ids - output_ids, columns) == (
            name,
            set(expected_drops[name]),
            list(DOCUMENT_COLUMNS),
        )
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    expected = [
        token
        for text in clean_texts.values()
        for token in (*tokenizer.encode(text).ids, 2)
    ]
    assert (
        np.frombuffer(b"".join(sequence.ids for sequence in sequences), "<u4").tolist()
        == expected
    )


def test_language_filter_keeps_short_texts_and_drops_long_noise(spark, sample_tables):
    docs = read_corpus_table(spark, sample_tables, "documents")
    short_docs = docs.withColumns(
        {"doc_id": F.col("doc_id") + 10**9, "text": F.substring_index("text", " ", 5)}
    )
    # The noise is synthetic test data.
    alphabets = (string.ascii_letters + string.digits, "абвгдежзик", "天地玄黄宇宙洪荒")
    noise_rows = [
        (-n, random_text(9000, n, alphabets[n % 3]), None, None, None)
        for n in range(1, 10)
    ]
    corpus_df = docs.union(short_docs).union(
        create_small_df(spark, noise_rows, SCHEMAS["documents"])
    )
    filtered_df = corpus_pipeline.drop_unidentified(spark, corpus_df, sample_tables)
    n_rows, min_doc_id = filtered_df.agg(F.count("*"), F.min("doc_id")).first()
    assert min_doc_id >= 0 and n_rows >= 0.99 * 2 * docs.count()


def test_rerun_skips_checkpointed_stages(spark, tmp_path, monkeypatch, capsys):
    rows = [(n, random_text(20, n), "en", None, None) for n in range(3)]
    corpus_dir = write_corpus(
        spark, tmp_path, documents=rows, benchmark=[(1, random_text(20, 0))]
    )
    decontamination, packing = corpus_pipeline.STAGES[-2:]
    for stages in ([decontamination], [(decontamination[0], pytest.fail), packing]):
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        result_df = corpus_pipeline.run_with_checkpoints(
            spark, corpus_dir, str(tmp_path / "stages")
        )
    assert_rows_equal(result_df.filter("start = 0").select("doc_id"), [(1,), (2,)])
    assert capsys.readouterr().out.count("Rows after decontamination: 2") == 2


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).isEmpty()
