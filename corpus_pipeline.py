"""Turn raw documents into training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes the previous stage's output and a directory of corpus tables. All stages except
the last return the ``documents`` columns unchanged and drop any other columns. Every stage handles
nulls, and empty input produces empty output.

    python corpus_pipeline.py <tables directory> <new output directory> [--stages <directory>]
"""

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwater.llm.decontamination import find_contamination
from tillwater.llm.encoding import get_tokenizer_path
from tillwater.llm.jaccard_join import drop_near_duplicates
from tillwater.llm.language_id import identify_languages, train_language_model
from tillwater.llm.packing import pack_documents, write_buckets
from tillwater.llm.queries import END_ID, PACKING_VOCABULARY, TOXICITY_THRESHOLD
from tillwater.llm.stage_results import StageCheckpointStore
from tillwater.llm.tables import (
    DOCUMENT_COLUMNS,
    read_corpus_table,
    materialise_to_parquet,
)
from tillwater.llm.toxicity import score_toxicity, train_toxicity_model
from tillwater.reporting import print_metric
from tillwater.session import build_session, with_isolated_conf
from tillwater.sources.sinks import require_disjoint_paths, require_output_available

MIN_LANGUAGE_SCORE = 0.5
MIN_FAMILIARITY = 0.5

# Keep Arrow batches small: the round trip to Python holds several copies outside the JVM heap.
_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def _documents(docs: DataFrame) -> DataFrame:
    return with_isolated_conf(docs.select(*DOCUMENT_COLUMNS), _SETTINGS)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic, using the built-in heuristics if there are no labels."""
    docs = _documents(docs)
    model = train_toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    scored_df = score_toxicity(docs, model, keep=DOCUMENT_COLUMNS)
    return scored_df.filter(F.col("score") < TOXICITY_THRESHOLD).select(
        *DOCUMENT_COLUMNS
    )


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be identified, including those with no letters.

    The model is trained on the input's ``lang`` column. If no document is labelled, all are kept.
    Short texts yield low-confidence predictions, which are accepted if they match ``lang``.
    Noise and unknown scripts are dropped regardless of score.
    """
    docs = _documents(docs)
    model = train_language_model(docs)
    if model.languages:
        predictions_df = identify_languages(docs, model, keep=DOCUMENT_COLUMNS)
        is_reliable = (F.col("score") >= MIN_LANGUAGE_SCORE) | (
            F.col("lang_pred") == F.col("lang")
        )
        docs = predictions_df.filter(
            is_reliable & (F.col("familiarity") >= MIN_FAMILIARITY)
        )
    return docs.select(*DOCUMENT_COLUMNS)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate rows and keep the first document in each group of exact or near duplicates."""
    return drop_near_duplicates(_documents(docs), n=5, similarity=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    contamination_df = find_contamination(
        _documents(docs), benchmark_df, keep=DOCUMENT_COLUMNS
    )
    return contamination_df.filter(F.col("n_hit") == 0).select(*DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and split them into token ID sequences with power-of-two lengths."""
    return pack_documents(
        _documents(docs), get_tokenizer_path(PACKING_VOCABULARY), end_id=END_ID
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("ngram_jaccard_join", drop_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output to Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise_to_parquet(stage(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, stages_dir: str
) -> DataFrame:
    """Run the pipeline, checkpointing each stage to ``stages_dir`` and skipping completed ones."""
    checkpoints = StageCheckpointStore(spark, stages_dir, sf_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoints.advance(name, partial(stage, spark, docs, sf_dir))
        print_metric(f"Rows after {name}", checkpoints.row_counts[name])
    return docs


def main() -> None:
    """Run the pipeline and write the sequences to one subdirectory per length bucket."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder to write")
    parser.add_argument(
        "--stages", help="folder that keeps finished stages for a later attempt"
    )
    args = parser.parse_args()
    spark = build_session("tillwater corpus pipeline")
    require_output_available(spark, args.output)
    if args.stages:
        require_disjoint_paths(spark, args.stages, args.output)
    sequences = (
        run_with_checkpoints(spark, args.tables, args.stages)
        if args.stages
        else run(spark, args.tables)
    )
    write_buckets(sequences, args.output)


if __name__ == "__main__":
    main()
