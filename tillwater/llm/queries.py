"""Queries that run each operator on a directory of corpus tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwater.llm.decontamination import find_contamination
from tillwater.llm.encoding import get_tokenizer_path
from tillwater.llm.html_extraction import extract_main_text
from tillwater.llm.jaccard_join import find_similarity_groups
from tillwater.llm.language_id import identify_languages, train_language_model
from tillwater.llm.license_scan import scan_licenses
from tillwater.llm.packing import pack_documents
from tillwater.llm.tables import read_corpus_table
from tillwater.llm.token_counts import count_tokens
from tillwater.llm.toxicity import score_toxicity, train_toxicity_model
from tillwater.llm.vector_search import top_inner_products

PACKING_VOCABULARY = "word_bpe_49k.json"
END_ID = 2
COUNTING_VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
TOXICITY_THRESHOLD = 0.7


def _in_fold(n_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold, for holding out evaluation data."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a token checksum."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    return pack_documents(
        docs, get_tokenizer_path(PACKING_VOCABULARY), end_id=END_ID
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        # Each chunk is a whole sequence, so its offset is always 0.
        F.lit(0).cast("long").alias("offset"),
        "bucket",
        "batch_id",
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for every 100th vector, excluding itself."""
    vectors = read_corpus_table(spark, tables_dir, "embeddings")
    return top_inner_products(
        vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10, scale=1024
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram match with a benchmark item."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    items = read_corpus_table(spark, tables_dir, "benchmark")
    return find_contamination(docs, items, window_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context window."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    counts = count_tokens(docs, get_tokenizer_path(COUNTING_VOCABULARY))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    texts = extract_main_text(read_corpus_table(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 0.9 on three-word shingles."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    return find_similarity_groups(docs, n=3, similarity=0.9).drop("n_rows")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    held_out = _in_fold(4, 2)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "familiarity"
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs, labels = (
        read_corpus_table(spark, tables_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(3, 1)
    return score_toxicity(
        docs, train_toxicity_model(docs, labels.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the licenses that each document declares, with supporting evidence."""
    scan_results = scan_licenses(read_corpus_table(spark, tables_dir, "documents"))
    return scan_results.select("doc_id", "licenses", "findings")
