"""Helpers for building and querying small test corpora."""

import random
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tillwater.sources.tables import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "x",
    "Twice  spaced,\n\n  indented and trailing ",
    "It's 12 345,6 <|endoftext|> and<|endoftext|>'s end\n",
    "no\N{NO-BREAK SPACE} break\N{IDEOGRAPHIC SPACE} wide\N{LINE SEPARATOR} \x85 \x1c next",
    "ÉCOLE ΟΔΟΣ İstanbul e\N{COMBINING ACUTE ACCENT} 中文 字 😀 \x00 nul",
    "x",
    "y" * 5000,
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_small_df(spark, enumerate(texts), "doc_id long, text string")


def random_text(n_words: int, seed: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def run_corpus_sql(sql: str, tables_dir: str) -> list[tuple]:
    """Run a DuckDB query against a directory of corpus tables."""
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "embeddings", "pages", "labels"):
        connection.read_parquet(f"{tables_dir}/{name}.parquet").create_view(name)
    return connection.sql(sql).fetchall()
