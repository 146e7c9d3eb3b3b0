"""Deduplication and amount outlier detection for purchases that would distort totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwater.functions.numbers import round_cents
from tillwater.operators.distribution import value_at, value_positions
from tillwater.operators.joins import join_lookup
from tillwater.schemas import PURCHASE_FILE_SCHEMA
from tillwater.sources.sinks import materialize_parquet
from tillwater.sources.tables import read_table
from tillwater.sources.workspace import create_working_dir


def deduplicate_purchases(purchases: DataFrame) -> DataFrame:
    """Deduplicate on all six source fields, keeping the earliest row and the number of copies.

    Uses an aggregation rather than a window, so a heavily duplicated purchase is combined before
    the shuffle. Spark uses a sort-based aggregate for structs, and the leading hash resolves nearly
    every sort comparison without comparing strings.
    """
    return (
        purchases.groupBy(
            F.xxhash64(*PURCHASE_FILE_SCHEMA.names), *PURCHASE_FILE_SCHEMA.names
        )
        .agg(
            F.min(F.struct("received_at", "purchase_id")).alias("first"),
            F.count("*").alias("n_copies"),
        )
        .select(
            "first.purchase_id",
            "first.received_at",
            *PURCHASE_FILE_SCHEMA.names,
            "n_copies"
        )
    )


def find_amount_outliers(
    purchases: DataFrame, iqr_multiplier: float = 3.0
) -> DataFrame:
    """Return purchases above their category's upper Tukey fence, ``Q3 + iqr_multiplier * IQR``.

    Quartiles are exact and computed over positive amounts only, so refunds don't widen the IQR.
    """
    sales = purchases.filter("categorie IS NOT NULL AND montant > 0")
    n_values = F.col("n_values")
    q1 = F.col("q1")
    q3 = F.col("q3")
    fences = (
        value_positions(sales, ["categorie"], "montant")
        .groupBy("categorie")
        .agg(
            value_at("montant", F.ceil(n_values / 4)).alias("q1"),
            value_at("montant", F.ceil(3 * n_values / 4)).alias("q3"),
        )
        .withColumn("fence", round_cents(q3 + iqr_multiplier * (q3 - q1)))
    )
    return (
        join_lookup(sales, fences, ["categorie"])
        .filter(F.col("montant") > F.col("fence"))
        .select("purchase_id", "categorie", "montant", "q1", "q3", "fence")
    )


def purchases_deduplicate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the deduplicated purchases, materialized as a Parquet table."""
    deduplicated = deduplicate_purchases(read_table(spark, tables_dir, "purchases"))
    return materialize_parquet(
        deduplicated, create_working_dir(spark, "distinct-purchases")
    )


def purchase_amount_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return purchases whose amount is a high outlier for their category."""
    return find_amount_outliers(read_table(spark, tables_dir, "purchases"))
