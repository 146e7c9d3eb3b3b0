"""The stages of the two sales jobs, each exposed as a standalone query.

Use these to inspect the intermediate results when debugging an incorrect total.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwater.functions.numbers import round_cents, round_cents_upward
from tillwater.functions.text import has_content, strip_padding
from tillwater.operators.projection import with_columns_no_pushdown
from tillwater.plans.sales import lines, totals
from tillwater.sources import sinks
from tillwater.sources.archive import restore_files
from tillwater.sources.delimited import (
    read_lines,
    read_purchase_files,
    parse_purchase_lines,
)
from tillwater.sources.tables import read_table
from tillwater.sources.workspace import create_working_dir


def _read_archived_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "purchase_lines")


def _restore_raw_files(spark: SparkSession, tables_dir: str) -> str:
    return restore_files(
        _read_archived_lines(spark, tables_dir), create_working_dir(spark, "restored")
    )


def scan_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the raw purchase files as text lines, as the strict job does."""
    return read_lines(spark, _restore_raw_files(spark, tables_dir))


def scan_tsv_headerless(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the raw purchase files as six-column headerless TSV, as the lenient job does."""
    return read_purchase_files(spark, _restore_raw_files(spark, tables_dir))


def trim_drop_blank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop blank lines and strip leading and trailing padding from the rest."""
    line = F.col("line_text")
    non_blank_lines = _read_archived_lines(spark, tables_dir).filter(has_content(line))
    return non_blank_lines.select("line_id", strip_padding(line).alias("line_text"))


def _read_split_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    non_blank_lines = _read_archived_lines(spark, tables_dir).filter(
        has_content(F.col("line_text"))
    )
    return with_columns_no_pushdown(
        non_blank_lines, fields=lines.split_strict_fields(F.col("line_text"))
    )


def _read_lines_with_required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read_split_lines(spark, tables_dir).filter(
        F.size("fields") >= lines.N_FIELDS
    )


def split_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explode each stripped line into one row per field, indexed from 0, keeping empty fields."""
    fields = F.posexplode("fields").alias("field_no", "field_text")
    return _read_split_lines(spark, tables_dir).select("line_id", fields)


def arity_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ID and field count of each line with enough fields for the strict job."""
    n_fields = F.size("fields").alias("n_fields")
    return _read_lines_with_required_fields(spark, tables_dir).select(
        "line_id", n_fields
    )


def positional_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract category and amount as strings from lines with enough fields for the strict job."""
    return _read_lines_with_required_fields(spark, tables_dir).select(
        "line_id",
        F.get("fields", lines.CATEGORY_FIELD).alias("categorie"),
        F.get("fields", lines.AMOUNT_FIELD).alias("amount_text"),
    )


def parse_amount_null_bad(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse each line's category and amount leniently, converting invalid amounts to null."""
    parsed = parse_purchase_lines(
        _read_archived_lines(spark, tables_dir), keep=["line_id"]
    )
    return parsed.select("line_id", "categorie", "montant")


def rounding_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round each well-formed amount with the rounding modes of the lenient and strict jobs."""
    return lines.purchase_lines_parse_strict(spark, tables_dir).select(
        "line_id",
        "montant",
        round_cents("montant").alias("halves_away_from_zero"),
        round_cents_upward("montant").alias("halves_upward"),
    )


def sales_total_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the lenient line count and total per category, before sorting and writing."""
    return totals.compute_category_totals(
        parse_purchase_lines(_read_archived_lines(spark, tables_dir))
    )


def sales_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return total sales per category for the purchases already loaded, highest first."""
    category_totals = totals.compute_category_totals(
        read_table(spark, tables_dir, "purchases")
    )
    return category_totals.drop("n_lines").orderBy(totals.sales_rank_order())


def sales_key_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the strict totals sorted by category, the order in which they are written."""
    return (
        totals.compute_strict_totals(_read_archived_lines(spark, tables_dir))
        .drop("n_lines")
        .orderBy("categorie")
    )


def sink_kv_text_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write strictly parsed categories and amounts as key-value text and read them back."""
    pairs = lines.parse_strict_sales(_read_archived_lines(spark, tables_dir))
    path = f"{create_working_dir(spark, 'sales')}/pairs"
    sinks.write_key_value_text(pairs, path)
    return sinks.read_key_value_text(spark, path, pairs.schema)


def sink_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write leniently parsed categories and amounts as CSV and read them back."""
    parsed = parse_amount_null_bad(spark, tables_dir)
    path = create_working_dir(spark, "sales")
    sinks.write_csv(parsed, path)
    return sinks.read_csv(spark, path, parsed.schema)
