"""Strict parsing, quarantine and typed loading of raw purchase lines.

Strict parsing strips padding from both ends of a line, splits it on tabs ignoring quotes, and
accepts it if it has at least six fields and the fifth is numeric. The typed load is lenient
instead: it keeps every non-blank line and converts invalid values to null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwater.functions.parsing import parse_number
from tillwater.functions.text import has_content, strip_padding
from tillwater.operators.projection import with_columns_no_pushdown
from tillwater.reporting import print_metric
from tillwater.schemas import PURCHASE_FILE_SCHEMA
from tillwater.sources.delimited import parse_purchase_lines
from tillwater.sources.sinks import materialize_parquet
from tillwater.sources.tables import read_table
from tillwater.sources.workspace import create_working_dir

N_FIELDS = len(PURCHASE_FILE_SCHEMA)
CATEGORY_FIELD = PURCHASE_FILE_SCHEMA.names.index("categorie")
AMOUNT_FIELD = PURCHASE_FILE_SCHEMA.names.index("montant")
REJECTION_REASONS = ("blank", "too_few_fields", "bad_amount")


def split_strict_fields(line: Column) -> Column:
    """Split a line under the strict rules. Leading and trailing tabs are stripped as padding."""
    return F.split(strip_padding(line), "\t")


def with_strict_parsed_columns(lines: DataFrame) -> DataFrame:
    """Add ``categorie`` and ``montant``; ``montant`` is null if and only if the line is rejected.

    The line is truncated after the amount instead of being split, which avoids decoding the other
    fields. A sixth field exists if that prefix is shorter than the line.
    """
    line, prefix = F.col("_line"), F.col("_head")
    prepared = lines.withColumn("_line", strip_padding(F.col("line_text")))
    prepared = prepared.withColumn(
        "_head", F.substring_index(line, "\t", AMOUNT_FIELD + 1)
    )
    amount = parse_number(F.substring_index(prefix, "\t", -1), allow_non_finite=True)
    return with_columns_no_pushdown(
        prepared,
        categorie=F.substring_index(F.substring_index(prefix, "\t", -2), "\t", 1),
        montant=F.when(F.octet_length(prefix) < F.octet_length(line), amount),
    ).drop("_line", "_head")


def count_strict_fields(line: Column) -> Column:
    """Return the field count under the strict rules, or 0 for a blank line."""
    return F.when(has_content(line), F.size(split_strict_fields(line))).otherwise(0)


def rejection_reason(n_fields: Column) -> Column:
    """Derive the reason a line was rejected from its field count."""
    blank, too_few_fields, bad_amount = REJECTION_REASONS
    field_count_reason = F.when(n_fields == 0, blank).when(
        n_fields < N_FIELDS, too_few_fields
    )
    return field_count_reason.otherwise(bad_amount)


def parse_strict_sales(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the category and amount of each line that passes strict parsing."""
    valid_lines = with_strict_parsed_columns(lines).filter(F.isnotnull("montant"))
    return valid_lines.select(*keep, "categorie", "montant")


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the full rows ``parse_strict_sales`` drops, with field count and first failed rule."""
    return (
        with_strict_parsed_columns(lines)
        .filter(F.isnull("montant"))
        .select(
            *lines.columns, count_strict_fields(F.col("line_text")).alias("n_fields")
        )
        .withColumn("reason", rejection_reason(F.col("n_fields")))
    )


def quarantine_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write the rejected lines to Parquet for repair and report the count per reason."""
    quarantined = materialize_parquet(get_rejected_lines(lines), path)
    counts = quarantined.agg(
        *(F.count_if(F.col("reason") == reason) for reason in REJECTION_REASONS)
    )
    for reason, n_lines in zip(REJECTION_REASONS, counts.first()):
        print_metric(f"Lines rejected as {reason}", n_lines)
    return quarantined


def load_purchases(lines: DataFrame, path: str) -> DataFrame:
    """Parse raw lines into a typed Parquet table, overwriting any existing table."""
    id_columns = [name for name in lines.columns if name == "line_id"]
    return materialize_parquet(parse_purchase_lines(lines, id_columns), path)


def purchase_lines_parse_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the category and amount of each well-formed raw purchase line."""
    return parse_strict_sales(
        read_table(spark, tables_dir, "purchase_lines"), keep=["line_id"]
    )


def purchase_lines_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine raw purchase lines that fail strict parsing, with their rejection reasons."""
    lines = read_table(spark, tables_dir, "purchase_lines")
    return quarantine_lines(lines, create_working_dir(spark, "quarantine"))


def purchases_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load raw purchase lines into a typed table, converting invalid values to null."""
    lines = read_table(spark, tables_dir, "purchase_lines")
    return load_purchases(lines, create_working_dir(spark, "purchases"))
