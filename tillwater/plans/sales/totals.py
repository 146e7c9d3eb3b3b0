"""Total sales per category: the strict job, the lenient report, and their reconciliation.

Both compute the same aggregate but handle malformed lines differently (see ``lines``). They also
round differently: strict rounds half cents toward positive infinity, lenient away from zero.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwater.functions.numbers import (
    round_cents,
    round_cents_upward,
    rounded_total,
    sum_amounts,
)
from tillwater.functions.text import normalise_name
from tillwater.operators.ordering import with_global_row_number
from tillwater.plans.sales.lines import parse_strict_sales
from tillwater.reporting import show_preview, print_metric
from tillwater.sources import sinks
from tillwater.sources.archive import restored_files
from tillwater.sources.delimited import (
    read_lines,
    read_purchase_files,
    parse_purchase_lines,
)
from tillwater.sources.tables import read_table
from tillwater.sources.workspace import checkpoint, create_working_dir

INPUT_PREVIEW_ROWS = 5
RESULT_PREVIEW_ROWS = 30
RERUN_YEAR = 2024


def sales_rank_order() -> list:
    """Return the sort order: total descending with nulls last, then category name."""
    return [F.desc_nulls_last("total_ventes"), F.asc_nulls_first("categorie")]


def compute_strict_totals(lines: DataFrame) -> DataFrame:
    """Count valid lines and sum sales per category under the strict rules. Supports streaming."""
    return (
        parse_strict_sales(lines)
        .groupBy("categorie")
        .agg(
            F.count("*").alias("n_lines"),
            round_cents_upward(sum_amounts("montant")).alias("total_ventes"),
        )
    )


def compute_category_totals(purchases: DataFrame) -> DataFrame:
    """Count and sum typed purchases per category; the total is null if all amounts are null."""
    return purchases.groupBy("categorie").agg(
        F.count("*").alias("n_lines"), rounded_total("montant").alias("total_ventes")
    )


def rank_categories(totals: DataFrame) -> DataFrame:
    """Add ``sales_rank``, starting at 1 for the best-selling category."""
    return with_global_row_number(totals, sales_rank_order(), "sales_rank")


def run_strict_totals(
    spark: SparkSession, input_path: str, output_path: str, replace: bool = False
) -> DataFrame:
    """Compute strict totals from raw files and write ``categorie<TAB>total`` lines sorted by name.

    Fails if the output directory already exists, unless ``replace`` is set. Returns the written
    totals, ranked.
    """
    sinks.require_disjoint_paths(spark, input_path, output_path)
    totals = compute_strict_totals(read_lines(spark, input_path)).drop("n_lines")
    sinks.write_key_value_text(totals.orderBy("categorie"), output_path, replace)
    return rank_categories(sinks.read_key_value_text(spark, output_path, totals.schema))


def run_sales_report(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Compute lenient totals from raw files and write them as CSV, highest total first.

    Overwrites any existing report. The input is scanned once: the row count comes from the same
    aggregation as the totals. Returns the written totals, ranked.
    """
    sinks.require_disjoint_paths(spark, input_path, output_path)
    purchases = read_purchase_files(spark, input_path)
    aggregated = checkpoint(
        compute_category_totals(purchases).orderBy(sales_rank_order())
    )
    print_metric("Rows read", aggregated.agg(F.sum("n_lines")).first()[0] or 0)
    show_preview("First rows", purchases, INPUT_PREVIEW_ROWS)

    totals = aggregated.drop("n_lines")
    sinks.write_csv(totals, output_path)
    stored_totals = sinks.read_csv(spark, output_path, totals.schema)
    show_preview(
        f"Stored in {output_path}",
        stored_totals.orderBy(sales_rank_order()),
        RESULT_PREVIEW_ROWS,
    )
    return rank_categories(stored_totals)


def write_category_totals(purchases: DataFrame, path: str, replace: bool) -> DataFrame:
    """Write category totals as Parquet. Fails on an existing directory unless ``replace`` is set."""
    return sinks.materialize_parquet(
        compute_category_totals(purchases).drop("n_lines"), path, replace
    )


def reconcile_totals(lines: DataFrame) -> DataFrame:
    """Compare strict and lenient line counts and totals, treating an empty category as null."""
    strict = compute_strict_totals(lines).select(
        F.nullif("categorie", F.lit("")).alias("categorie"),
        F.col("n_lines").alias("strict_lines"),
        F.col("total_ventes").alias("strict_total"),
    )
    lenient = compute_category_totals(parse_purchase_lines(lines)).withColumnsRenamed(
        {"n_lines": "lenient_lines", "total_ventes": "lenient_total"}
    )
    difference = F.zeroifnull("lenient_total") - F.zeroifnull("strict_total")
    return (
        strict.unionByName(lenient, allowMissingColumns=True)
        .groupBy("categorie")
        .agg(
            *(
                F.zeroifnull(F.max(name)).alias(name)
                for name in ("strict_lines", "lenient_lines")
            ),
            *(F.max(name).alias(name) for name in ("strict_total", "lenient_total")),
        )
        .withColumn("difference", round_cents(difference))
    )


def totals_by_normalised_category(purchases: DataFrame) -> DataFrame:
    """Compute totals per normalised category name, labelled with the most frequent spelling.

    Purchases are pre-aggregated by spelling, so each spelling is normalised only once.
    """
    spelling_totals = purchases.groupBy("categorie").agg(
        F.count("*").alias("n_purchases"), sum_amounts("montant").alias("montant")
    )
    most_frequent = F.min(F.struct(-F.col("n_purchases"), "categorie"))["categorie"]
    return (
        spelling_totals.withColumn("category_key", normalise_name(F.col("categorie")))
        .groupBy("category_key")
        .agg(
            F.when(F.isnotnull("category_key"), most_frequent).alias("label"),
            F.count("categorie").alias("n_spellings"),
            F.sum("n_purchases").alias("n_purchases"),
            rounded_total("montant").alias("total_ventes"),
        )
    )


def sales_total_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the strict job from raw files to key-value text and return the ranked totals."""
    with restored_files(read_table(spark, tables_dir, "purchase_lines")) as input_path:
        return run_strict_totals(
            spark, input_path, f"{create_working_dir(spark, 'sales')}/totals"
        )


def sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the lenient job from raw files to CSV and return the ranked totals."""
    with restored_files(read_table(spark, tables_dir, "purchase_lines")) as input_path:
        return run_sales_report(
            spark, input_path, f"{create_working_dir(spark, 'sales')}/report"
        )


def sales_rerun_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the output after a full write, an overwrite with one year, and a rejected write."""
    purchases = read_table(spark, tables_dir, "purchases")
    in_rerun_year = F.col("date_achat").between(
        f"{RERUN_YEAR}-01-01", f"{RERUN_YEAR}-12-31"
    )
    path = f"{create_working_dir(spark, 'sales')}/totals"
    write_category_totals(purchases, path, replace=False)
    rerun_totals = write_category_totals(
        purchases.filter(in_rerun_year), path, replace=True
    )
    try:
        write_category_totals(purchases, path, replace=False)
    except FileExistsError:
        print_metric("Refused to write into an occupied folder", path)
    else:
        raise RuntimeError(f"A run that may not replace anything wrote into {path}")
    return spark.read.schema(rerun_totals.schema).parquet(path)


def sales_strict_lenient_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how the handling of malformed lines affects each category's total."""
    return reconcile_totals(read_table(spark, tables_dir, "purchase_lines"))


def sales_total_normalised(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return total sales per category, normalising names for case, padding and Unicode form."""
    return totals_by_normalised_category(read_table(spark, tables_dir, "purchases"))
