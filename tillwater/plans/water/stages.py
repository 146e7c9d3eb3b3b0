"""Standalone queries for each stage of the water report.

Use these to inspect intermediate results when debugging the pipeline.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwater.functions.risk import DEFAULT_RISK_RULE
from tillwater.operators.ordering import sort_evenly
from tillwater.plans.water import report
from tillwater.schemas import WATER_FILE_SCHEMA
from tillwater.sources.archive import restore_files
from tillwater.sources.delimited import read_csv_files, read_water_files
from tillwater.sources.tables import read_table
from tillwater.sources.workspace import create_working_dir


def _restore_raw_files(spark: SparkSession, tables_dir: str) -> str:
    lines = read_table(spark, tables_dir, "water_lines")
    return restore_files(lines, create_working_dir(spark, "restored"), with_header=True)


def scan_csv_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the water-use CSV files as typed rows with their original header names."""
    return read_csv_files(
        spark, _restore_raw_files(spark, tables_dir), WATER_FILE_SCHEMA
    )


def rename_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the water-use CSV files as typed rows with the short internal column names."""
    return read_water_files(spark, _restore_raw_files(spark, tables_dir))


def scan_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the previously ingested panel from Parquet."""
    return read_table(spark, tables_dir, "water_panel")


def entity_mean_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return mean consumption and year count for every country, before the top-ten limit."""
    return report.compute_country_means(scan_parquet(spark, tables_dir))


def topk_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top ten consumers without writing them."""
    return report.get_top_consumers(scan_parquet(spark, tables_dir))


def yearly_evolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the yearly aggregates, sorted by year, without writing them."""
    return report.yearly_evolution(scan_parquet(spark, tables_dir)).orderBy(
        "report_year"
    )


def risk_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the at-risk rows with all columns and no rounding."""
    return scan_parquet(spark, tables_dir).filter(DEFAULT_RISK_RULE.condition())


def risk_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the at-risk rows, projected to the risk list columns and rounded."""
    return report.build_risk_list(scan_parquet(spark, tables_dir))


def risk_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the risk list in output order: by country, then year."""
    return sort_evenly(risk_projection(spark, tables_dir), report.AT_RISK.order())


def sink_parquet_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the risk list to Parquet and read it back with its stored column names."""
    output_dir = create_working_dir(spark, "water")
    report.AT_RISK.store(risk_projection(spark, tables_dir), output_dir)
    return spark.read.parquet(report.AT_RISK.path(output_dir))


def risk_count_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count at-risk records per country, sorted by descending count."""
    counts = report.count_rows(risk_filter(spark, tables_dir), "country")
    return counts.orderBy(F.desc("n"), "country")


def risk_count_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count at-risk records per year, sorted by year."""
    return report.count_rows(risk_filter(spark, tables_dir), "report_year").orderBy(
        "report_year"
    )


def output_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the three datasets and return their row counts."""
    output_dir = create_working_dir(spark, "water")
    return report.count_dataset_rows(
        report.store_datasets(scan_parquet(spark, tables_dir), output_dir)
    )
