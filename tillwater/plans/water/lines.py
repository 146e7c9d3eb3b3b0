"""Audit the raw lines of the water-use CSV files and load them into a typed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwater.functions.text import has_content
from tillwater.schemas import WATER_HEADERS, WATER_PANEL_SCHEMA
from tillwater.sources.delimited import (
    count_csv_fields,
    parse_quoted_fields,
    parse_csv_lines,
)
from tillwater.sources.sinks import materialize_parquet
from tillwater.sources.tables import read_table
from tillwater.sources.workspace import create_working_dir


def parse_panel_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into ``line_id`` plus nine typed columns, skipping first and blank lines."""
    return parse_csv_lines(
        lines.filter(F.col("line_no") != 1), WATER_PANEL_SCHEMA, keep=["line_id"]
    )


def load_panel(lines: DataFrame, path: str) -> DataFrame:
    """Parse raw lines and write them as a typed Parquet table, overwriting any existing one."""
    return materialize_parquet(parse_panel_lines(lines), path)


def audit_files(lines: DataFrame) -> DataFrame:
    """Count header mismatches, blank lines, short or long rows and repeated headers per file."""
    line = F.col("line_text")
    is_header = F.col("line_no") == 1
    is_data_row = ~is_header & has_content(line)
    # Only candidate headers are fully parsed; counting delimiters is enough for other lines.
    is_header_candidate = is_header | line.contains("Country")
    parsed_lines = lines.select(
        "*",
        F.when(is_data_row, count_csv_fields(line)).alias("n_fields"),
        F.when(
            is_header_candidate,
            parse_quoted_fields(line, ",", WATER_PANEL_SCHEMA.names),
        ).alias("fields"),
    )
    header_matches = [
        F.col("fields")[name] == header for header, name in WATER_HEADERS.items()
    ]
    n_matching_headers = sum(
        F.when(is_header & match, 1).otherwise(0) for match in header_matches
    )
    n_columns = len(WATER_HEADERS)
    return parsed_lines.groupBy("source_file").agg(
        (n_columns - F.max(n_matching_headers)).alias("n_wrong_names"),
        F.count_if(~is_header & ~is_data_row).alias("n_blank"),
        F.count("n_fields").alias("n_rows"),
        F.count_if(F.col("n_fields") < n_columns).alias("n_short"),
        F.count_if(F.col("n_fields") > n_columns).alias("n_long"),
        F.count_if(is_data_row & header_matches[0] & header_matches[1]).alias(
            "n_repeated_headers"
        ),
    )


def water_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load raw water lines into a typed table, setting malformed values to null."""
    return load_panel(
        read_table(spark, tables_dir, "water_lines"), create_working_dir(spark, "panel")
    )


def water_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report structural issues in each water-use file before it is loaded."""
    return audit_files(read_table(spark, tables_dir, "water_lines"))
