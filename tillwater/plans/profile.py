"""Data profiling for loaded tables: row counts, columns and null counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwater.sources.tables import table_path


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row per column with its position, null count and table size, in a single scan."""
    non_null_counts = [F.count(df[position]) for position in range(len(df.columns))]
    counts = df.agg(
        F.count("*").alias("n_rows"), F.array(*non_null_counts).alias("filled")
    )
    return counts.select(
        "n_rows", F.posexplode("filled").alias("index", "n_filled")
    ).select(
        F.lit(table_name).alias("table_name"),
        F.get(F.lit(df.columns), "index").alias("column_name"),
        (F.col("index") + 1).alias("column_position"),
        F.lit(len(df.columns)).alias("n_columns"),
        "n_rows",
        (F.col("n_rows") - F.col("n_filled")).alias("n_null"),
    )


def input_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return row, column and null counts for the purchases and water panel tables as stored."""
    purchases_profile, panel_profile = (
        profile_columns(spark.read.parquet(table_path(tables_dir, name)), name)
        for name in ("purchases", "water_panel")
    )
    return purchases_profile.unionByName(panel_profile)
