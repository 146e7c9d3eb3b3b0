"""Readers for the input tables, each a Parquet file or directory under a common root."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwater.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, table_name: str) -> str:
    """Return the path of a table under ``tables_dir``."""
    return f"{tables_dir}/{table_name}.parquet"


def read_parquet_with_schema(
    spark: SparkSession, path: str, table_name: str
) -> DataFrame:
    """Read Parquet with the table's declared schema, avoiding a job to infer it from the footers."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)


def stream_parquet_with_schema(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files arriving under ``path``, oldest first, with the declared table schema."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    return reader.schema(TABLE_SCHEMAS[table_name]).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``tables_dir`` by name."""
    return read_parquet_with_schema(
        spark, table_path(tables_dir, table_name), table_name
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimiser recognises as an empty relation."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(columns).limit(0)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame (e.g. of coefficients), using Arrow to avoid Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
