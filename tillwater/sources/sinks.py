"""Writers and readers for the output formats: key-value text, CSV with a header, and Parquet."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwater.sources.delimited import CSV_DIALECT
from tillwater.sources.filesystem import Folder

# Spark's CSV writer trims values by default, which would merge names differing only in whitespace.
_LOSSLESS_CSV_OPTIONS = {
    **CSV_DIALECT,
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Name prefixes of data files, markers, checksums and staging files from interrupted writes.
_SPARK_OUTPUT_PREFIXES = ("part-", "_", ".part-", "._", ".spark-staging")


def require_output_available(spark: SparkSession, path: str) -> None:
    """Fail fast if the output path exists. Spark only checks after running every shuffle."""
    if Folder(spark, path).exists():
        raise FileExistsError(f"The output {path} already exists")


def require_disjoint_paths(
    spark: SparkSession, input_path: str, output_path: str
) -> None:
    """Raise if the output would overwrite the input or be read as input by the next run."""
    source, target = (
        Folder(spark, path).full_path for path in (input_path, output_path)
    )
    if source.startswith(target) or target.startswith(source):
        raise ValueError(f"The output {output_path} overlaps the input {input_path}")


def _create_writer(df: DataFrame, path: str, replace: bool) -> DataFrameWriter:
    """Validate the output path and create a writer with the matching save mode.

    Even with ``replace``, only Spark output is overwritten, so a mistyped path can't delete
    other files.
    """
    if not replace:
        require_output_available(df.sparkSession, path)
        return df.write.mode("errorifexists")
    for name in Folder(df.sparkSession, path).names():
        if not name.startswith(_SPARK_OUTPUT_PREFIXES):
            raise FileExistsError(
                f"The output {path} holds {name}, which is no earlier result"
            )
    return df.write.mode("overwrite")


def write_key_value_text(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write two columns as headerless, tab-separated key-value lines. Keys must not contain tabs."""
    key_col, value_col = df.columns
    line = F.concat_ws("\t", key_col, F.col(value_col).cast("string"))
    _create_writer(df.select(line), path, replace).text(path)


def read_key_value_text(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read the output of ``write_key_value_text``, preserving empty keys as empty strings."""
    key_field, value_field = schema
    return spark.read.text(path).select(
        F.substring_index("value", "\t", 1).alias(key_field.name),
        F.substring_index("value", "\t", -1)
        .cast(value_field.dataType)
        .alias(value_field.name),
    )


def write_csv(df: DataFrame, path: str, replace: bool = True) -> None:
    """Write CSV with a header, preserving whitespace, quotes and separators inside values."""
    _create_writer(df, path, replace).options(**_LOSSLESS_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv``."""
    return spark.read.schema(schema).options(**_LOSSLESS_CSV_OPTIONS).csv(path)


def materialize_parquet(df: DataFrame, path: str, replace: bool = True) -> DataFrame:
    """Write ``df`` to Parquet and read it back so that downstream steps don't recompute it."""
    _create_writer(df, path, replace).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
