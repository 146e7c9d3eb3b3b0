"""Read corpus tables and materialise intermediate tables on shared storage."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillwater.sources.filesystem import Folder
from tillwater.sources.tables import table_path
from tillwater.sources.workspace import create_working_dir

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(table_path(tables_dir, name))


def materialise_to_parquet(df: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Materialise a DataFrame as Parquet on shared storage, so it survives executor loss.

    The files last as long as ``folder``, or until the application ends if none is given. For wide
    or repetitive rows this uses a fraction of the space of a checkpoint and allows column pruning.
    """
    spark = df.sparkSession
    path = f"{folder.path if folder else create_working_dir(spark, 'result')}/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
