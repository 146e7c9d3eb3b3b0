"""Checkpoints and working directories, kept on shared storage to survive executor loss."""

import tempfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillwater.sources.filesystem import TemporaryFolder

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        shared_dir = TemporaryFolder(
            spark, Path(tempfile.gettempdir()).as_uri(), "tillwater"
        ).path
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_scratch_dir(spark: SparkSession, prefix: str) -> TemporaryFolder:
    """Create an empty directory on shared storage for data needed only within a ``with`` block."""
    return TemporaryFolder(spark, get_shared_dir(spark), prefix)


def create_working_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared directory that lasts until the application ends; return its path."""
    return create_scratch_dir(spark, prefix).path


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it is computed only once."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()
