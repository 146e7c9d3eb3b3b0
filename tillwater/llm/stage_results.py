"""Checkpoint pipeline stages to a directory so that an interrupted run can be resumed.

Each stage attempt writes to a new subdirectory and then commits a manifest. Incomplete attempts
have no committed manifest and are ignored, so nothing needs to be deleted or overwritten.
"""

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwater.sources.filesystem import Folder


class StageCheckpointStore:
    """Stage checkpoints for one ``source``. Concurrent runs must not share a directory.

    Each manifest records its lineage: the source path and the upstream attempts. A checkpoint with
    different lineage is rejected, but changes to the source data or stage code are not detected.
    """

    def __init__(self, spark: SparkSession, path: str, source: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._made_from = [Folder(spark, source).full_path]
        self.row_counts: dict[str, int] = {}

    def advance(self, stage: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return the next stage's output, computing it only if no committed checkpoint exists."""
        if not self._folder.exists(f"{stage}.json"):
            self._store(stage, compute())
        manifest = json.loads(self._folder.read_text(f"{stage}.json"))
        if manifest["made_from"] != self._made_from:
            raise ValueError(
                f"Stage {stage} in {self._folder.path} was made from another input"
            )
        self._made_from.append(manifest["attempt"])
        self.row_counts[stage] = manifest["n_rows"]
        return self._open(manifest["attempt"], StructType.fromJson(manifest["schema"]))

    def _open(self, attempt: str, schema: StructType) -> DataFrame:
        return self._spark.read.schema(schema).parquet(f"{self._folder.path}/{attempt}")

    def _store(self, stage: str, df: DataFrame) -> None:
        attempt = f"{stage}/{uuid.uuid4().hex}"
        df.write.option("compression", "zstd").parquet(f"{self._folder.path}/{attempt}")
        manifest = {
            "made_from": self._made_from,
            "attempt": attempt,
            "n_rows": self._open(attempt, df.schema).count(),
            "schema": df.schema.jsonValue(),
        }
        # Write first and then rename, so a partially written manifest is never committed.
        self._folder.write_text(f"{attempt}.json", json.dumps(manifest))
        self._folder.move(f"{attempt}.json", f"{stage}.json")
