"""Parquet tables with exactly-once writes, keyed by batch ID.

Each batch writes to its own directory, ``batch=<n>/<partition>=<label>/``, then adds a commit
marker. Readers ignore uncommitted directories, and retries overwrite them. Committed data is
immutable, so a job can stop at any point and readers never see a partial batch. A table supports
one writer at a time, and batch IDs must be increasing.

Each commit marker holds a manifest of the table's directories as of that batch, and a pointer file
identifies the latest batch. Opening a table reads those two files regardless of history length.
"""

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from itertools import accumulate, takewhile
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwater import limits
from tillwater.functions.dates import month_start
from tillwater.session import with_isolated_conf
from tillwater.sources.filesystem import Folder
from tillwater.sources.tables import create_empty_df, create_small_df
from tillwater.sources.workspace import checkpoint

_MARKER, _LATEST = "_COMMITTED", "_LATEST"
_MAX_WRITERS_CONF_KEY = "spark.sql.maxConcurrentOutputFileWriters"
# Spark's placeholder for a null partition value in directory names.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

# Maps each partition label to its directories as (batch ID, compaction level), oldest first.
Manifest = dict[str, list[tuple[int, int]]]


class Partitioning(NamedTuple):
    """A partition column: a date or integer expression with bounded cardinality."""

    name: str
    value: Column

    @property
    def label(self) -> Column:
        """The partition value as it appears in the directory name."""
        return F.coalesce(self.value.cast("string"), F.lit(NULL_PARTITION_VALUE))


class PartitionSize(NamedTuple):
    """A partition's data file count and total size in bytes."""

    n_files: int
    n_bytes: int

    def allowance(self, target_bytes: int) -> int:
        """Return the number of files of the target size needed to hold the partition."""
        return -(-self.n_bytes // target_bytes)


def partition_by_month(date_col: Column) -> Partitioning:
    """Partition by calendar month, with a separate partition for null dates."""
    return Partitioning("month", month_start(date_col.cast("date")))


def partition_by_year(date_col: Column) -> Partitioning:
    """Partition by calendar year, with a separate partition for null dates."""
    return Partitioning("year", F.year(date_col.cast("date")))


class BatchFolders:
    """Base class that manages the batch directories under a table path."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._folder = Folder(spark, path)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return self._folder.exists(f"batch={batch_id}/{_MARKER}")

    def last_batch(self) -> int | None:
        """Return the latest committed batch ID, or None if nothing is committed."""
        try:
            candidates = json.loads(self._folder.read_text(_LATEST))
        except (Py4JJavaError, ValueError):
            # The pointer file is missing, or a job was interrupted while overwriting it.
            candidates = sorted(map(int, self._labels("", "batch")), reverse=True)
        return next(filter(self.has_batch, candidates), None)

    def _labels(self, relative_path: str, column_name: str) -> list[str]:
        entries = (entry.partition("=") for entry in self._folder.names(relative_path))
        return [label for key, _, label in entries if key == column_name]

    def _read(self, directories: list[str]) -> DataFrame:
        if not directories:
            return create_empty_df(self.spark, self.schema)
        paths = [f"{self.path}/{directory}" for directory in directories]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(self, batch_id: int, df: DataFrame, *partition_by: str) -> None:
        last_id = self.last_batch()
        if last_id is not None and batch_id < last_id:
            raise ValueError(
                f"Batch {batch_id} comes too late: {self.path} is at batch {last_id}"
            )
        candidates = [batch_id] if last_id is None else [batch_id, last_id]
        self._folder.write_text(_LATEST, json.dumps(candidates))
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*partition_by).parquet(f"{self.path}/batch={batch_id}")

    def _commit(self, batch_id: int, manifest: Manifest) -> None:
        marker = f"batch={batch_id}/{_MARKER}"
        self._folder.write_text(f"{marker}.draft", json.dumps(manifest))
        self._folder.move(f"{marker}.draft", marker)


class SnapshotTable(BatchFolders):
    """A table in which each batch writes a full snapshot that replaces the previous one."""

    def publish(self, batch_id: int, df: DataFrame) -> None:
        """Publish ``df`` as the current snapshot. No-op if the batch is already committed."""
        if not self.has_batch(batch_id):
            self._write(batch_id, df.select(self.schema.names))
            self._commit(batch_id, {})

    def read(self) -> DataFrame:
        """Read the latest committed snapshot."""
        last_id = self.last_batch()
        return self._read([] if last_id is None else [f"batch={last_id}"])


class _PartitionedTable(BatchFolders):
    """Base class for partitioned tables, where a batch reads only the partitions it needs.

    Rows within each file are sorted by ``sort_by``, so filters on those columns benefit from
    Parquet data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partitioning: Partitioning,
        sort_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self.partitioning = partitioning
        self._sort_by = sort_by

    def partitions(self) -> Manifest:
        """Return the manifest of the latest committed batch."""
        last_id = self.last_batch()
        return (
            {}
            if last_id is None
            else json.loads(self._folder.read_text(f"batch={last_id}/{_MARKER}"))
        )

    def labels_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition labels of the rows in ``df``."""
        return {
            row[0] for row in df.select(self.partitioning.label).distinct().collect()
        }

    def read(self, labels: Collection[str] | None = None) -> DataFrame:
        """Read the current table contents, optionally limited to the partitions in ``labels``."""
        manifest = self.partitions()
        selected_labels = (
            manifest.keys() if labels is None else manifest.keys() & set(labels)
        )
        return self._read(
            self._folders({label: manifest[label] for label in selected_labels})
        )

    def sizes(self) -> dict[str, PartitionSize]:
        """Return each partition's size from a file listing, without opening any data files."""
        paths = [
            f"{self.path}/{directory}" for directory in self._folders(self.partitions())
        ]
        if not paths:
            return {}
        label = F.regexp_extract("path", "=([^/=]*)/[^/]*$", 1)
        files_df = self.spark.read.load(paths, "binaryFile")
        totals_df = files_df.groupBy(label).agg(F.count("*"), F.sum("length"))
        return {label: PartitionSize(*size) for label, *size in totals_df.collect()}

    def fragmented(self, target_bytes: int) -> dict[str, int]:
        """Return the target file count of each partition with more files than its size requires."""
        if target_bytes < 1:
            raise ValueError(
                f"The target file size must be positive, not {target_bytes}"
            )
        return {
            label: size.allowance(target_bytes)
            for label, size in self.sizes().items()
            if size.n_files > size.allowance(target_bytes)
        }

    def rewrite(self, batch_id: int, n_files: Mapping[str, int]) -> None:
        """Compact each given partition into at most ``n_files[label]`` files, as a separate batch.

        All stored columns are preserved, including those missing from this table's schema. Rows are
        distributed by a hash of their file path and row index, so duplicates don't cause skew.
        """
        if not n_files or self.has_batch(batch_id):
            return
        manifest, (name, value) = self.partitions(), self.partitioning
        directories = self._folders({label: manifest[label] for label in n_files})
        paths = [f"{self.path}/{directory}" for directory in directories]
        df = self.spark.read.option("mergeSchema", True).parquet(*paths)
        # Safe to broadcast: one row per partition, bounded by the size of the manifest.
        file_ranges_df = create_small_df(
            self.spark,
            zip(n_files, n_files.values(), accumulate(n_files.values(), initial=0)),
            "_label string, _n_files int, _first_file int",
        )
        position_hash = F.hash("_metadata.file_path", "_metadata.row_index")
        repartitioned_df = (
            df.withColumns(
                {
                    name: value,
                    "_label": self.partitioning.label,
                    "_place": position_hash,
                }
            )
            .join(F.broadcast(file_ranges_df), "_label", "left")
            .repartitionById(
                sum(n_files.values()),
                F.col("_first_file") + F.pmod("_place", "_n_files"),
            )
            .select(*df.columns, name)
        )
        self._write(
            batch_id, repartitioned_df.sortWithinPartitions(name, *self._sort_by), name
        )
        levels = {
            label: max(level for _, level in manifest.pop(label)) + 1
            for label in n_files
        }
        for label in self._written(batch_id):
            manifest.setdefault(label, []).append((batch_id, levels.get(label, 0)))
        self._commit(batch_id, manifest)

    def superseded_paths(self) -> list[str]:
        """List committed directories no longer in the manifest, for a retention job to expire."""
        batch_ids = sorted(filter(self.has_batch, map(int, self._labels("", "batch"))))
        active_dirs = set(self._folders(self.partitions()))
        all_dirs = (
            path
            for batch_id in batch_ids
            for path in self._folders(self._written(batch_id))
        )
        return [f"{self.path}/{path}" for path in all_dirs if path not in active_dirs]

    def _folders(self, manifest: Manifest) -> list[str]:
        return [
            f"batch={batch_id}/{self.partitioning.name}={label}"
            for label, entries in sorted(manifest.items())
            for batch_id, _ in entries
        ]

    def _written(self, batch_id: int) -> Manifest:
        labels = self._labels(f"batch={batch_id}", self.partitioning.name)
        return {label: [(batch_id, 0)] for label in labels}

    def _write_partitions(
        self, batch_id: int, df: DataFrame, direct: bool = False
    ) -> Manifest:
        # No shuffle: each task writes its own rows for every partition, regardless of skew.
        name, value = self.partitioning
        projected_df = df.select(*self.schema.names, value.alias(name))
        if direct and not self._sort_by:
            max_open_files = str(limits.open_files(self.spark))
            df = with_isolated_conf(
                projected_df, {_MAX_WRITERS_CONF_KEY: max_open_files}
            )
        else:
            df = projected_df.sortWithinPartitions(name, *self._sort_by)
        self._write(batch_id, df, name)
        return self._written(batch_id)


class AppendTable(_PartitionedTable):
    """An append-only table. Partition values must be derived from stored columns.

    Once a partition's latest ``fan_in`` directories share a compaction level, the next batch
    compacts them into one. Directory count and write amplification therefore grow logarithmically
    with the number of batches. The ``tidy`` callback may drop superseded rows during compaction.
    """

    fan_in = 8

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partitioning: Partitioning,
        sort_by: Sequence[str] = (),
        tidy: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        super().__init__(spark, path, schema, partitioning, sort_by)
        self._tidy = tidy

    def append(self, batch_id: int, df: DataFrame, direct: bool = False) -> None:
        """Append ``df`` to the table. No-op if the batch is already committed.

        By default, each task buffers all its rows uncompressed to sort them by partition. With
        ``direct`` and no ``sort_by``, it keeps one file open per partition instead and buffers only
        encoded pages, which suits large batches with few columns.
        """
        if self.has_batch(batch_id):
            return
        manifest = self.partitions()
        if to_compact := self._due_for_compaction(manifest):
            existing_df = self._tidy(self._read(self._folders(to_compact)))
            df = df.select(self.schema.names).unionByName(existing_df)
        written_partitions = self._write_partitions(batch_id, df, direct)
        for label, entries in to_compact.items():
            del manifest[label][-len(entries) :]
        for label in written_partitions:
            level = to_compact[label][0][1] + 1 if label in to_compact else 0
            manifest.setdefault(label, []).append((batch_id, level))
        self._commit(batch_id, manifest)

    def _due_for_compaction(self, manifest: Manifest) -> Manifest:
        def get_same_level_tail(entries: list) -> list:
            return list(
                takewhile(lambda entry: entry[1] == entries[-1][1], reversed(entries))
            )

        tails = {
            label: get_same_level_tail(entries) for label, entries in manifest.items()
        }
        return {
            label: tail for label, tail in tails.items() if len(tail) >= self.fan_in
        }


class MergeTable(_PartitionedTable):
    """A table in which each batch overwrites only the affected partitions."""

    def replace(
        self, batch_id: int, df: DataFrame, labels: Collection[str] = ()
    ) -> None:
        """Overwrite the partitions present in ``df``. No-op if the batch is already committed.

        Partitions listed in ``labels`` are dropped if ``df`` has no rows for them.
        """
        if not self.has_batch(batch_id):
            retained = {
                label: entries
                for label, entries in self.partitions().items()
                if label not in labels
            }
            self._commit(batch_id, retained | self._write_partitions(batch_id, df))

    def merge(
        self,
        batch_id: int,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing_df, changes_df)``."""
        if not self.has_batch(batch_id):
            changes_df = checkpoint(changes_df)
            if labels := self.labels_of(changes_df):
                self.replace(batch_id, merge_fn(self.read(labels), changes_df), labels)
