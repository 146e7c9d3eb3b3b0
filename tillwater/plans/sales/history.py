"""Incrementally loaded tables: the purchase history and its daily totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwater.functions.dates import month_start
from tillwater.functions.numbers import round_cents, rounded_total, sum_amounts
from tillwater.operators.joins import Lookup
from tillwater.schemas import (
    ARCHIVED_LINES_SCHEMA,
    PURCHASE_FILE_SCHEMA,
    PURCHASES_SCHEMA,
)
from tillwater.sources.batch_tables import (
    AppendTable,
    MergeTable,
    PartitionSize,
    partition_by_month,
    partition_by_year,
)
from tillwater.sources.delimited import parse_purchase_lines
from tillwater.sources.replay import split_into_batches
from tillwater.sources.sinks import materialize_parquet
from tillwater.sources.tables import create_empty_df, read_table, create_small_df
from tillwater.sources.workspace import create_scratch_dir, create_working_dir

TARGET_FILE_BYTES = 128 << 20

_LEDGER_SCHEMA = StructType([ARCHIVED_LINES_SCHEMA["source_file"]])


class PurchaseHistory:
    """All purchases, partitioned by month, with a ledger of the source files already loaded.

    Each load writes its ledger first and then its rows; a single commit marker commits both.
    Uncommitted output from an interrupted load is overwritten by the next load.

    Raw files have the six source fields. A history of typed deliveries may have a wider ``schema``.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType = PURCHASE_FILE_SCHEMA
    ):
        self._spark = spark
        self._ledgers = f"{path}/loaded_files"
        self._purchases = AppendTable(
            spark, f"{path}/purchases", schema, partition_by_month(F.col("date_achat"))
        )

    def start_from(self, purchases: DataFrame) -> None:
        """Seed the table with existing purchases before the first load. Later calls are no-ops."""
        self._purchases.append(0, purchases, direct=True)

    def _last_load(self) -> int:
        return self._purchases.last_batch() or 0

    def _begin_load(self, ledger: DataFrame) -> int:
        batch_id = self._last_load() + 1
        materialize_parquet(ledger, f"{self._ledgers}/batch={batch_id}")
        return batch_id

    def loaded_files(self) -> DataFrame:
        """Return the names of all files loaded so far."""
        batch_id = self._last_load()
        if not batch_id:
            return create_empty_df(self._spark, _LEDGER_SCHEMA)
        return self._spark.read.schema(_LEDGER_SCHEMA).parquet(
            f"{self._ledgers}/batch={batch_id}"
        )

    def load(self, lines: DataFrame) -> None:
        """Append lines from source files not yet loaded. ``lines`` must contain complete files."""
        ledger = self.loaded_files()
        new_files = Lookup(
            lines.select("source_file").distinct().subtract(ledger), ["source_file"]
        )
        if new_files.rows.isEmpty():
            return
        batch_id = self._begin_load(ledger.unionByName(new_files.rows))
        purchases = parse_purchase_lines(new_files.join_to(lines, "left_semi"))
        self._purchases.append(batch_id, purchases, direct=True)

    def add(self, delivery_name: str, purchases: DataFrame) -> None:
        """Append typed purchases, unless ``delivery_name`` is already in the ledger."""
        ledger = self.loaded_files()
        if ledger.filter(F.col("source_file") == delivery_name).isEmpty():
            entry = create_small_df(
                self._spark, [(delivery_name,)], _LEDGER_SCHEMA.toDDL()
            )
            self._purchases.append(
                self._begin_load(ledger.unionByName(entry)), purchases
            )

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> int:
        """Compact partitions with more files than their size requires; return the partition count.

        Other partitions are not read. The new files are committed like a load, so an interrupted
        run has no effect. Old files are kept for active readers and listed in ``superseded_paths``.
        """
        target_file_counts = self._purchases.fragmented(target_bytes)
        if target_file_counts:
            self._purchases.rewrite(
                self._begin_load(self.loaded_files()), target_file_counts
            )
        return len(target_file_counts)

    def sizes(self) -> dict[str, PartitionSize]:
        """Return each month's data file count and size in bytes, keyed by partition label."""
        return self._purchases.sizes()

    def superseded_paths(self) -> list[str]:
        """Return directories whose rows were rewritten elsewhere and that new readers skip."""
        return self._purchases.superseded_paths()

    def read(self) -> DataFrame:
        """Read all stored purchases."""
        return self._purchases.read()


class DailyTotals:
    """Purchase counts and sales per day and category, updated incrementally with each batch.

    Sums are stored unrounded, so the result does not depend on batch boundaries.
    """

    _SCHEMA = (
        "date_achat date, categorie string, n_purchases bigint, montant double, "
        "last_received_at timestamp_ntz"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergeTable(
            spark, path, self._SCHEMA, partition_by_year(F.col("date_achat"))
        )

    @staticmethod
    def _add_up(partial_totals: DataFrame) -> DataFrame:
        return partial_totals.groupBy("date_achat", "categorie").agg(
            F.sum("n_purchases").alias("n_purchases"),
            sum_amounts("montant").alias("montant"),
            F.max("last_received_at").alias("last_received_at"),
        )

    def add(self, batch_id: int, purchases: DataFrame) -> None:
        """Merge a batch into the totals. Batch IDs must increase; replayed batches are skipped."""
        partial_totals = purchases.withColumns(
            {"n_purchases": F.lit(1), "last_received_at": F.col("received_at")}
        )
        self._table.merge(
            batch_id,
            self._add_up(partial_totals),
            lambda existing, updates: self._add_up(existing.unionByName(updates)),
        )

    def read(self) -> DataFrame:
        """Read the totals as of the last committed batch."""
        total = round_cents("montant").alias("total_ventes")
        return self._table.read().select(
            "date_achat", "categorie", "n_purchases", total, "last_received_at"
        )


def compute_monthly_totals(purchases: DataFrame) -> DataFrame:
    """Count purchases and sum sales by month and category; null dates group under a null month."""
    return purchases.groupBy(
        month_start("date_achat").alias("month_start"), "categorie"
    ).agg(
        F.count("*").alias("n_purchases"),
        rounded_total("montant").alias("total_ventes"),
    )


def purchases_append_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return monthly totals after two overlapping loads: the backlog, then all delivered files."""
    lines = read_table(spark, tables_dir, "purchase_lines")
    latest_file = (
        lines.select("source_file").distinct().agg(F.max("source_file")).first()[0]
    )
    history = PurchaseHistory(spark, create_working_dir(spark, "history"))
    history.start_from(read_table(spark, tables_dir, "purchases"))
    history.load(lines.filter(F.col("source_file") < latest_file))
    history.load(lines)
    return compute_monthly_totals(history.read())


def purchases_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the history in batches, compact it, and return monthly row, sales and file totals."""
    scratch_dir = create_scratch_dir(spark, "history")
    history = PurchaseHistory(spark, scratch_dir.path, PURCHASES_SCHEMA)
    purchases = read_table(spark, tables_dir, "purchases")
    for batch_index, batch in enumerate(split_into_batches(purchases, "received_at")):
        history.add(f"delivery-{batch_index}", batch)
    sizes_before = history.sizes()
    history.compact()
    for path in history.superseded_paths():
        scratch_dir.discard(path)
    sizes_after = history.sizes()

    file_stats = create_small_df(
        spark,
        [
            (month, old.n_files, sizes_after[month].n_files, old.n_bytes)
            for month, old in sizes_before.items()
        ],
        "month string, files_before bigint, files_after bigint, bytes_before bigint",
    )
    by_month_start = history.read().groupBy(
        month_start("date_achat").alias("month_start")
    )
    totals = by_month_start.agg(
        F.count("*").alias("n_purchases"),
        rounded_total("montant").alias("total_ventes"),
    )
    return totals.join(
        file_stats, partition_by_month(F.col("month_start")).label == file_stats.month
    ).drop("month")


def sales_incremental_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute daily category totals incrementally, processing batches in arrival order."""
    totals = DailyTotals(spark, create_working_dir(spark, "daily-totals"))
    purchases = read_table(spark, tables_dir, "purchases")
    for batch_id, batch in enumerate(split_into_batches(purchases, "received_at")):
        totals.add(batch_id, batch)
    return totals.read()
