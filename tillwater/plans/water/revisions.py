"""Water panel revisions: upserts, version history and changes to the risk list.

A revision replaces an entire country-year record. For each key, the latest issue time takes
precedence, with ties broken by the highest id, regardless of out-of-order or duplicate delivery.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwater.functions.dates import month_start
from tillwater.functions.nulls import all_not_null
from tillwater.functions.risk import DEFAULT_RISK_RULE, RiskRule
from tillwater.operators.joins import join_lookup
from tillwater.operators.ordering import with_window_columns
from tillwater.schemas import (
    WATER_KEY,
    WATER_MEASURES,
    WATER_PANEL_SCHEMA,
    WATER_REVISIONS_SCHEMA,
)
from tillwater.session import run_concurrently
from tillwater.sources.batch_tables import (
    AppendTable,
    Partitioning,
    SnapshotTable,
    partition_by_year,
)
from tillwater.sources.replay import split_into_batches
from tillwater.sources.tables import read_table
from tillwater.sources.workspace import create_working_dir

REVISION_ORDER_COLUMNS = ["issued_at", "revision_id"]
REVISED_PANEL_SCHEMA = StructType(
    [
        *WATER_PANEL_SCHEMA,
        *(WATER_REVISIONS_SCHEMA[name] for name in REVISION_ORDER_COLUMNS),
    ]
)

# The base panel is stored with a batch id that precedes revision batch 0.
BASE_PANEL_BATCH_ID = -1


def partition_by_five_years() -> Partitioning:
    """Partition by five-year period, since revisions mostly affect recent years.

    Out-of-range years share a single null partition.
    """
    year = F.col("report_year")
    return Partitioning(
        "period", F.when(year.between(1950, 2099), F.floor(year / 5) * 5)
    )


def with_null_revision_columns(panel: DataFrame) -> DataFrame:
    """Add null ``issued_at`` and ``revision_id`` columns, which sort before any revision."""
    null_cols = {
        name: F.lit(None).cast(REVISED_PANEL_SCHEMA[name].dataType)
        for name in REVISION_ORDER_COLUMNS
    }
    return panel.withColumns(null_cols)


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision per country-year, dropping rows with a null key column."""
    value_cols = [
        name
        for name in revisions.columns
        if name not in (*WATER_KEY, *REVISION_ORDER_COLUMNS)
    ]
    return (
        revisions.filter(all_not_null(*WATER_KEY))
        .groupBy(WATER_KEY)
        .agg(F.max(F.struct(*REVISION_ORDER_COLUMNS, *value_cols)).alias("latest"))
        .select(*WATER_KEY, "latest.*")
    )


def apply_revisions(panel: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert the latest revision of each key into the panel, replacing all rows for that key."""
    unrevised_df = join_lookup(
        panel, revisions.select(WATER_KEY).distinct(), WATER_KEY, "left_anti"
    )
    return with_null_revision_columns(unrevised_df).unionByName(
        latest_revisions(revisions)
    )


class RevisedPanel:
    """Merge-on-read panel table, updated by numbered batches of revisions.

    The base panel is written once. Each batch appends only its latest revision per key. These are
    resolved at read time, so a late-arriving older revision never overrides a newer one. Periodic
    compaction drops superseded revisions. Revisions with a null key column go to a separate
    quarantine table.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.original = SnapshotTable(spark, f"{path}/original", WATER_PANEL_SCHEMA)
        self.winners = AppendTable(
            spark,
            f"{path}/winners",
            REVISED_PANEL_SCHEMA,
            partition_by_five_years(),
            tidy=latest_revisions,
        )
        self.quarantine = AppendTable(
            spark,
            f"{path}/quarantine",
            WATER_REVISIONS_SCHEMA,
            partition_by_year(F.col("issued_at")),
        )

    def start_from(self, panel: DataFrame) -> None:
        """Write the base panel. Subsequent calls are no-ops."""
        self.original.publish(BASE_PANEL_BATCH_ID, panel)

    def revise(self, batch_id: int, revisions: DataFrame) -> None:
        """Append the batch's latest revision per key, skipping batches already processed."""
        self.winners.append(batch_id, latest_revisions(revisions))

    def set_aside_keyless(self, batch_id: int, revisions: DataFrame) -> None:
        """Quarantine revisions with a null key column, which ``revise`` cannot merge."""
        self.quarantine.append(
            batch_id, revisions.filter(~all_not_null(*WATER_KEY)).distinct()
        )

    def take_delivery(self, batch_id: int, revisions: DataFrame) -> None:
        """Process a batch: merge revisions with a complete key and quarantine the rest."""
        steps = (self.revise, self.set_aside_keyless)
        run_concurrently(
            self.winners.spark, [partial(step, batch_id, revisions) for step in steps]
        )

    def read(self) -> DataFrame:
        """Return the current panel; ``revision_id`` is null for unrevised rows."""
        return apply_revisions(self.original.read(), self.winners.read()).drop(
            "issued_at"
        )


def build_version_history(revisions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, giving each revision a version number and validity interval.

    ``n_changed`` counts the measures that differ from the key's previous version.
    """
    versions = with_window_columns(
        revisions.filter(all_not_null(*WATER_KEY)).distinct(),
        WATER_KEY,
        REVISION_ORDER_COLUMNS,
        running={"version_no": F.lit(1)},
        previous={"before": F.struct(*WATER_MEASURES)},
        following={"valid_to": F.col("issued_at")},
    )
    n_changed = sum(
        (~F.equal_null(name, f"before.{name}")).cast("int") for name in WATER_MEASURES
    )
    return versions.select(
        "revision_id",
        *WATER_KEY,
        F.col("version_no").cast("int"),
        F.col("issued_at").alias("valid_from"),
        "valid_to",
        "total_consumption",
        F.when(F.col("version_no") > 1, n_changed).alias("n_changed"),
    )


def compute_yearly_vintages(panel: DataFrame, revisions: DataFrame) -> DataFrame:
    """Compute yearly consumption as first published (null month) and as of each revision month.

    To avoid rebuilding the panel for every month, values are pre-aggregated by validity interval
    and each vintage sums the intervals that cover it. Nothing is subtracted, so an extreme value
    leaves no floating-point error once revised. Window partitions hold one row per month.
    """
    base_values = (
        panel.filter(all_not_null("report_year"))
        .groupBy(WATER_KEY)
        .agg(
            F.lit(None).cast("date").alias("month_issued"),
            F.sum("total_consumption").alias("value"),
        )
    )
    revised_values = (
        revisions.filter(all_not_null(*WATER_KEY))
        .groupBy(
            *WATER_KEY,
            month_start(F.col("issued_at").cast("date")).alias("month_issued"),
        )
        .agg(
            F.max(F.struct(*REVISION_ORDER_COLUMNS, "total_consumption"))[
                "total_consumption"
            ].alias("value")
        )
    )
    version_window = Window.partitionBy(WATER_KEY).orderBy("month_issued")
    intervals = (
        base_values.unionByName(revised_values)
        .withColumn("until", F.lead("month_issued").over(version_window))
        .groupBy("report_year", F.col("month_issued").alias("since"), "until")
        .agg(F.count("month_issued").alias("n_keys"), F.sum("value").alias("value"))
    )
    month = F.col("month_issued")
    valid_from = F.col("since")
    valid_to = F.col("until")
    vintages = intervals.groupBy("report_year", valid_from.alias("month_issued")).agg(
        F.sum("n_keys").alias("n_revised")
    )
    has_started = valid_from.isNull() | (valid_from <= month)
    has_ended = F.coalesce(valid_to <= month, F.lit(False))
    return (
        vintages.join(intervals, "report_year")
        .filter(has_started & ~has_ended)
        .groupBy(vintages.columns)
        .agg(F.zeroifnull(F.sum("value")).alias("total_consumption"))
    )


def find_risk_changes(
    panel: DataFrame, revisions: DataFrame, rule: RiskRule = DEFAULT_RISK_RULE
) -> DataFrame:
    """Find keys whose latest revision changes their risk status: added, new_key or removed."""
    revised_status = latest_revisions(
        revisions.select(*WATER_KEY, *REVISION_ORDER_COLUMNS, rule.flag().alias("now"))
    )
    base_status = panel.groupBy(WATER_KEY).agg(F.bool_or(rule.flag()).alias("before"))
    change_kind = (
        F.when(~F.col("now"), "removed")
        .when(F.isnull("before"), "new_key")
        .otherwise("added")
    )
    return (
        revised_status.join(base_status, WATER_KEY, "left")
        .filter(F.col("now") != F.coalesce("before", F.lit(False)))
        .select(*WATER_KEY, change_kind.alias("change_kind"), "revision_id")
    )


def water_panel_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert all revisions into the stored panel in two batches and return the result."""
    panel = RevisedPanel(spark, create_working_dir(spark, "revised-panel"))
    panel.start_from(read_table(spark, tables_dir, "water_panel"))
    revisions = read_table(spark, tables_dir, "water_revisions")
    for batch_id, batch in enumerate(
        split_into_batches(revisions, "revision_id", n_batches=2)
    ):
        panel.take_delivery(batch_id, batch)
    return panel.read()


def water_revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the version history of each revised country-year, for point-in-time queries."""
    return build_version_history(read_table(spark, tables_dir, "water_revisions"))


def water_yearly_vintages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return yearly global consumption as first published and as of each revision month."""
    panel = read_table(spark, tables_dir, "water_panel")
    return compute_yearly_vintages(
        panel, read_table(spark, tables_dir, "water_revisions")
    )


def water_revision_risk_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the country-years that revisions add to or remove from the risk list."""
    panel = read_table(spark, tables_dir, "water_panel")
    return find_risk_changes(panel, read_table(spark, tables_dir, "water_revisions"))
