"""Incrementally update the yearly water metrics from the revision stream.

A contribution store records what each version of a country-year adds to its year's totals. Each
batch looks up its keys, retracts their previous contributions and adds the latest ones. The store
is partitioned by year and sorted by a hash bucket of the country, so a small batch scans little of
it, and only the versions of its keys are shuffled. Compaction drops superseded versions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwater.functions.nulls import all_not_null
from tillwater.operators.joins import Lookup
from tillwater.plans.water.revisions import (
    REVISION_ORDER_COLUMNS,
    BASE_PANEL_BATCH_ID,
    with_null_revision_columns,
    latest_revisions,
)
from tillwater.schemas import WATER_KEY
from tillwater.sources.batch_tables import AppendTable, Partitioning, SnapshotTable
from tillwater.sources.replay import replay_as_stream
from tillwater.sources.tables import read_table
from tillwater.sources.workspace import create_working_dir
from tillwater.streaming.runner import run_until_caught_up, create_table_sink

_MEASURE_COLUMNS = ["total_consumption", "per_capita"]
_SUM_COLUMNS = [
    "n_rows",
    "n_countries",
    *(f"n_{name}" for name in _MEASURE_COLUMNS),
    *_MEASURE_COLUMNS,
]
_COUNTRY_BUCKETS = 1024


def _compute_contributions(df: DataFrame) -> DataFrame:
    """Compute the counts and sums that each key and version contributes to its year."""
    bucket = F.pmod(F.hash("country"), F.lit(_COUNTRY_BUCKETS)).alias("bucket")
    return df.groupBy(*WATER_KEY, bucket, *REVISION_ORDER_COLUMNS).agg(
        F.count("*").alias("n_rows"),
        F.count("country").alias("n_countries"),
        *(F.count(name).alias(f"n_{name}") for name in _MEASURE_COLUMNS),
        *(F.sum(name).alias(name) for name in _MEASURE_COLUMNS),
    )


def _get_latest_versions(recorded: DataFrame) -> DataFrame:
    key_cols = [*WATER_KEY, "bucket"]
    latest = F.max(F.struct(*REVISION_ORDER_COLUMNS, *_SUM_COLUMNS)).alias("latest")
    return recorded.groupBy(key_cols).agg(latest).select(*key_cols, "latest.*")


class ContributionStore(AppendTable):
    """Append-only table of contributions from the base panel and its revisions."""

    def __init__(self, panel: DataFrame, path: str):
        self.original = _compute_contributions(with_null_revision_columns(panel))
        year = F.col("report_year")
        partitioning = Partitioning("year", F.when(year.between(1950, 2099), year))
        table_options = {"sort_by": ["bucket", "country"], "tidy": _get_latest_versions}
        super().__init__(
            panel.sparkSession,
            path,
            self.original.schema,
            partitioning,
            **table_options,
        )

    def around(self, contributions: DataFrame) -> DataFrame:
        """Read the stored versions in the year partitions and country buckets of ``contributions``."""
        agg_exprs = (
            F.collect_set(column)
            for column in (self.partitioning.label, F.col("bucket"))
        )
        partitions, buckets = contributions.agg(*agg_exprs).first()
        return self.read(partitions).filter(
            f"bucket IN ({', '.join(map(str, buckets or ['NULL']))})"
        )


def _compute_deltas(recorded: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return each key's latest contribution and the negation of its previous one, if any."""
    version = F.struct(*REVISION_ORDER_COLUMNS, *_SUM_COLUMNS)
    previous_version = F.max(F.when(F.col("is_recorded"), version))
    latest_version = F.max(version)
    delta_cols = (
        (F.col("sign") * F.col("version")[name]).alias(name) for name in _SUM_COLUMNS
    )
    return (
        recorded.withColumn("is_recorded", F.lit(True))
        .unionByName(incoming, allowMissingColumns=True)
        .groupBy(WATER_KEY)
        .agg(
            F.create_map(F.lit(-1), previous_version, F.lit(1), latest_version).alias(
                "versions"
            )
        )
        .select("report_year", F.explode("versions").alias("sign", "version"))
        .filter(all_not_null("version"))
        .select("report_year", *delta_cols)
    )


def _to_sum_terms(contributions: DataFrame) -> DataFrame:
    """Convert contributions to terms of the running sums, bucketed by order of magnitude.

    A bucket is dropped once its row count reaches zero, so retracting an extreme or infinite value
    leaves no floating-point error in the sums of ordinary values.
    """
    magnitude = F.rint(
        F.log10(F.greatest(F.lit(1.0), *map(F.abs, _MEASURE_COLUMNS))) / 4
    )
    return contributions.select(
        "report_year", magnitude.alias("magnitude"), *_SUM_COLUMNS
    )


def _aggregate_yearly_metrics(terms: DataFrame) -> DataFrame:
    """Compute each year's rounded metrics, keeping ``sums`` as state for the next batch."""

    def sum_measure(measure: str) -> Column:
        return F.sum(F.when(F.col(f"n_{measure}") > 0, F.col(measure)))

    mean_per_capita = F.try_divide(sum_measure("per_capita"), F.sum("n_per_capita"))
    return (
        terms.groupBy("report_year", "magnitude")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        .filter(F.col("n_rows") > 0)
        .groupBy("report_year")
        .agg(
            F.round(sum_measure("total_consumption"), 2).alias("total_consumption"),
            F.round(mean_per_capita, 1).alias("mean_per_capita"),
            F.sum("n_countries").alias("n_countries"),
            F.collect_list(F.struct("magnitude", *_SUM_COLUMNS)).alias("sums"),
        )
    )


def run_yearly_figures(
    revisions: DataFrame, panel: DataFrame, output_dir: str
) -> DataFrame:
    """Seed the metrics from the panel, publish them after each revision batch and return the latest."""
    store = ContributionStore(panel, f"{output_dir}/ledger")
    schema = _aggregate_yearly_metrics(_to_sum_terms(store.original)).schema
    metrics_table = SnapshotTable(store.spark, f"{output_dir}/yearly", schema)

    # Write to the store last so that a retried batch never reads its own contributions.
    def apply_revision_batch(batch_id: int, batch_df: DataFrame) -> None:
        incoming = Lookup(_compute_contributions(latest_revisions(batch_df)), WATER_KEY)
        recorded = incoming.join_to(store.around(incoming.rows), "left_semi")
        running_sums = metrics_table.read().select("report_year", F.inline("sums"))
        deltas = _to_sum_terms(_compute_deltas(recorded, incoming.rows))
        metrics_table.publish(
            batch_id, _aggregate_yearly_metrics(running_sums.union(deltas))
        )
        store.append(batch_id, incoming.rows)

    if not metrics_table.has_batch(BASE_PANEL_BATCH_ID):
        store.append(BASE_PANEL_BATCH_ID, store.original)
        metrics_table.publish(
            BASE_PANEL_BATCH_ID, _aggregate_yearly_metrics(_to_sum_terms(store.read()))
        )
    projected_df = revisions.select(
        *WATER_KEY, *REVISION_ORDER_COLUMNS, *_MEASURE_COLUMNS
    )
    run_until_caught_up(
        output_dir, yearly=create_table_sink(projected_df, store, apply_revision_batch)
    )
    return metrics_table.read().drop("sums")


def stream_water_yearly_evolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay all revisions as a stream and return the published yearly metrics."""
    output_dir = create_working_dir(spark, "yearly-figures")
    panel = read_table(spark, tables_dir, "water_panel")
    revisions = read_table(spark, tables_dir, "water_revisions")
    for stream_df in replay_as_stream(revisions, "revision_id"):
        yearly_metrics_df = run_yearly_figures(stream_df, panel, output_dir)
    return yearly_metrics_df
