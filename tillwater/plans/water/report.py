"""Build the water report's three Parquet datasets from the panel; a second job reads them back.

The datasets are the top ten consumers, the yearly trend and the at-risk records. They are
written with the French dataset and column names that downstream consumers expect.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwater.functions.numbers import round_half_up
from tillwater.functions.risk import DEFAULT_RISK_RULE, RiskRule
from tillwater.operators.ordering import sort_evenly
from tillwater.reporting import show_preview, print_metric
from tillwater.schemas import WATER_FILE_SCHEMA, WATER_HEADERS, WATER_KEY
from tillwater.session import run_concurrently
from tillwater.sources.archive import archived_name, restored_files
from tillwater.sources.delimited import CsvFiles
from tillwater.sources.sinks import require_disjoint_paths, materialize_parquet
from tillwater.sources.tables import read_table
from tillwater.sources.workspace import (
    checkpoint,
    create_scratch_dir,
    create_working_dir,
)

COUNTRIES_SHOWN = 20
YEARS_SHOWN = 25


def mean_consumption() -> Column:
    """Return the mean used to rank consumers. It is rounded before ranking, so ties can occur."""
    return F.round(F.avg("total_consumption"), 3).alias("mean_consumption")


def largest_consumers_first() -> list[Column]:
    """Return the sort order: mean consumption descending with nulls last, then country."""
    return [F.desc_nulls_last("mean_consumption"), F.asc_nulls_first("country")]


def compute_country_means(panel: DataFrame) -> DataFrame:
    """Compute each country's mean consumption and count of rows with a non-null year."""
    return panel.groupBy("country").agg(
        mean_consumption(), F.count("report_year").alias("n_years")
    )


def get_top_consumers(panel: DataFrame, limit: int = 10) -> DataFrame:
    """Return the countries with the highest mean consumption, avoiding a full sort."""
    return compute_country_means(panel).orderBy(largest_consumers_first()).limit(limit)


def yearly_evolution(panel: DataFrame) -> DataFrame:
    """Compute yearly total consumption, mean per capita use and count of rows with a country."""
    return panel.groupBy("report_year").agg(
        F.round(F.sum("total_consumption"), 2).alias("total_consumption"),
        F.round(F.avg("per_capita"), 1).alias("mean_per_capita"),
        F.count("country").alias("n_countries"),
    )


def build_risk_list(panel: DataFrame, rule: RiskRule = DEFAULT_RISK_RULE) -> DataFrame:
    """Return at-risk rows. Values are rounded after filtering, so they may equal a threshold."""
    decimals = {
        "total_consumption": 3,
        "groundwater_depletion": 2,
        "agri_use": 1,
        "rainfall": 1,
    }
    rounded_cols = (
        round_half_up(name, scale).alias(name) for name, scale in decimals.items()
    )
    return panel.filter(rule.condition()).select(*WATER_KEY, *rounded_cols)


@dataclass(frozen=True)
class DatasetSpec:
    """Name, sort order, column mapping and preview size of an output dataset."""

    name: str
    order: Callable[[], list]
    stored_names: Mapping[str, str]
    rows_shown: int

    def path(self, folder: str) -> str:
        """Return the dataset's path within a report folder."""
        return f"{folder}/{self.name}.parquet"

    def store(self, rows: DataFrame, folder: str) -> DataFrame:
        """Overwrite the dataset with the sorted rows and read it back with internal names."""
        output_df = sort_evenly(rows, self.order()).withColumnsRenamed(
            self.stored_names
        )
        return materialize_parquet(output_df, self.path(folder)).toDF(*rows.columns)

    def open(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the dataset with internal column names. Fails if the dataset is missing."""
        stored_df = spark.read.parquet(self.path(folder))
        return stored_df.select(*self.stored_names.values()).toDF(*self.stored_names)

    def show(self, rows: DataFrame, n_rows: int) -> None:
        """Print the dataset's row count and a preview of its first rows."""
        preview_df = rows.orderBy(self.order()).withColumnsRenamed(self.stored_names)
        show_preview(f"{self.name}, {n_rows} rows", preview_df, self.rows_shown)


TOP_CONSUMERS = DatasetSpec(
    name="top10_consommateurs",
    order=largest_consumers_first,
    stored_names={
        "country": "Country",
        "mean_consumption": "MoyenneConsommation_BCM",
        "n_years": "NombreAnnees",
    },
    rows_shown=10,
)
EVOLUTION = DatasetSpec(
    name="evolution_annuelle",
    order=lambda: ["report_year"],
    stored_names={
        "report_year": "Year",
        "total_consumption": "ConsommationTotale_BCM",
        "mean_per_capita": "MoyennePerCapita_L_jour",
        "n_countries": "NombrePays",
    },
    rows_shown=YEARS_SHOWN,
)
AT_RISK = DatasetSpec(
    name="pays_a_risque",
    order=lambda: WATER_KEY,
    stored_names={
        "country": "Country",
        "report_year": "Year",
        "total_consumption": "ConsommationTotale_BCM",
        "groundwater_depletion": "DepressionNappes_%",
        "agri_use": "UsageAgricole_%",
        "rainfall": "Precipitation_mm",
    },
    rows_shown=COUNTRIES_SHOWN,
)
DATASETS = (TOP_CONSUMERS, EVOLUTION, AT_RISK)


def _union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    labelled_dfs = (
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )


def store_datasets(
    panel: DataFrame, folder: str, rule: RiskRule = DEFAULT_RISK_RULE
) -> dict[str, DataFrame]:
    """Write all three datasets to ``folder`` and return their DataFrames, keyed by name."""
    results = (
        (TOP_CONSUMERS, get_top_consumers(panel)),
        (EVOLUTION, yearly_evolution(panel)),
        (AT_RISK, build_risk_list(panel, rule)),
    )
    write_tasks = {
        dataset.name: partial(dataset.store, df, folder) for dataset, df in results
    }
    return dict(
        zip(
            write_tasks,
            run_concurrently(panel.sparkSession, list(write_tasks.values())),
        )
    )


def _show_datasets(datasets: Mapping[str, DataFrame], counts_df: DataFrame) -> None:
    row_counts = dict(counts_df.select("section", "n").collect())
    for dataset in DATASETS:
        dataset.show(datasets[dataset.name], row_counts[dataset.name])


def run_water_report(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    rule: RiskRule = DEFAULT_RISK_RULE,
    file_name: Callable[[Column], Column] | None = None,
) -> dict[str, DataFrame]:
    """Build the three datasets from water-use CSV files, overwriting existing output.

    The CSV data is scanned once and staged as Parquet, so each analysis reads only the columns it
    needs. Files with invalid headers are reported by their path relative to the input, transformed
    by ``file_name`` if given. Returns the written DataFrames, keyed by dataset name.
    """
    require_disjoint_paths(spark, input_path, output_dir)
    with create_scratch_dir(spark, "panel") as scratch_dir:
        csv_files = CsvFiles(spark, input_path, WATER_FILE_SCHEMA, scratch_dir.path)
        panel = csv_files.rows().withColumnsRenamed(WATER_HEADERS)

        def print_input_summary() -> None:
            for file, missing_cols in csv_files.faulty_headers(
                file_name
            ).toLocalIterator():
                print_metric(f"Header of {file} lacks", "; ".join(missing_cols))
            print_metric("Rows read", panel.count())
            print_metric(f"Columns ({len(panel.columns)})", ", ".join(panel.columns))

        write_task = partial(store_datasets, panel, output_dir, rule)
        datasets, _ = run_concurrently(spark, [write_task, print_input_summary])
    _show_datasets(datasets, count_dataset_rows(datasets))
    return datasets


def union_report_datasets(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Union the three datasets, filling missing columns with nulls."""
    column_mapping = {
        "mean_consumption": "consumption",
        "total_consumption": "consumption",
        "mean_per_capita": "per_capita",
        "n_years": "n",
        "n_countries": "n",
        "groundwater_depletion": "depletion",
    }
    renamed_dfs = {
        name: df.withColumnsRenamed(column_mapping) for name, df in datasets.items()
    }
    return _union_with_label(renamed_dfs, "dataset").select(
        "dataset",
        *WATER_KEY,
        "consumption",
        "per_capita",
        "n",
        "depletion",
        "agri_use",
        "rainfall",
    )


def count_rows(rows: DataFrame, *keys: str) -> DataFrame:
    """Return the row count as column ``n``, grouped by ``keys`` if given."""
    return rows.groupBy(*keys).agg(F.count("*").alias("n"))


def count_dataset_rows(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return each dataset's actual row count, with its name in the ``section`` column."""
    return _union_with_label(
        {name: count_rows(df) for name, df in datasets.items()}, "section"
    )


def run_readback(spark: SparkSession, folder: str) -> DataFrame:
    """Reopen a stored report, show it, and count its risk records by country and by year.

    Reads nothing but the folder, and fails if a dataset is missing.
    """
    datasets = {dataset.name: dataset.open(spark, folder) for dataset in DATASETS}
    risk_counts = {
        "risk_by_country": count_rows(datasets[AT_RISK.name], "country"),
        "risk_by_year": count_rows(datasets[AT_RISK.name], "report_year"),
    }
    summary = checkpoint(
        count_dataset_rows(datasets)
        .unionByName(
            _union_with_label(risk_counts, "section"), allowMissingColumns=True
        )
        .select("section", *WATER_KEY, "n")
    )
    section = F.col("section")
    _show_datasets(datasets, summary.filter(section.isin(*datasets)))
    by_country = summary.filter(section == "risk_by_country").select("country", "n")
    by_year = summary.filter(section == "risk_by_year").select("report_year", "n")
    show_preview(
        "Risk records by country",
        by_country.orderBy(F.desc("n"), "country"),
        COUNTRIES_SHOWN,
    )
    show_preview("Risk records by year", by_year.orderBy("report_year"), YEARS_SHOWN)
    return summary


def water_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the water job end to end from raw CSV files and return the union of its datasets."""
    with restored_files(
        read_table(spark, tables_dir, "water_lines"), with_header=True
    ) as input_path:
        output_dir = create_working_dir(spark, "water")
        return union_report_datasets(
            run_water_report(spark, input_path, output_dir, file_name=archived_name)
        )


def water_readback_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the datasets and return their row counts and at-risk counts by country and year."""
    output_dir = create_working_dir(spark, "water")
    store_datasets(read_table(spark, tables_dir, "water_panel"), output_dir)
    return run_readback(spark, output_dir)


def water_top_consumers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the top ten countries by mean consumption."""
    panel = read_table(spark, tables_dir, "water_panel")
    return TOP_CONSUMERS.store(
        get_top_consumers(panel), create_working_dir(spark, "water")
    )


def water_yearly_evolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return global consumption, per capita use and report count by year."""
    panel = read_table(spark, tables_dir, "water_panel")
    return EVOLUTION.store(yearly_evolution(panel), create_working_dir(spark, "water"))


def water_risk_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the at-risk country-year records."""
    panel = read_table(spark, tables_dir, "water_panel")
    at_risk_df = AT_RISK.store(
        build_risk_list(panel), create_working_dir(spark, "water")
    )
    print_metric("Records at risk", at_risk_df.count())
    return at_risk_df
