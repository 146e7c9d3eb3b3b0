"""Water report metrics adjusted for data quality issues in the panel.

The base report uses rows as is: a misspelt name becomes a separate country, duplicate reports are
double-counted, and yearly totals grow with the number of reporting countries. These jobs correct
for those effects. Each starts from one value per country and year within the reporting period.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwater.functions.nulls import all_not_null
from tillwater.functions.numbers import is_finite
from tillwater.functions.text import normalise_name
from tillwater.operators.joins import join_lookup
from tillwater.plans.water.consumption import (
    filter_to_reporting_period,
    compute_yearly_consumption,
)
from tillwater.schemas import WATER_KEY
from tillwater.sources.tables import read_table
from tillwater.sources.workspace import checkpoint

# A spike is more than SPIKE_FACTOR times above or below the median of a country with at least
# MIN_YEARS years of data. The factor tolerates a trend that doubles consumption.
SPIKE_FACTOR, MIN_YEARS = 3.0, 5

# Matches a trailing registry code, as in "Aland (code 248)".
_CODE_SUFFIX_PATTERN = r" ?\(code \d+\)$"


def _filter_valid_reports(panel: DataFrame) -> DataFrame:
    is_valid = (F.col("total_consumption") > 0) & is_finite("total_consumption")
    return (
        filter_to_reporting_period(panel)
        .filter(is_valid)
        .select(*WATER_KEY, "total_consumption")
    )


def compute_valid_yearly_consumption(panel: DataFrame) -> DataFrame:
    """Average positive, finite reports into one ``consumption`` per country-year in the period."""
    return compute_yearly_consumption(_filter_valid_reports(panel))


def _normalise_country_name(col_name: str) -> Column:
    return F.regexp_replace(normalise_name(F.col(col_name)), _CODE_SUFFIX_PATTERN, "")


def _build_country_key_lookup(
    reports: DataFrame, aliases: DataFrame | None
) -> DataFrame:
    """Map each distinct spelling to its ``country_key``, so that each is normalised only once."""
    lookup = (
        reports.select("country")
        .distinct()
        .withColumn("country_key", _normalise_country_name("country"))
    )
    if aliases is not None:
        normalised_aliases = aliases.withColumns(
            {name: _normalise_country_name(name) for name in ("name", "canonical_name")}
        )
        canonical_names = (
            normalised_aliases.groupBy("name")
            .agg(F.min("canonical_name"))
            .toDF("country_key", "target")
        )
        lookup = lookup.join(canonical_names, "country_key", "left")
        lookup = lookup.select(
            "country", F.coalesce("target", "country_key").alias("country_key")
        )
    return lookup.filter(all_not_null("country_key"))


def get_cleaned_top_consumers(
    panel: DataFrame, limit: int = 10, aliases: DataFrame | None = None
) -> DataFrame:
    """Return the top countries by mean consumption after normalising names and removing spikes.

    Reports are deduplicated and all years are weighted equally. ``aliases`` optionally maps each
    alternative ``name`` of a country to its ``canonical_name``.
    """
    reports = _filter_valid_reports(panel)
    keyed_reports = join_lookup(
        reports, _build_country_key_lookup(reports, aliases), ["country"]
    ).drop("country")
    reports = checkpoint(
        keyed_reports.withColumnRenamed("country_key", "country").distinct()
    )
    median_consumption = F.when(
        F.count("*") >= MIN_YEARS, F.median("consumption")
    ).alias("usual")
    country_medians = (
        compute_yearly_consumption(reports).groupBy("country").agg(median_consumption)
    )
    reports_with_median = join_lookup(reports, country_medians, ["country"])
    ratio = F.coalesce(F.col("total_consumption") / F.col("usual"), F.lit(1.0))
    return (
        compute_yearly_consumption(
            reports_with_median.filter(ratio.between(1 / SPIKE_FACTOR, SPIKE_FACTOR))
        )
        .groupBy(F.col("country").alias("country_key"))
        .agg(
            F.avg("consumption").alias("mean_consumption"),
            F.count("*").alias("n_years"),
        )
        .orderBy(F.desc("mean_consumption"), "country_key")
        .limit(limit)
    )


def compute_like_for_like_growth(panel: DataFrame) -> DataFrame:
    """Compute yearly consumption growth across countries that also reported the previous year."""
    country_window = Window.partitionBy("country").orderBy("report_year")
    is_consecutive = (
        F.lag("report_year").over(country_window) == F.col("report_year") - 1
    )
    return (
        compute_valid_yearly_consumption(panel)
        .withColumn(
            "year_before",
            F.when(is_consecutive, F.lag("consumption").over(country_window)),
        )
        .filter(all_not_null("year_before"))
        .groupBy("report_year")
        .agg(
            F.count("*").alias("n_countries"),
            F.sum("consumption").alias("consumption"),
            F.sum("year_before").alias("consumption_before"),
            (F.sum("consumption") / F.sum("year_before") - 1).alias("growth"),
        )
    )


def find_consumption_spikes(
    panel: DataFrame, factor: float = SPIKE_FACTOR, min_years: int = MIN_YEARS
) -> DataFrame:
    """Return country-years more than ``factor`` times above or below the country's median.

    Zero and negative reports are included because they are among the outliers to detect. Only
    countries with at least ``min_years`` years of data and a positive median are checked.
    """
    country_window = Window.partitionBy("country")
    ratio = F.col("ratio")
    yearly_consumption = compute_yearly_consumption(
        filter_to_reporting_period(panel)
    ).withColumns(
        {
            "usual": F.median("consumption").over(country_window),
            "n_years": F.count("*").over(country_window),
        }
    )
    return (
        yearly_consumption.filter(
            (F.col("n_years") >= min_years) & (F.col("usual") > 0)
        )
        .withColumn("ratio", F.try_divide("consumption", "usual"))
        .filter(~ratio.between(1 / factor, factor))
        .select(*WATER_KEY, "consumption", "usual", ratio)
    )


def water_top_consumers_cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top ten consumers after name normalisation, validation and deduplication."""
    return get_cleaned_top_consumers(read_table(spark, tables_dir, "water_panel"))


def water_like_for_like_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute yearly global consumption growth, controlling for changes in country coverage."""
    return compute_like_for_like_growth(read_table(spark, tables_dir, "water_panel"))


def water_consumption_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find outliers in each country's yearly consumption, which are likely sign or unit errors."""
    return find_consumption_spikes(read_table(spark, tables_dir, "water_panel"))
