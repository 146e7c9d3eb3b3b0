"""Water consumption by country, year and sector.

A country-year may have any number of reports. Time series jobs first aggregate each country-year
to one row, so their windows contain at most one row per year.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwater.functions.nulls import all_not_null
from tillwater.functions.numbers import round_half_up
from tillwater.operators.distribution import (
    gini,
    interpolated_percentile,
    value_positions,
)
from tillwater.operators.joins import Lookup, join_lookup
from tillwater.operators.ordering import top_n_per_group, with_global_row_number
from tillwater.plans.water.report import compute_country_means, largest_consumers_first
from tillwater.schemas import FIRST_YEAR, LAST_YEAR, WATER_KEY
from tillwater.sources.tables import read_table
from tillwater.sources.workspace import checkpoint

SECTORS = {
    "agriculture": "agri_use",
    "industry": "industrial_use",
    "household": "household_use",
}


def _filter_complete_reports(panel: DataFrame) -> DataFrame:
    return panel.filter(all_not_null("country", "report_year", "total_consumption"))


def filter_to_reporting_period(panel: DataFrame) -> DataFrame:
    """Keep the rows whose year falls within the panel's reporting period."""
    return panel.filter(F.col("report_year").between(FIRST_YEAR, LAST_YEAR))


def compute_yearly_consumption(panel: DataFrame) -> DataFrame:
    """Average reports into one ``consumption`` value per country and year."""
    return (
        _filter_complete_reports(panel)
        .groupBy(WATER_KEY)
        .agg(F.avg("total_consumption").alias("consumption"))
    )


def rank_countries(panel: DataFrame) -> DataFrame:
    """Rank all countries by mean consumption."""
    return with_global_row_number(
        compute_country_means(panel), largest_consumers_first(), "country_rank"
    )


def top_consumers_per_year(panel: DataFrame, limit: int = 10) -> DataFrame:
    """Return each year's top consumers with their previous-year rank among all countries.

    To avoid a full sort per year, the previous rank is computed with an aggregation that counts
    the countries ranked at or above each top consumer in the previous year.
    """
    yearly_consumption = checkpoint(
        compute_yearly_consumption(panel).withColumn(
            "consumption", round_half_up("consumption", 3)
        )
    )
    top_consumers = top_n_per_group(
        yearly_consumption,
        ["report_year"],
        [F.desc("consumption"), "country"],
        limit,
        "year_rank",
    )
    top_consumers = Lookup(top_consumers, WATER_KEY)
    prev_year = yearly_consumption.withColumn(
        "report_year", F.try_add("report_year", F.lit(1))
    )
    top_consumers_prev_year = top_consumers.join_to(
        prev_year, "left_semi"
    ).withColumnsRenamed({"country": "leader", "consumption": "leader_consumption"})
    consumption = F.col("consumption")
    leader_consumption = F.col("leader_consumption")
    ranks_at_or_above = (consumption > leader_consumption) | (
        (consumption == leader_consumption) & (F.col("country") <= F.col("leader"))
    )
    previous_ranks = (
        join_lookup(prev_year, top_consumers_prev_year, ["report_year"])
        .filter(ranks_at_or_above)
        .groupBy(F.col("leader").alias("country"), "report_year")
        .agg(F.count("*").cast("int").alias("previous_rank"))
    )
    return top_consumers.rows.join(previous_ranks, WATER_KEY, "left").select(
        "report_year", "year_rank", "country", "consumption", "previous_rank"
    )


def compute_year_over_year(panel: DataFrame, window_years: int = 5) -> DataFrame:
    """Compute consumption per country-year with its year-over-year ratio and moving average."""
    country_window = Window.partitionBy("country").orderBy("year")
    trailing_window = country_window.rangeBetween(1 - window_years, 0)
    prev_consumption = F.first("consumption").over(country_window.rangeBetween(-1, -1))
    yearly_consumption = compute_yearly_consumption(panel)
    return yearly_consumption.withColumn(
        "year", F.col("report_year").cast("long")
    ).select(
        *yearly_consumption.columns,
        F.try_divide("consumption", prev_consumption).alias("year_ratio"),
        F.avg("consumption").over(trailing_window).alias("moving_mean"),
        F.count("*").over(trailing_window).cast("int").alias("n_window_years"),
    )


def compute_sector_volumes(panel: DataFrame) -> DataFrame:
    """Compute each sector's yearly volume and its share of consumption in the rows reporting it."""
    consumption = F.col("total_consumption")
    shares = (
        panel.filter(all_not_null("report_year", "total_consumption"))
        .withColumnsRenamed({column: sector for sector, column in SECTORS.items()})
        .unpivot(
            ["report_year", "total_consumption"], list(SECTORS), "sector", "percent"
        )
        .filter(F.col("percent").isNotNull())
    )
    volume = F.sum(consumption * F.col("percent") / 100)
    return shares.groupBy("report_year", "sector").agg(
        F.count("*").alias("n_rows"),
        volume.alias("volume"),
        F.try_divide(100 * volume, F.sum(consumption)).alias("weighted_percent"),
    )


def compute_per_capita_distribution(panel: DataFrame) -> DataFrame:
    """Compute exact percentiles and the Gini coefficient of per capita use for each year."""
    valid_rows = panel.filter("report_year IS NOT NULL AND per_capita > 0")
    return (
        value_positions(valid_rows, ["report_year"], "per_capita")
        .groupBy("report_year")
        .agg(
            F.max("n_values").alias("n_rows"),
            *(
                interpolated_percentile("per_capita", p / 100).alias(f"p{p}")
                for p in (10, 50, 90)
            ),
            gini("per_capita").alias("gini"),
        )
    )


def interpolate_missing_years(panel: DataFrame) -> DataFrame:
    """Linearly interpolate gaps between each country's first and last reported consumption."""
    country_window = Window.partitionBy("country").orderBy("report_year")
    observed = compute_yearly_consumption(
        filter_to_reporting_period(panel)
    ).withColumns(
        {
            "span": F.lead("report_year").over(country_window) - F.col("report_year"),
            "rise": F.lead("consumption").over(country_window) - F.col("consumption"),
        }
    )
    step, is_filled = F.col("step"), F.col("step") > 0
    steps = F.sequence(F.lit(0), F.zeroifnull(F.col("span") - 1))
    increment = F.when(is_filled, F.col("rise") * step / F.col("span")).otherwise(0.0)
    return observed.withColumn("step", F.explode(steps)).select(
        "country",
        (F.col("report_year") + step).alias("report_year"),
        (F.col("consumption") + increment).alias("consumption"),
        is_filled.alias("is_filled"),
    )


def fit_consumption_trends(panel: DataFrame, target_year: int = 2030) -> DataFrame:
    """Fit a least-squares trend per country with two or more years; project to ``target_year``."""
    year = F.col("report_year")
    consumption = F.col("total_consumption")
    is_constant = F.min(consumption) == F.max(consumption)
    slope = F.when(is_constant, 0.0).otherwise(F.regr_slope(consumption, year))
    return (
        _filter_complete_reports(filter_to_reporting_period(panel))
        .groupBy("country")
        .agg(
            F.count("*").alias("n_rows"),
            slope.alias("slope"),
            (F.avg(consumption) + slope * F.avg(target_year - year)).alias(
                f"projected_{target_year}"
            ),
            (F.min(year) < F.max(year)).alias("spans_years"),
        )
        .filter("spans_years")
        .drop("spans_years")
    )


def water_country_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the mean consumption, reported years and overall rank of every country."""
    return rank_countries(read_table(spark, tables_dir, "water_panel"))


def water_top_consumers_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each year's top ten consumers with their previous-year rank."""
    return top_consumers_per_year(read_table(spark, tables_dir, "water_panel"))


def water_year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each country's year-over-year consumption ratio and five-year moving average."""
    return compute_year_over_year(read_table(spark, tables_dir, "water_panel"))


def water_sector_volumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the yearly volumes used by agriculture, industry and households."""
    return compute_sector_volumes(read_table(spark, tables_dir, "water_panel"))


def water_per_capita_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure inequality in per capita water use for each year."""
    return compute_per_capita_distribution(read_table(spark, tables_dir, "water_panel"))


def water_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interpolate missing years in each consumption series so that yearly totals are comparable."""
    return interpolate_missing_years(read_table(spark, tables_dir, "water_panel"))


def water_consumption_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit each country's linear consumption trend and project it to 2030."""
    return fit_consumption_trends(read_table(spark, tables_dir, "water_panel"))
