"""Water risk analyses: country and year summaries, streaks, threshold sensitivity and severity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwater.functions.nulls import all_not_null
from tillwater.functions.risk import RISK_MEASURES, DEFAULT_RISK_RULE, RiskRule
from tillwater.operators.intervals import merge_intervals
from tillwater.operators.joins import join_lookup
from tillwater.operators.pareto import compute_pareto_front
from tillwater.plans.water.report import largest_consumers_first, mean_consumption
from tillwater.schemas import WATER_KEY
from tillwater.sources.tables import read_table
from tillwater.sources.workspace import checkpoint


def filter_assessable_rows(panel: DataFrame) -> DataFrame:
    """Keep rows where the key columns and all three risk measures are non-null."""
    return panel.filter(all_not_null(*WATER_KEY, *RISK_MEASURES))


def risk_by_country(
    panel: DataFrame, rule: RiskRule = DEFAULT_RISK_RULE, n_top_consumers: int = 10
) -> DataFrame:
    """Compute risk frequency, first and last risk year and top-consumer flag per at-risk country."""
    risk_year = F.when(rule.condition(), F.col("report_year"))
    country_stats = checkpoint(
        panel.groupBy("country").agg(
            F.count("*").alias("n_rows"),
            F.count_if(rule.condition()).alias("n_risk"),
            F.min(risk_year).alias("first_risk_year"),
            F.max(risk_year).alias("last_risk_year"),
            mean_consumption(),
        )
    )
    top_consumers = (
        country_stats.orderBy(largest_consumers_first())
        .limit(n_top_consumers)
        .select(F.col("country").alias("leader"), F.lit(True).alias("leads"))
    )
    return (
        country_stats.filter(F.col("n_risk") > 0)
        .join(
            F.broadcast(top_consumers),
            F.col("country").eqNullSafe(F.col("leader")),
            "left",
        )
        .select(
            "country",
            "n_rows",
            "n_risk",
            (F.col("n_risk") / F.col("n_rows")).alias("risk_share"),
            "first_risk_year",
            "last_risk_year",
            F.isnotnull("leads").alias("is_top_consumer"),
        )
    )


def risk_by_year(panel: DataFrame, rule: RiskRule = DEFAULT_RISK_RULE) -> DataFrame:
    """Compute yearly counts of at-risk rows and countries and their share of total consumption."""
    at_risk = rule.condition()
    risk_consumption = F.zeroifnull(F.sum(F.when(at_risk, F.col("total_consumption"))))
    return panel.groupBy("report_year").agg(
        F.count("*").alias("n_rows"),
        F.count_if(at_risk).alias("n_risk"),
        F.count_distinct(F.when(at_risk, F.col("country"))).alias("n_risk_countries"),
        risk_consumption.alias("risk_consumption"),
        F.try_divide(risk_consumption, F.sum("total_consumption")).alias(
            "consumption_share"
        ),
    )


def find_risk_streaks(
    panel: DataFrame, rule: RiskRule = DEFAULT_RISK_RULE
) -> DataFrame:
    """Find each country's streaks of consecutive at-risk years and their peak depletion."""
    risk_years = (
        panel.filter(all_not_null(*WATER_KEY) & rule.condition())
        .groupBy("country", F.col("report_year").alias("first_year"))
        .agg(F.max("groundwater_depletion").alias("depletion"))
        .withColumn("last_year", F.col("first_year"))
    )
    return merge_intervals(
        risk_years,
        ["country"],
        ("first_year", "last_year"),
        max_gap=1,
        aggregates=[
            F.count("*").cast("int").alias("n_years"),
            F.max("depletion").alias("peak_depletion"),
        ],
    )


def count_risk_transitions(
    panel: DataFrame, rule: RiskRule = DEFAULT_RISK_RULE
) -> DataFrame:
    """Count countries by year-over-year risk status transition, for each year."""
    yearly_status = (
        filter_assessable_rows(panel)
        .groupBy(WATER_KEY)
        .agg(F.bool_or(rule.condition()).alias("now"))
    )
    country_window = Window.partitionBy("country").orderBy("report_year")
    is_consecutive = F.lag("report_year").over(country_window) + 1 == F.col(
        "report_year"
    )
    is_at_risk = F.col("now")
    was_at_risk = F.col("before")
    return (
        yearly_status.withColumn(
            "before", F.when(is_consecutive, F.lag(is_at_risk).over(country_window))
        )
        .filter(was_at_risk.isNotNull())
        .groupBy("report_year")
        .agg(
            F.count_if(~was_at_risk & is_at_risk).alias("n_entered"),
            F.count_if(was_at_risk & ~is_at_risk).alias("n_left"),
            F.count_if(was_at_risk & is_at_risk).alias("n_stayed_at_risk"),
            F.count_if(~was_at_risk & ~is_at_risk).alias("n_stayed_clear"),
        )
    )


def compute_criteria_overlap(
    panel: DataFrame, rule: RiskRule = DEFAULT_RISK_RULE
) -> DataFrame:
    """Count rows and countries by year and combination of criteria flags (null if unknown)."""
    flags = [criterion.alias(name) for name, criterion in rule.criteria().items()]
    return panel.groupBy("report_year", *flags).agg(
        F.count("*").alias("n_rows"), F.count_distinct("country").alias("n_countries")
    )


def evaluate_threshold_grid(
    panel: DataFrame,
    depletion_above: Sequence[float] = (2.0, 2.5, 3.0, 3.5, 4.0),
    agri_above: Sequence[int] = (40, 45, 50, 55, 60),
    rainfall_below: Sequence[int] = (600, 800, 1000, 1200, 1400),
) -> DataFrame:
    """Count at-risk rows and countries for every combination of thresholds in a single scan.

    Thresholds are sorted from loosest to strictest. A row that passes one passes all looser ones,
    so only the number passed on each axis is needed. Rows are pre-aggregated by these three counts
    before the shuffle, and only then exploded into grid cells.
    """
    sorted_thresholds = {
        "depletion_above": sorted(depletion_above),
        "agri_above": sorted(agri_above),
        "rainfall_below": sorted(rainfall_below, reverse=True),
    }
    loosest_rule = RiskRule(
        **{axis: values[0] for axis, values in sorted_thresholds.items()}
    )

    def count_thresholds_passed(axis: str, criterion: str) -> Column:
        rules = (RiskRule(**{axis: value}) for value in sorted_thresholds[axis])
        return sum(rule.criteria()[criterion].cast("int") for rule in rules).alias(axis)

    risk_counts = (
        panel.filter(loosest_rule.condition())
        .groupBy(
            "country",
            count_thresholds_passed("depletion_above", "high_depletion"),
            count_thresholds_passed("agri_above", "high_agri"),
            count_thresholds_passed("rainfall_below", "low_rainfall"),
        )
        .agg(F.count("*").alias("n_risk"))
    )
    # A zero-count placeholder row explodes into every cell, keeping empty cells in the result.
    placeholder_df = panel.sparkSession.range(1).select(
        *(F.lit(len(values)).alias(axis) for axis, values in sorted_thresholds.items()),
        F.lit(0).alias("n_risk"),
    )
    grid_df = risk_counts.unionByName(
        placeholder_df, allowMissingColumns=True
    ).repartition("country")
    for axis, values in sorted_thresholds.items():
        grid_df = grid_df.withColumn(
            axis, F.explode(F.slice(F.lit(values), 1, F.col(axis)))
        )
    return grid_df.groupBy(*sorted_thresholds).agg(
        F.sum("n_risk").alias("n_risk"),
        F.count_distinct("country").alias("n_countries"),
    )


def compute_risk_frontier(
    panel: DataFrame, rule: RiskRule = DEFAULT_RISK_RULE
) -> DataFrame:
    """Return each year's Pareto front: at-risk rows not dominated on the three risk measures."""
    output_cols = ["report_year", "country", *RISK_MEASURES]
    objectives = ["groundwater_depletion", "agri_use", "dryness"]
    at_risk_df = (
        panel.filter(rule.condition())
        .select(output_cols)
        .dropna()
        .withColumn("dryness", -F.col("rainfall"))
    )
    pareto_front = compute_pareto_front(at_risk_df, "report_year", objectives)
    return (
        join_lookup(at_risk_df, pareto_front, ["report_year", *objectives], "left_semi")
        .select(output_cols)
        .distinct()
    )


def water_risk_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how often and when each country is at risk, and whether it is a top-ten consumer."""
    return risk_by_country(read_table(spark, tables_dir, "water_panel"))


def water_risk_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the number of at-risk countries and their share of consumption for each year."""
    return risk_by_year(read_table(spark, tables_dir, "water_panel"))


def water_risk_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find streaks of at-risk years, to distinguish chronic water stress from isolated years."""
    return find_risk_streaks(read_table(spark, tables_dir, "water_panel"))


def water_risk_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the countries that enter risk, leave it or keep their status each year."""
    return count_risk_transitions(read_table(spark, tables_dir, "water_panel"))


def water_risk_criteria_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the overlap of the three risk criteria, including partial matches and nulls."""
    return compute_criteria_overlap(read_table(spark, tables_dir, "water_panel"))


def water_risk_threshold_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure the sensitivity of the at-risk row count to the three thresholds."""
    return evaluate_threshold_grid(read_table(spark, tables_dir, "water_panel"))


def water_risk_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each year's most severe at-risk records (the Pareto front)."""
    return compute_risk_frontier(read_table(spark, tables_dir, "water_panel"))
