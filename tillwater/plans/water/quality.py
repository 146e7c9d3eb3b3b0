"""Water panel quality checks: rule violations per row, missing or duplicate years per country."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwater.functions.nulls import all_not_null
from tillwater.operators.joins import join_lookup
from tillwater.schemas import FIRST_YEAR, LAST_YEAR, WATER_KEY, WATER_MEASURES
from tillwater.session import run_concurrently
from tillwater.sources.sinks import materialize_parquet
from tillwater.sources.tables import read_table
from tillwater.sources.workspace import create_working_dir

SECTOR_SHARES = ("agri_use", "industrial_use", "household_use")


def _build_violation_conditions() -> dict[str, Column]:
    """Map each rule name to its violation condition; a null result is not a violation."""
    measures = [F.col(name) for name in WATER_MEASURES]
    shares = [F.col(name) for name in SECTOR_SHARES]
    share_sum = sum(shares)
    return {
        "missing_key": F.isnull("country") | F.isnull("report_year"),
        "year_out_of_range": ~F.col("report_year").between(FIRST_YEAR, LAST_YEAR),
        "missing_measure": reduce(or_, (measure.isNull() for measure in measures)),
        "negative_measure": F.least(*measures) < 0,
        "share_over_100": F.greatest(*shares) > 100,
        # Rounding is slow, and is only needed when the unrounded sum is out of range.
        "shares_dont_add_up": ~(
            share_sum.between(99, 101) | F.round(share_sum, 2).between(99, 101)
        ),
        "repeated_key": F.col("n_reports") > 1,
    }


def split_valid_invalid(panel: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the panel into valid and invalid rows, listing violations in ``broken_rules``."""
    duplicate_keys = (
        panel.filter(all_not_null(*WATER_KEY))
        .groupBy(WATER_KEY)
        .agg(F.count("*").alias("n_reports"))
        .filter(F.col("n_reports") > 1)
    )
    joined = join_lookup(panel, duplicate_keys, WATER_KEY, "left")
    rules = _build_violation_conditions()
    is_invalid = F.coalesce(reduce(or_, rules.values()), F.lit(False))
    violations = F.split(
        F.concat_ws(
            " ", *(F.when(condition, name) for name, condition in rules.items())
        ),
        " ",
    )
    return (
        joined.filter(~is_invalid).select(panel.columns),
        joined.filter(is_invalid).select(
            *panel.columns, violations.alias("broken_rules")
        ),
    )


def validate_panel(
    panel: DataFrame, clean_path: str, quarantine_path: str
) -> DataFrame:
    """Write the valid rows, quarantine the invalid ones, and return one row per rule violation."""
    valid_rows, invalid_rows = split_valid_invalid(panel)
    _, quarantined_rows = run_concurrently(
        panel.sparkSession,
        [
            lambda: materialize_parquet(valid_rows, clean_path),
            lambda: materialize_parquet(invalid_rows, quarantine_path),
        ],
    )
    return quarantined_rows.select(
        *WATER_KEY, F.explode("broken_rules").alias("rule_name")
    )


def compute_year_coverage(
    panel: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Count each country's reported and duplicate years in the period, and list missing years."""
    report_counts = (
        panel.filter(
            F.isnotnull("country") & F.col("report_year").between(first_year, last_year)
        )
        .groupBy(WATER_KEY)
        .agg(F.count("*").alias("n_rows"))
    )
    expected_years = F.sequence(F.lit(first_year), F.lit(last_year))
    missing_years = F.array_except(expected_years, F.collect_list("report_year")).cast(
        "array<string>"
    )
    return report_counts.groupBy("country").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").cast("int").alias("n_years"),
        F.min("report_year").alias("first_year"),
        F.max("report_year").alias("last_year"),
        F.count_if(F.col("n_rows") > 1).cast("int").alias("n_repeated_years"),
        F.array_join(missing_years, ",").alias("missing_years"),
    )


def water_quality_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all rule violations in the panel, writing valid and invalid rows separately."""
    output_dir = create_working_dir(spark, "validated")
    panel = read_table(spark, tables_dir, "water_panel")
    return validate_panel(panel, f"{output_dir}/clean", f"{output_dir}/quarantine")


def water_panel_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each country's missing and duplicate years, since both bias its mean."""
    return compute_year_coverage(read_table(spark, tables_dir, "water_panel"))
