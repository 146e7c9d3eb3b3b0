"""Change detection between a new edition of the water-use files and the loaded panel.

Publishers send a full snapshot of the panel with no changelog. The diff lets a team review an
edition before it is loaded.
"""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwater.schemas import WATER_KEY, WATER_MEASURES
from tillwater.sources.archive import restored_files
from tillwater.sources.delimited import read_water_files
from tillwater.sources.sinks import require_disjoint_paths, materialize_parquet
from tillwater.sources.tables import read_parquet_with_schema, read_table, table_path
from tillwater.sources.workspace import create_working_dir


def _diff_unique_keys(combined: DataFrame) -> DataFrame:
    """Compare the country-years that have at most one row in each edition."""
    is_old, is_new = ~F.col("is_new"), F.col("is_new")
    n_old = F.count_if(is_old)
    n_new = F.count_if(is_new)
    old_values = {
        measure: F.max(F.when(is_old, F.col(measure))) for measure in WATER_MEASURES
    }
    new_values = {
        measure: F.max(F.when(is_new, F.col(measure))) for measure in WATER_MEASURES
    }
    n_changed = sum(
        (~old_values[name].eqNullSafe(new_values[name])).cast("int")
        for name in WATER_MEASURES
    )
    diff = combined.groupBy(WATER_KEY).agg(
        ((n_old != n_new) | (n_changed > 0)).alias("differs"),
        n_old.alias("n_old"),
        n_new.alias("n_new"),
        # Adding zero normalises -0.0 to 0.0, matching the behaviour of avg.
        (old_values["total_consumption"] + 0.0).alias("old_consumption"),
        (new_values["total_consumption"] + 0.0).alias("new_consumption"),
        n_changed.alias("n_changed"),
    )
    return diff.filter(F.greatest("n_old", "n_new") == 1)


def _get_duplicate_key_rows(combined: DataFrame) -> DataFrame:
    """Return all rows whose country-year key is duplicated within either edition."""
    duplicate_keys = (
        combined.groupBy(*WATER_KEY, "is_new").count().filter(F.col("count") > 1)
    )
    # The join puts a skewed key in one partition, so rebalance before its rows are expanded.
    return combined.join(duplicate_keys, WATER_KEY, "left_semi").hint(
        "rebalance", *WATER_KEY, *WATER_MEASURES
    )


def _build_set_membership(combined: DataFrame) -> DataFrame:
    """Flag which editions contain each distinct row and measure value, per country-year.

    ``facet`` is the grouping ID: 0 for whole rows and a distinct value for each measure. Set
    members stay in separate rows, so even a large country-year is never collected in one task.
    """
    columns = [*WATER_KEY, *WATER_MEASURES]
    grouping_sets = [columns, *([*WATER_KEY, measure] for measure in WATER_MEASURES)]
    return combined.groupingSets(grouping_sets, *columns).agg(
        F.grouping_id().alias("facet"),
        F.bool_or(~F.col("is_new")).alias("in_old"),
        F.bool_or("is_new").alias("in_new"),
    )


def _diff_as_sets(combined: DataFrame) -> DataFrame:
    """Compare country-years with any number of rows using ``_build_set_membership``."""
    is_full_row = F.col("facet") == 0
    in_old = F.col("in_old")
    in_new = F.col("in_new")
    consumption = F.col("total_consumption")
    differs = in_old != in_new
    # A measure's grouping ID has the bits of all other measures set, so its complement is one bit.
    measure_bit = F.col("facet").bitwiseXOR((1 << len(WATER_MEASURES)) - 1)
    changed_mask = F.bit_or(F.when(~is_full_row & differs, measure_bit).otherwise(0))
    membership = _build_set_membership(combined)
    return membership.groupBy(WATER_KEY).agg(
        F.bool_or(differs).alias("differs"),
        F.count_if(is_full_row & in_old).alias("n_old"),
        F.count_if(is_full_row & in_new).alias("n_new"),
        F.avg(F.when(is_full_row & in_old, consumption)).alias("old_consumption"),
        F.avg(F.when(is_full_row & in_new, consumption)).alias("new_consumption"),
        F.bit_count(changed_mask).alias("n_changed"),
    )


def edition_changes(old_panel: DataFrame, new_panel: DataFrame) -> DataFrame:
    """Return country-years whose row sets differ, labelled ``added``, ``dropped`` or ``restated``.

    Each result includes the number of distinct rows and their mean consumption in both editions.
    ``n_changed`` counts the measures whose sets of values differ, and is null unless restated.
    Comparisons use exact, null-safe equality. Rows with a null country or year are excluded.
    """
    columns = [*WATER_KEY, *WATER_MEASURES]
    combined = (
        old_panel.select(*columns, F.lit(False).alias("is_new"))
        .unionByName(new_panel.select(*columns, F.lit(True).alias("is_new")))
        .filter(reduce(and_, map(F.isnotnull, WATER_KEY)))
    )
    # The set comparison expands each row into eight, so use it only for duplicate keys.
    diff = _diff_unique_keys(combined).unionByName(
        _diff_as_sets(_get_duplicate_key_rows(combined))
    )
    change_kind = F.when(F.col("n_old") == 0, "added").when(
        F.col("n_new") == 0, "dropped"
    )
    return diff.filter("differs").select(
        *WATER_KEY,
        change_kind.otherwise("restated").alias("change_kind"),
        "n_old",
        "n_new",
        "old_consumption",
        "new_consumption",
        F.when(change_kind.isNull(), F.col("n_changed")).alias("n_changed"),
    )


def run_edition_changes(
    spark: SparkSession, input_path: str, panel_path: str, output_path: str
) -> DataFrame:
    """Diff CSV files against a stored panel without modifying it; overwrite any existing output."""
    for source_path in (input_path, panel_path):
        require_disjoint_paths(spark, source_path, output_path)
    old_panel = read_parquet_with_schema(spark, panel_path, "water_panel")
    return materialize_parquet(
        edition_changes(old_panel, read_water_files(spark, input_path)), output_path
    )


def water_edition_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the country-years that a new edition of the water files adds, drops or restates."""
    panel_path = table_path(tables_dir, "water_panel")
    output_path = create_working_dir(spark, "changes")
    with restored_files(
        read_table(spark, tables_dir, "water_lines"), with_header=True
    ) as input_path:
        return run_edition_changes(spark, input_path, panel_path, output_path)
