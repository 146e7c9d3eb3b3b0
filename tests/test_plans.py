"""Check that physical plans have the properties needed to scale to large inputs."""

import re
from types import SimpleNamespace

import pytest

from tests.support import QUERIES, write_text_files, get_physical_plan
from tillwater.operators.joins import Lookup
from tillwater.operators.ordering import top_n_per_group
from tillwater.sources.archive import _read_numbered_lines
from tillwater.sources.tables import read_table
from tillwater.sources.workspace import get_shared_dir


def get_plan_operators(df) -> list[str]:
    """Return the operator names of the physical plan in execution order."""
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def test_risk_filters_are_pushed_down(spark, sample_tables):
    plan = get_physical_plan(QUERIES["risk_projection"](spark, sample_tables))
    assert "GreaterThan(groundwater_depletion,3.0)" in plan
    assert "GreaterThan(agri_use,50.0)" in plan
    assert "LessThan(rainfall,1000.0)" in plan


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("sales_key_ordered", ["line_text"]),
        ("sales_ranked", ["categorie", "montant"]),
        ("sales_forecast", ["date_achat", "categorie", "montant"]),
        ("topk_entities", ["country", "report_year", "total_consumption"]),
    ],
)
def test_query_uses_single_scan_with_column_pruning(
    spark, sample_tables, name, columns
):
    [schema] = re.findall(
        r"ReadSchema: (.*)", get_physical_plan(QUERIES[name](spark, sample_tables))
    )
    assert re.findall(r"(\w+):", schema) == columns


def test_amount_is_parsed_once_when_also_used_in_filter(spark, sample_tables):
    assert (
        get_physical_plan(
            QUERIES["purchase_lines_parse_strict"](spark, sample_tables)
        ).count("RLIKE")
        == 1
    )


def test_top_k_avoids_full_sort(spark, sample_tables):
    operators = get_plan_operators(QUERIES["topk_entities"](spark, sample_tables))
    assert "TakeOrderedAndProject" in operators and "Sort" not in operators


@pytest.mark.parametrize(
    "name",
    [
        "sales_cube",
        "water_consumption_spikes",
        "water_gap_fill",
        "water_risk_streaks",
        "water_risk_transitions",
        "water_year_over_year",
    ],
)
def test_partial_aggregation_precedes_first_shuffle(spark, sample_tables, name):
    operators = get_plan_operators(QUERIES[name](spark, sample_tables))
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"


def test_top_n_per_group_applies_limit_before_shuffle(spark, sample_tables):
    purchases_df = read_table(spark, sample_tables, "purchases")
    operators = get_plan_operators(
        top_n_per_group(purchases_df, ["ville"], ["montant"], 3, "place")
    )
    assert operators[operators.index("Exchange") - 1] == "WindowGroupLimit"


def test_small_lookup_join_avoids_shuffle(spark, sample_tables):
    purchases_df = read_table(spark, sample_tables, "purchases")
    city_lookup = Lookup(purchases_df.groupBy("ville").count(), ["ville"])
    assert "Exchange" not in get_plan_operators(city_lookup.join_to(purchases_df))


def test_line_numbering_avoids_shuffle(spark, tmp_path):
    assert "Exchange" not in get_plan_operators(
        _read_numbered_lines(spark, write_text_files(tmp_path, week=["a", "b"]))
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
