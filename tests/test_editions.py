"""Tests for diffing a new edition of the water files against the loaded panel."""

from math import inf, nan

import pytest

from tests.odd_rows import WATER_HEADER
from tests.support import (
    assert_rows_equal,
    write_text_files,
    create_input_df,
    count_operator_output_rows,
    water,
    write_table,
)
from tillwater.cli import main
from tillwater.plans.water.editions import edition_changes


def make_water_row(
    country: str | None, consumption: float | None, rainfall: float = 1.0
) -> dict:
    return water(country, total_consumption=consumption, rainfall=rainfall)


def test_editions_are_compared_as_row_sets_and_value_sets(spark):
    old = [
        make_water_row("Same", None),
        make_water_row("Same", None),
        make_water_row("Gone", 1.0),
        make_water_row(None, 1.0),
    ]
    new = [
        make_water_row("Same", None),
        make_water_row("Fresh", 2.0),
        water("Undated", None),
    ]
    old += [
        make_water_row("Swapped", 1.0, 5.0),
        make_water_row("Swapped", 3.0, 6.0),
        make_water_row("Zero", 0.0),
    ]
    new += [
        make_water_row("Swapped", 1.0, 6.0),
        make_water_row("Swapped", 3.0, 5.0),
        make_water_row("Zero", -0.0),
    ]
    old += [make_water_row("Gap", 4.0)]
    new += [
        make_water_row("Gap", 4.0),
        make_water_row("Gap", 4.0),
        make_water_row("Gap", None, 2.0),
    ]
    changes_df = edition_changes(
        create_input_df(spark, "water_panel", old),
        create_input_df(spark, "water_panel", new),
    )
    assert_rows_equal(
        changes_df,
        [
            ("Gone", 2010, "dropped", 1, 0, 1.0, None, None),
            ("Fresh", 2010, "added", 0, 1, None, 2.0, None),
            ("Swapped", 2010, "restated", 2, 2, 2.0, 2.0, 0),
            ("Gap", 2010, "restated", 1, 2, 4.0, 4.0, 2),
        ],
    )


def test_only_duplicate_country_year_keys_are_expanded_into_sets(spark):
    old = [make_water_row(f"Land {index}", 1.0) for index in range(100)]
    new = [make_water_row(f"Land {index}", 2.0) for index in range(100)] + [
        make_water_row("Land 0", 3.0)
    ] * 2
    changes_df = edition_changes(
        create_input_df(spark, "water_panel", old),
        create_input_df(spark, "water_panel", new),
    )
    # Each of the four Land 0 rows is emitted once for the full row and once per measure.
    assert count_operator_output_rows("Expand", changes_df) == 4 * 8
    assert changes_df.count() == 100


@pytest.mark.parametrize(("old_copies", "new_copies"), [(1, 1), (2, 1), (1, 2)])
def test_special_values_compare_consistently_with_and_without_duplicates(
    spark, old_copies, new_copies
):
    value_pairs = {
        "Null": (None, None),
        "NaN": (nan, nan),
        "Zero": (0.0, -0.0),
        "Filled": (None, -0.0),
        "": (nan, inf),
    }
    old = [
        make_water_row(country, before) for country, (before, _) in value_pairs.items()
    ]
    new = [
        make_water_row(country, after) for country, (_, after) in value_pairs.items()
    ]
    old += [{"country": "Bare", "report_year": 2010}, make_water_row(None, 1.0)]
    new += [{"country": "Bare", "report_year": 2011}, water("Undated", None)]
    changes = edition_changes(
        create_input_df(spark, "water_panel", old * old_copies),
        create_input_df(spark, "water_panel", new * new_copies),
    ).collect()
    assert_rows_equal(
        changes,
        [
            ("Filled", 2010, "restated", 1, 1, None, 0.0, 1),
            ("", 2010, "restated", 1, 1, nan, inf, 1),
            ("Bare", 2010, "dropped", 1, 0, None, None, None),
            ("Bare", 2011, "added", 0, 1, None, None, None),
        ],
    )
    assert "-0.0" not in str(changes)


@pytest.fixture
def panel(tmp_path):
    path = tmp_path / "panel" / "part-0.parquet"
    write_table(path, "water_panel", [{"country": "Aland", "report_year": 2010}])
    return path


def test_rerun_overwrites_previous_output(spark, tmp_path, panel):
    def run_edition_changes(name: str, line: str):
        input_dir = write_text_files(tmp_path / name, water=[WATER_HEADER, line])
        output_dir = str(tmp_path / "out")
        assert main(["edition-changes", input_dir, str(panel.parent), output_dir]) == 0
        return spark.read.parquet(output_dir)

    restated_row = ("Aland", 2010, "restated", 1, 1, None, 7.5, 1)
    assert_rows_equal(
        run_edition_changes("first", '"Aland",2010, 7.5 ,n/a'), [restated_row]
    )
    assert_rows_equal(run_edition_changes("second", "Aland,2010,n/a"), [])


def test_output_cannot_overwrite_input_panel(spark, tmp_path, panel):
    input_dir = write_text_files(tmp_path / "new", water=[WATER_HEADER])
    original_bytes = panel.read_bytes()
    assert (
        main(["edition-changes", input_dir, str(panel.parent), str(panel.parent)]) == 1
    )
    assert panel.read_bytes() == original_bytes
