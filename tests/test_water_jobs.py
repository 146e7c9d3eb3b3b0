"""Tests for the datasets and reports of the water jobs. The countries and values are synthetic."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.odd_rows import WATER_HEADER
from tests.support import (
    archive,
    assert_rows_equal,
    at_risk,
    write_text_files,
    create_input_df,
    make_revision,
    water,
    write_tables,
)
from tillwater.functions.risk import RiskRule
from tillwater.plans.water import adjusted, quality, report, revisions
from tillwater.session import session_settings
from tillwater.sources import delimited
from tillwater.sources.tables import create_small_df


def read_parquet_output(path) -> dict[str, list]:
    return pq.read_table(
        [str(part_file) for part_file in sorted(path.glob("part-*"))]
    ).to_pydict()


def test_report_writes_three_sorted_datasets_and_logs_invalid_headers(
    spark, tmp_path, capsys
):
    input_dir = write_text_files(
        tmp_path / "in",
        good=[
            WATER_HEADER,
            "B,2001,4,100,60,20,20,800,4",
            "A,2001,1,200,60,20,20,999.99,3.005",
        ],
        misnamed=[
            WATER_HEADER.replace("Household Water", "Household"),
            "A,,2,50,60,1,1,5,9",
        ],
    )
    output_dir = tmp_path / "out"
    report.store_datasets(
        create_input_df(spark, "water_panel", [at_risk("Stale", 1990)]), str(output_dir)
    )
    report.run_water_report(spark, input_dir, str(output_dir))

    assert read_parquet_output(output_dir / "top10_consommateurs.parquet") == {
        "Country": ["B", "A"],
        "MoyenneConsommation_BCM": [4.0, 1.5],
        "NombreAnnees": [1, 1],
    }
    assert read_parquet_output(output_dir / "evolution_annuelle.parquet") == {
        "Year": [None, 2001],
        "ConsommationTotale_BCM": [2.0, 5.0],
        "MoyennePerCapita_L_jour": [50.0, 150.0],
        "NombrePays": [1, 2],
    }
    assert read_parquet_output(output_dir / "pays_a_risque.parquet") == {
        "Country": ["A", "A", "B"],
        "Year": [None, 2001, 2001],
        "ConsommationTotale_BCM": [2.0, 1.0, 4.0],
        "DepressionNappes_%": [9.0, 3.01, 4.0],
        "UsageAgricole_%": [60.0, 60.0, 60.0],
        "Precipitation_mm": [5.0, 1000.0, 800.0],
    }
    stdout = capsys.readouterr().out
    assert "misnamed lacks: Household Water Use (%)\n" in stdout
    assert "good lacks" not in stdout
    assert "Rows read: 3\nColumns (9): country, report_year," in stdout
    assert "top10_consommateurs, 2 rows" in stdout


def test_report_skips_only_first_line_of_each_file_in_single_scan(
    spark, tmp_path, capsys, monkeypatch
):
    lines = [f"C{n},2001,4,100,60,20,20,800,4" for n in range(300)]
    input_dir = write_text_files(
        tmp_path / "in", blank=["", *lines[:2]], long=[WATER_HEADER, "", *lines[2:]]
    )
    original_store_datasets = report.store_datasets

    def truncate_input_and_store(*args):
        write_text_files(tmp_path / "in", blank=[], long=[])
        return original_store_datasets(*args)

    monkeypatch.setattr(report, "store_datasets", truncate_input_and_store)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2048"}):
        datasets = report.run_water_report(spark, input_dir, str(tmp_path / "out"))

    assert_rows_equal(
        datasets["pays_a_risque"].select("country"), [(f"C{n}",) for n in range(300)]
    )
    stdout = capsys.readouterr().out
    assert "Rows read: 300\n" in stdout
    assert (
        stdout.count("Header of")
        == stdout.count("Header of blank lacks: Country; Year")
        == 1
    )


def test_invalid_header_is_logged_once_when_file_is_split(spark, tmp_path, capsys):
    lines = [WATER_HEADER.replace("Year", "Yr"), *["A,2001,4,100,60,20,20,800,4"] * 9]
    tables_dir = write_tables(
        tmp_path, water_lines=archive(**{"odd/a b+c%-1.csv": lines})
    )
    with session_settings(spark, {"spark.tillwater.rowsPerTask": "2"}):
        report.water_report(spark, tables_dir)
    stdout_lines = capsys.readouterr().out.splitlines()
    assert [line for line in stdout_lines if "Header" in line] == [
        "Header of odd/a b+c%-1.csv lacks: Year"
    ]


def test_reads_line_with_millions_of_fields(spark, tmp_path):
    input_dir = write_text_files(
        tmp_path, wide=[WATER_HEADER, '"A,B",2001,4' + "," * (1 << 21)]
    )
    panel_df = delimited.read_water_files(spark, input_dir)
    assert_rows_equal(
        panel_df.select("country", "total_consumption", "rainfall"),
        [("A,B", 4.0, None)],
    )


def test_report_fails_on_missing_input_before_writing(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        report.run_water_report(spark, str(tmp_path / "absent"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_readback_fails_if_one_dataset_is_missing(spark, tmp_path):
    panel_df = create_input_df(spark, "water_panel", [water()])
    report.TOP_CONSUMERS.store(report.get_top_consumers(panel_df), str(tmp_path))
    report.EVOLUTION.store(report.yearly_evolution(panel_df), str(tmp_path))
    with pytest.raises(AnalysisException, match="pays_a_risque"):
        report.run_readback(spark, str(tmp_path))


def test_risk_requires_strictly_crossing_all_three_thresholds(spark):
    thresholds = {"groundwater_depletion": 3.0, "agri_use": 50.0, "rainfall": 1000.0}
    boundary_rows = [
        at_risk(name, **{name: value}) for name, value in thresholds.items()
    ]
    null_measure_rows = [at_risk("unknown", **{name: None}) for name in thresholds]
    panel_df = create_input_df(
        spark, "water_panel", [at_risk("risky"), *boundary_rows, *null_measure_rows]
    )

    assert_rows_equal(report.build_risk_list(panel_df).select("country"), [("risky",)])
    relaxed_rule_df = report.build_risk_list(
        panel_df, RiskRule(rainfall_below=1001)
    ).select("country")
    assert_rows_equal(relaxed_rule_df, [("risky",), ("rainfall",)])


def test_top_consumers_break_rounded_mean_ties_by_country(spark):
    means = {"Z": 5.0004, "Y": 5.0001, None: 5.0, "First": 9.0, "Silent": None}
    panel_df = create_input_df(
        spark, "water_panel", [water(c, total_consumption=m) for c, m in means.items()]
    )
    assert [row.country for row in report.get_top_consumers(panel_df, 3).collect()] == [
        "First",
        None,
        "Y",
    ]


def test_validation_writes_each_full_row_to_exactly_one_output(spark, tmp_path):
    valid_row = water("Clean")
    duplicate_row = water("Twice")
    invalid_row = water(None, 1900, rainfall=-1.0)
    panel_df = create_input_df(
        spark, "water_panel", [valid_row, duplicate_row, duplicate_row, invalid_row]
    )
    quality.validate_panel(panel_df, str(tmp_path / "clean"), str(tmp_path / "faulty"))

    assert pq.read_table(tmp_path / "clean").to_pylist() == [valid_row]
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "faulty")),
        [
            *[(*duplicate_row.values(), ["repeated_key"])] * 2,
            (
                *invalid_row.values(),
                ["missing_key", "year_out_of_range", "negative_measure"],
            ),
        ],
    )


def test_cleaned_top_consumers_normalize_names_and_deduplicate_years(spark):
    records = [
        *[("Aland", 2001, 2.0)] * 5,
        (" ALAND", 2002, 4.0),
        ("aland", 2003, -9.0),
    ]
    rows = [
        water(c, year, total_consumption=v)
        for c, year, v in [*records, ("B", 1900, 50.0)]
    ]
    cleaned_df = adjusted.get_cleaned_top_consumers(
        create_input_df(spark, "water_panel", rows)
    )
    assert_rows_equal(cleaned_df, [("aland", 3.0, 2)])


def test_cleaned_top_consumers_exclude_single_year_outlier(spark):
    consumption = {
        "Modest": 10.0,
        "Steady": 300.0,
        "Steady (code 7)": 300.0,
        "Old Name": 300.0,
    }
    rows = [
        water(c, year, total_consumption=v)
        for c, v in consumption.items()
        for year in range(2001, 2025)
    ]
    panel_df = create_input_df(
        spark, "water_panel", [*rows, water("modest", 2000, total_consumption=10_000.0)]
    )
    aliases_df = create_small_df(
        spark, [("OLD NAME", "Steady")], "name string, canonical_name string"
    )
    cleaned_df = adjusted.get_cleaned_top_consumers(panel_df, aliases=aliases_df)
    assert cleaned_df.collect() == [("steady", 300.0, 24), ("modest", 10.0, 24)]


def test_revised_extreme_value_does_not_affect_later_vintages(spark):
    rows = [water("A", total_consumption=1e30), water("B", total_consumption=0.25)]
    march_revision = {
        **make_revision(2, 1, water("B")),
        "issued_at": dt.datetime(2026, 3, 9),
    }
    revisions_df = create_input_df(
        spark, "water_revisions", [make_revision(1, 5, water("A")), march_revision]
    )
    vintages_df = revisions.compute_yearly_vintages(
        create_input_df(spark, "water_panel", rows), revisions_df
    )
    january = dt.date(2026, 1, 1)
    march = dt.date(2026, 3, 1)
    assert_rows_equal(
        vintages_df,
        [(2010, None, 0, 1e30), (2010, january, 1, 10.25), (2010, march, 1, 20.0)],
    )


def test_like_for_like_growth_excludes_newly_reporting_country(spark):
    rows = [
        water("A", 2001),
        water("A", 2002, total_consumption=11.0),
        water("B", 2002),
    ]
    growth_df = adjusted.compute_like_for_like_growth(
        create_input_df(spark, "water_panel", rows)
    )
    assert_rows_equal(growth_df, [(2002, 1, 11.0, 10.0, 0.1)])


def test_spike_detection_flags_sign_and_unit_errors_but_not_trend(spark):
    series = enumerate([8.0, -9.0, 10.0, 11_000.0, 16.0], start=2001)
    rows = [water("A", year, total_consumption=value) for year, value in series]
    spikes_df = adjusted.find_consumption_spikes(
        create_input_df(spark, "water_panel", rows)
    )
    assert_rows_equal(
        spikes_df.select("report_year", "ratio"), [(2002, -0.9), (2004, 1100.0)]
    )
