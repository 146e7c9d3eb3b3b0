"""Tests for CLI usage messages, exit codes, and the job each command runs."""

import pytest

from tests.odd_rows import WATER_HEADER
from tests.support import (
    QUERIES,
    assert_rows_equal,
    at_risk,
    write_text_files,
    make_purchase,
    make_revision,
    make_purchase_line,
    read_output_lines,
    water,
    write_table,
)
from tillwater.cli import main
from tillwater.plans.sales.history import DailyTotals, PurchaseHistory
from tillwater.plans.water.revisions import RevisedPanel


@pytest.fixture
def inputs(tmp_path):
    """Write one small batch per input type and return the input and output paths by name."""
    tables = {
        "purchases": [make_purchase(), make_purchase()],
        "water_panel": [water()],
        "water_revisions": [
            make_revision(1, 5, at_risk()),
            make_revision(2, 5, at_risk(None)),
        ],
    }
    for name, rows in tables.items():
        write_table(tmp_path / name / "delivery.parquet", name, rows)
    write_text_files(tmp_path / "raw", week=[make_purchase_line("Hats", "2.5")])
    return {name: str(tmp_path / name) for name in [*tables, "raw", "out"]}


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["sales-total", "in"],
        ["query", "unknown", "tables"],
        ["daily-totals", "in", "out", "--batch", "-1"],
    ],
)
def test_invalid_arguments_print_usage_and_fail(arguments, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2
    assert "usage:" in capsys.readouterr().err


def test_exit_code_reports_success_or_failure(spark, tmp_path, capsys):
    paths = [
        write_text_files(tmp_path / "in", week=[make_purchase_line("Hats", "2.5")]),
        str(tmp_path / "out"),
    ]
    assert main(["sales-total", *paths]) == 0
    assert main(["sales-total", *paths]) == 1
    assert "already exists" in capsys.readouterr().err
    assert main(["sales-total", *paths, "--replace"]) == 0
    assert main(["sales-report", *paths]) == 0
    assert read_output_lines(paths[1]) == ["categorie,total_ventes", "Hats,2.5"]
    assert main(["sales-report", str(tmp_path / "absent"), paths[1]]) == 1


def test_water_readback_reads_water_report_output(spark, tmp_path, capsys):
    source = write_text_files(
        tmp_path / "in", file=[WATER_HEADER, "Aland,2001,4,100,60,20,20,800,4"]
    )
    assert main(["water-readback", str(tmp_path / "out")]) == 1
    assert main(["water-report", source, str(tmp_path / "out")]) == 0
    assert main(["water-readback", str(tmp_path / "out")]) == 0
    assert "Risk records by country" in capsys.readouterr().out


def test_risk_thresholds_are_configurable(spark, tmp_path, capsys):
    source = write_text_files(
        tmp_path / "in", file=[WATER_HEADER, "Aland,2001,4,100,60,20,20,800,4"]
    )
    assert (
        main(["water-report", source, str(tmp_path / "out"), "--rainfall-below", "800"])
        == 0
    )
    assert "pays_a_risque, 0 rows" in capsys.readouterr().out


def test_named_queries_read_archived_files(spark, tmp_path):
    source = write_text_files(
        tmp_path / "in",
        week=[make_purchase_line("Hats", "2.5"), make_purchase_line("Hats", "n/a")],
    )
    tables_dir = str(tmp_path / "tables")
    rejected_dir = str(tmp_path / "tables" / "rejected")
    assert main(["archive", source, f"{tables_dir}/purchase_lines.parquet"]) == 0
    query_args = ["query", "purchase_lines_quarantine", tables_dir]
    assert main([*query_args, "--output", tables_dir, "--replace"]) == 1
    assert main([*query_args, "--output", rejected_dir]) == 0
    rejected_df = spark.read.parquet(rejected_dir).select(
        "source_file", "line_no", "reason"
    )
    assert_rows_equal(rejected_df, [("week", 2, "bad_amount")])


def test_append_files_is_incremental_and_idempotent(spark, tmp_path, inputs):
    command = [
        "append-files",
        inputs["raw"],
        inputs["out"],
        "--start-from",
        inputs["purchases"],
    ]
    assert main(command) == 0
    write_text_files(
        tmp_path / "raw" / "other shop", week=[make_purchase_line("Hats", "4")]
    )
    assert [main(command), main(command)] == [0, 0]
    amounts_df = PurchaseHistory(spark, inputs["out"]).read().select("montant")
    assert_rows_equal(amounts_df, [(10.0,), (10.0,), (2.5,), (4.0,)])


def test_replayed_batch_id_is_applied_once(spark, inputs):
    totals_dir = f"{inputs['out']}/totals"
    panel_dir = f"{inputs['out']}/panel"
    revise_args = [
        "revise-panel",
        inputs["water_revisions"],
        inputs["water_panel"],
        panel_dir,
    ]
    for _ in range(2):
        assert (
            main(["daily-totals", inputs["purchases"], totals_dir, "--batch", "0"]) == 0
        )
        assert main([*revise_args, "--batch", "0"]) == 0
    assert_rows_equal(
        DailyTotals(spark, totals_dir).read().select("total_ventes"), [(20.0,)]
    )
    assert_rows_equal(
        RevisedPanel(spark, panel_dir).read().select("revision_id"), [(1,)]
    )
    assert_rows_equal(
        RevisedPanel(spark, panel_dir).quarantine.read().select("revision_id"), [(2,)]
    )


@pytest.mark.parametrize(
    ("command", "sources", "result"),
    [
        ("stream-sales-totals", ["raw"], "totals"),
        ("stream-hourly-sales", ["purchases"], "hourly"),
        ("stream-distinct-purchases", ["purchases"], "purchases"),
        ("stream-trading-sessions", ["purchases"], "sessions"),
        ("stream-risk-alerts", ["water_revisions", "water_panel"], "alerts"),
        ("stream-yearly-figures", ["water_revisions", "water_panel"], "yearly"),
    ],
)
def test_stream_commands_write_output_for_available_data(
    spark, inputs, command, sources, result
):
    assert main([command, *(inputs[source] for source in sources), inputs["out"]]) == 0
    assert spark.read.parquet(f"{inputs['out']}/{result}/batch=0").count() == 1


def test_named_query_writes_parquet_output(spark, odd_tables_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    assert (
        main(
            [
                "query",
                "water_risk_threshold_grid",
                odd_tables_dir,
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_dir).count() == 125


def test_list_prints_one_line_per_query(capsys):
    assert main(["list"]) == 0
    query_names = [line.split(":")[0] for line in capsys.readouterr().out.splitlines()]
    assert query_names == list(QUERIES)
