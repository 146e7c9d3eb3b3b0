"""Check that streaming jobs match their batch results regardless of where they are restarted."""

import datetime as dt
import math
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.odd_rows import make_edge_case_tables
from tests.support import (
    SQL,
    assert_rows_equal,
    write_text_files,
    create_input_df,
    get_physical_plan,
    make_purchase,
    make_revision,
    run_sql,
    make_purchase_line,
    water,
    write_table,
)
from tillwater.plans.sales.totals import compute_category_totals
from tillwater.schemas import PURCHASE_FILE_SCHEMA, TABLE_SCHEMAS
from tillwater.session import session_settings
from tillwater.sources.batch_tables import AppendTable, BatchFolders, partition_by_month
from tillwater.sources.delimited import stream_lines
from tillwater.sources.tables import read_table, stream_parquet_with_schema
from tillwater.streaming.distinct_purchases import run_distinct_purchases
from tillwater.streaming.first_seen import read_candidate_matches
from tillwater.streaming.hourly_sales import run_hourly_sales
from tillwater.streaming.risk_alerts import run_risk_alerts
from tillwater.streaming.sales_totals import run_sales_totals
from tillwater.streaming.trading_sessions import run_trading_sessions
from tillwater.streaming.yearly_figures import ContributionStore, run_yearly_figures

JOBS = {
    "stream_hourly_sales": lambda stream_df, _, output_dir: run_hourly_sales(
        stream_df, output_dir
    ),
    "stream_city_trading_sessions": lambda stream_df, _, output_dir: run_trading_sessions(
        stream_df, output_dir
    ),
    "stream_purchases_deduplicate": lambda stream_df, _, output_dir: compute_category_totals(
        run_distinct_purchases(stream_df, output_dir)
    ),
    "stream_water_risk_alerts": run_risk_alerts,
    "stream_water_yearly_evolution": run_yearly_figures,
}


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a function that writes rows to a new input file and returns the source stream."""
    input_dir = tmp_path / "inbox"

    def add_file(table: str, rows: list[dict]):
        write_table(
            input_dir / f"{len(list(input_dir.glob('*')))}.parquet", table, rows
        )
        return spark.readStream.schema(TABLE_SCHEMAS[table]).parquet(str(input_dir))

    return add_file


@pytest.fixture
def stop_after_commit(monkeypatch):
    """Provide a function that fails the job after the next table commit, before it checkpoints."""

    def inject_failure() -> None:
        original_commit = BatchFolders._commit

        def fail_once(table: BatchFolders, *args) -> None:
            monkeypatch.setattr(BatchFolders, "_commit", original_commit)
            original_commit(table, *args)
            raise InterruptedError("stopped after the commit")

        monkeypatch.setattr(BatchFolders, "_commit", fail_once)

    return inject_failure


@pytest.mark.parametrize("name", JOBS)
def test_exactly_once_with_failures_before_and_after_commit(
    spark, tmp_path, odd_tables_dir, arrive, stop_before_commit, stop_after_commit, name
):
    if "water" in name:
        table = "water_revisions"
        rows = make_edge_case_tables()["water_revisions"]
    else:
        table = "purchases"
        rows = sorted(
            make_edge_case_tables()["purchases"], key=lambda row: row["received_at"]
        )
    panel_df = read_table(spark, odd_tables_dir, "water_panel")
    output_dir = str(tmp_path / "out")
    batch_size = len(rows) // 3

    JOBS[name](arrive(table, rows[:batch_size]), panel_df, output_dir)
    stream_df = arrive(table, rows[batch_size : 2 * batch_size])
    for inject_failure in (stop_before_commit, stop_after_commit):
        inject_failure()
        with pytest.raises(StreamingQueryException, match="stopped"):
            JOBS[name](stream_df, panel_df, output_dir)
    result_df = JOBS[name](arrive(table, rows[2 * batch_size :]), panel_df, output_dir)

    assert_rows_equal(result_df, run_sql(SQL[name], odd_tables_dir).fetchall())
    if name == "stream_hourly_sales":
        n_aggregated = sum(row.n_purchases for row in result_df.collect())
        assert n_aggregated + spark.read.parquet(
            f"{output_dir}/set_aside"
        ).count() == len(rows)


def test_sales_totals_publish_per_batch_and_resume_after_failure(
    spark, tmp_path, stop_after_commit
):
    def run_job(**files):
        input_dir = write_text_files(tmp_path / "inbox", **files)
        return run_sales_totals(
            stream_lines(spark, input_dir, 1), str(tmp_path / "out")
        )

    assert_rows_equal(
        run_job(a=[make_purchase_line("Deposit", "-0.125"), "short"]),
        [("Deposit", 1, -0.12)],
    )
    stop_after_commit()
    with pytest.raises(StreamingQueryException, match="stopped"):
        run_job(b=[make_purchase_line("Deposit", "-0.125")])
    assert_rows_equal(
        run_job(c=[make_purchase_line("", "2")]), [("Deposit", 2, -0.25), ("", 1, 2.0)]
    )


def test_late_or_invalid_event_times_are_quarantined_and_not_aggregated(
    spark, tmp_path, arrive
):
    event_time = dt.datetime(2024, 3, 4, 10, 0)
    day = dt.timedelta(days=1)
    second = dt.timedelta(seconds=1)
    first_batch = [
        make_purchase(received_at=event_time),
        make_purchase(received_at=event_time, date_achat=dt.date(2031, 1, 1)),
        make_purchase(received_at=event_time, heure="9:05"),
        make_purchase(received_at=event_time + day, date_achat=dt.date(2024, 3, 5)),
    ]
    late_batch = [
        make_purchase(received_at=event_time + day),
        make_purchase(received_at=event_time + day + second),
    ]
    for batch in (first_batch, late_batch):
        hourly_df = run_hourly_sales(arrive("purchases", batch), str(tmp_path / "out"))

    assert_rows_equal(
        hourly_df, [(event_time, "Tea", 2, 20.0), (event_time + day, "Tea", 1, 10.0)]
    )
    quarantined_rows = spark.read.parquet(str(tmp_path / "out" / "set_aside")).collect()
    assert Counter(row.fault for row in quarantined_rows) == {
        "future_dated": 1,
        "untimed": 1,
        "late": 1,
    }


def test_deduplicates_on_low_and_high_volume_dates(spark, tmp_path, arrive):
    high_volume_rows = [make_purchase(montant=amount) for amount in range(20)]
    low_volume_rows = [
        make_purchase(date_achat=dt.date(2024, 3, 1)),
        make_purchase(date_achat=None),
    ]
    with session_settings(spark, {"spark.tillwater.broadcastBytes": "200"}):
        for batch in (
            high_volume_rows[:15] + low_volume_rows,
            high_volume_rows[5:] + low_volume_rows,
        ):
            deduplicated_df = run_distinct_purchases(
                arrive("purchases", batch), str(tmp_path / "out")
            )
    assert deduplicated_df.count() == deduplicated_df.distinct().count() == 22


def test_late_purchase_merges_two_stored_sessions(spark, tmp_path, arrive):
    def sessionize(*times):
        stream_df = arrive("purchases", [make_purchase(heure=time) for time in times])
        sessions = run_trading_sessions(stream_df, str(tmp_path / "out")).collect()
        return sorted(
            (f"{s.first_at:%H:%M}", f"{s.last_at:%H:%M}", s.n_purchases)
            for s in sessions
        )

    assert len(sessionize("08:00", "12:00", "14:01")) == 3
    assert sessionize("10:00") == [("08:00", "12:00", 3), ("14:01", "14:01", 1)]


def test_sessions_match_batch_result_when_files_arrive_out_of_order(
    spark, tmp_path, arrive, odd_tables_dir
):
    rows = sorted(
        make_edge_case_tables()["purchases"],
        key=lambda row: row["received_at"],
        reverse=True,
    )
    for batch in (rows[:200:2], rows[200::2], rows[201::2], rows[1:200:2]):
        sessions_df = run_trading_sessions(
            arrive("purchases", batch), str(tmp_path / "out")
        )
    assert_rows_equal(
        sessions_df,
        run_sql(SQL["stream_city_trading_sessions"], odd_tables_dir).fetchall(),
    )


def test_batch_rewrites_only_sessions_it_could_extend(spark, tmp_path, arrive):
    for days in ([1, 5, 9], [13]):
        stream_df = arrive(
            "purchases",
            [make_purchase(date_achat=dt.date(2024, 3, day)) for day in days],
        )
        sessions_df = run_trading_sessions(stream_df, str(tmp_path / "out"))
    assert sessions_df.count() == 4
    assert spark.read.parquet(str(tmp_path / "out/sessions/batch=1")).count() == 2


@pytest.mark.parametrize(
    ("files_per_batch", "newest_first"), [(1000, False), (1, False), (1, True)]
)
def test_hourly_sales_are_independent_of_batch_size_and_file_order(
    spark, tmp_path, odd_tables_dir, stop_after_commit, files_per_batch, newest_first
):
    rows = sorted(
        make_edge_case_tables()["purchases"], key=lambda row: row["received_at"]
    )
    for file_index in range(3):
        path = tmp_path / "inbox" / f"{file_index}.parquet"
        write_table(
            path,
            "purchases",
            rows[file_index * len(rows) // 3 : (file_index + 1) * len(rows) // 3],
        )
        mtime = path.stat().st_mtime + (-60 if newest_first else 60) * file_index
        os.utime(path, (mtime, mtime))
    stream_df = stream_parquet_with_schema(
        spark, str(tmp_path / "inbox"), "purchases", files_per_batch
    )

    stop_after_commit()
    with pytest.raises(StreamingQueryException, match="stopped"):
        run_hourly_sales(stream_df, str(tmp_path / "out"))
    hourly_df = run_hourly_sales(stream_df, str(tmp_path / "out"))
    assert_rows_equal(
        hourly_df, run_sql(SQL["stream_hourly_sales"], odd_tables_dir).fetchall()
    )


def test_candidate_matches_use_single_scan_filtered_to_batch_dates(spark, tmp_path):
    def create_purchases_df(*days: tuple[int, int]):
        rows = [
            make_purchase(date_achat=dt.date(2024, *day), montant=n)
            for n, day in enumerate(days)
        ]
        return (
            create_input_df(spark, "purchases", rows)
            .select(PURCHASE_FILE_SCHEMA.names)
            .coalesce(1)
        )

    partitioning = partition_by_month(F.col("date_achat"))
    table = AppendTable(
        spark, str(tmp_path), PURCHASE_FILE_SCHEMA, partitioning, sort_by=["date_achat"]
    )
    skewed_days = [(3, 1), *[(3, 9)] * 9]
    table.append(0, create_purchases_df(*skewed_days, (3, 5), (4, 1)))
    with session_settings(spark, {"spark.tillwater.broadcastBytes": "200"}):
        matches_df = read_candidate_matches(
            table, create_purchases_df(*skewed_days), "date_achat"
        )

    [pushed_filters] = re.findall(r"PushedFilters: (.*)", get_physical_plan(matches_df))
    assert "In(date_achat, [2024-03-01,2024-03-09])" in pushed_filters
    [march_file] = matches_df.inputFiles()
    days = pq.read_table(march_file, columns=["date_achat"])["date_achat"].to_pylist()
    assert (matches_df.count(), len(days), days) == (10, 11, sorted(days))


def test_contribution_store_prunes_to_batch_years_and_buckets(spark, tmp_path):
    rows = [water(country, year) for country in "ABCDEF" for year in (2010, 2011)]
    store = ContributionStore(
        create_input_df(spark, "water_panel", rows), str(tmp_path)
    )
    store.append(0, store.original)
    candidates_df = store.around(
        store.original.filter("country = 'B' AND report_year = 2011")
    )

    [pushed_filters] = re.findall(
        r"PushedFilters: (.*)", get_physical_plan(candidates_df)
    )
    assert "EqualTo(bucket," in pushed_filters
    assert all("year=2011" in path for path in candidates_df.inputFiles())
    assert_rows_equal(candidates_df.select("country", "report_year"), [("B", 2011)])


def test_contribution_store_compaction_keeps_only_latest_version(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ContributionStore, "fan_in", 2)
    for revision_id, day in enumerate([5, 9, 1]):
        revision = make_revision(
            revision_id, day, water("A", total_consumption=float(day))
        )
        write_table(
            tmp_path / "inbox" / f"{revision_id}.parquet", "water_revisions", [revision]
        )
    stream_df = stream_parquet_with_schema(
        spark, str(tmp_path / "inbox"), "water_revisions", 1
    )
    panel_df = create_input_df(spark, "water_panel", [water("A"), water("B")])

    assert_rows_equal(
        run_yearly_figures(stream_df, panel_df, str(tmp_path / "out")),
        [(2010, 19.0, 200.0, 2)],
    )
    assert (
        ContributionStore(panel_df, str(tmp_path / "out" / "ledger")).read().count()
        == 4
    )


@pytest.mark.parametrize("absurd", [1e30, math.inf, math.nan])
def test_extreme_value_does_not_affect_totals_after_revision(
    spark, tmp_path, arrive, absurd
):
    rows = [water("A", total_consumption=absurd), water("B", total_consumption=0.25)]
    panel_df = create_input_df(spark, "water_panel", [*rows, water("A", 2011)])
    null_measures_row = water("A", 2011, total_consumption=None, per_capita=None)
    stream_df = arrive(
        "water_revisions",
        [make_revision(1, 1, water("A")), make_revision(2, 1, null_measures_row)],
    )
    yearly_df = run_yearly_figures(stream_df, panel_df, str(tmp_path / "out"))
    assert_rows_equal(yearly_df, [(2010, 10.25, 200.0, 2), (2011, None, None, 1)])


def test_limits_state_partitions_without_changing_session_config(
    spark, tmp_path, monkeypatch
):
    lines_df = stream_lines(
        spark,
        write_text_files(tmp_path / "inbox", week=[make_purchase_line("Hats", "1")]),
        1,
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        with monkeypatch.context() as patch:
            patch.setattr(
                spark.conf, "set", lambda key, _: pytest.fail(f"{key} was changed")
            )
            assert_rows_equal(
                run_sales_totals(lines_df, str(tmp_path / "out")), [("Hats", 1, 1.0)]
            )
        assert spark.conf.get("spark.sql.shuffle.partitions") == "2000"
    assert len(list(tmp_path.glob("out/progress/totals/state/0/[0-9]*"))) == 8
