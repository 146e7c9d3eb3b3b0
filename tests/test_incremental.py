"""Tests that incremental loads are idempotent, restartable, and write only affected partitions."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    archive,
    assert_rows_equal,
    write_text_files,
    create_input_df,
    get_physical_plan,
    make_purchase,
    make_revision,
    water,
)
from tillwater.plans.sales.history import DailyTotals, PurchaseHistory
from tillwater.plans.water.revisions import RevisedPanel
from tillwater.schemas import PURCHASE_FILE_SCHEMA
from tillwater.session import session_settings
from tillwater.sources.batch_tables import (
    NULL_PARTITION_VALUE,
    AppendTable,
    Partitioning,
)
from tillwater.sources.delimited import read_new_files
from tillwater.sources.filesystem import Folder
from tillwater.sources.tables import create_small_df


def line(day: str, amount: float) -> str:
    return f"{day}\t10:00\tAville\tTea\t{amount}\tCard"


def get_data_file_mtimes(table_dir: Path, partition: str) -> dict[Path, float]:
    return {
        file: file.stat().st_mtime_ns for file in table_dir.rglob(f"{partition}/part-*")
    }


def test_history_loads_each_file_exactly_once_after_interruption(
    spark, tmp_path, stop_before_commit
):
    history = PurchaseHistory(spark, str(tmp_path))
    initial_rows = [
        make_purchase(montant=1.0),
        make_purchase(date_achat=dt.date(2024, 12, 5), montant=2.0),
    ]
    history.start_from(create_input_df(spark, "purchases", initial_rows))
    march_mtimes = get_data_file_mtimes(tmp_path, "month=2024-03-01")
    week_1 = [line("2025-01-02", 3), line("2024-12-30", 4)]
    week_2 = [line("unknown", 5)] * 2
    history.load(create_input_df(spark, "purchase_lines", archive(week_1=week_1)))

    both_weeks_df = create_input_df(
        spark, "purchase_lines", archive(week_1=week_1, week_2=week_2)
    )
    stop_before_commit()
    with pytest.raises(InterruptedError):
        history.load(both_weeks_df)
    assert history.read().count() == 4
    assert_rows_equal(history.loaded_files(), [("week_1",)])

    restarted = PurchaseHistory(spark, str(tmp_path))
    restarted.start_from(create_input_df(spark, "purchases", initial_rows))
    restarted.load(both_weeks_df)
    restarted.load(both_weeks_df)
    assert sorted(row.montant for row in restarted.read().collect()) == [
        1,
        2,
        3,
        4,
        5,
        5,
    ]
    assert_rows_equal(restarted.loaded_files(), [("week_1",), ("week_2",)])
    assert (
        march_mtimes
        and get_data_file_mtimes(tmp_path, "month=2024-03-01") == march_mtimes
    )
    assert len(get_data_file_mtimes(tmp_path, "month=2024-12-01")) == 2
    assert get_data_file_mtimes(tmp_path, f"month={NULL_PARTITION_VALUE}")


def test_history_writes_without_sort_or_shuffle(spark, tmp_path, monkeypatch):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_write = AppendTable._write
    writes = []

    def spy_write(table: AppendTable, batch_id: int, df, *partition_by: str) -> None:
        writes.append((get_physical_plan(df), int(df.sparkSession.conf.get(conf_key))))
        assert spark.conf.get(conf_key) == "0"
        original_write(table, batch_id, df, *partition_by)

    monkeypatch.setattr(AppendTable, "_write", spy_write)
    history = PurchaseHistory(spark, str(tmp_path))
    history.start_from(create_input_df(spark, "purchases", [make_purchase()] * 2))
    history.load(
        create_input_df(
            spark, "purchase_lines", archive(week=[line("2025-01-02", 3)] * 2)
        )
    )
    assert len(writes) == 2
    for plan, n_writers in writes:
        # Without concurrent writers, Spark would add a sort of its own.
        assert "Sort" not in plan and ") Exchange" not in plan and n_writers > 0


@pytest.mark.parametrize("open_files", ["0", "2", "64"])
def test_history_preserves_all_rows_for_any_open_file_limit(
    spark, tmp_path, open_files
):
    days = [None, *(dt.date(2024, month, 9) for month in (5, 1, 3, 2))]
    rows = [
        make_purchase(date_achat=day, categorie=category)
        for category in ("", None, None)
        for day in days
    ]
    initial_df = create_input_df(spark, "purchases", rows)
    history = PurchaseHistory(spark, str(tmp_path))
    with session_settings(spark, {"spark.tillwater.openFiles": open_files}):
        history.start_from(initial_df.coalesce(1))
        history.load(create_input_df(spark, "purchase_lines", archive(blank=["", " "])))
    assert_rows_equal(history.read(), initial_df.select(PURCHASE_FILE_SCHEMA.names))
    assert_rows_equal(history.loaded_files(), [("blank",)])
    assert [size.n_files for size in history.sizes().values()] == [1] * len(days)


def test_read_new_files_does_not_open_loaded_files(spark, tmp_path):
    # old.gz holds plain text despite its extension, so any attempt to read it would fail.
    input_dir = write_text_files(
        tmp_path, **{"old.gz": ["plain text"], "new week": ["a line"]}
    )
    loaded_files_df = create_small_df(spark, [["old.gz"]], "source_file string")
    [lines_df] = read_new_files(spark, input_dir, loaded_files_df)
    assert_rows_equal(lines_df, [("new week", "a line")])


def test_read_new_files_splits_input_into_batches(spark, tmp_path):
    input_dir = write_text_files(tmp_path, **{name: [name] for name in "abcdef"})
    batches = read_new_files(
        spark, input_dir, create_small_df(spark, [["b"]], "source_file string"), 2
    )
    file_names = [
        sorted(row.source_file for row in lines_df.collect()) for lines_df in batches
    ]
    assert file_names == [["a", "c"], ["d", "e"], ["f"]]


def test_daily_totals_skip_replayed_batches_and_round_once(
    spark, tmp_path, stop_before_commit
):
    old_day = dt.date(2023, 5, 1)
    first_df = create_input_df(
        spark,
        "purchases",
        [make_purchase(montant=0.004), make_purchase(date_achat=old_day)],
    )
    second_df = create_input_df(
        spark,
        "purchases",
        [make_purchase(montant=0.004), make_purchase(categorie="New")],
    )
    DailyTotals(spark, str(tmp_path)).add(0, first_df)
    original_mtimes = get_data_file_mtimes(tmp_path, "year=2023")
    stop_before_commit()
    with pytest.raises(InterruptedError):
        DailyTotals(spark, str(tmp_path)).add(1, second_df)

    totals = DailyTotals(spark, str(tmp_path))
    assert totals.read().count() == 2
    for batch_id, batch_df in [(0, first_df), (1, second_df), (1, second_df)]:
        totals.add(batch_id, batch_df)
    day = make_purchase()["date_achat"]
    assert_rows_equal(
        totals.read().drop("last_received_at"),
        [(day, "Tea", 2, 0.01), (day, "New", 1, 10.0), (old_day, "Tea", 1, 10.0)],
    )
    assert (
        original_mtimes
        and get_data_file_mtimes(tmp_path, "year=2023") == original_mtimes
    )


def test_out_of_order_batch_raises_instead_of_being_dropped(spark, tmp_path):
    totals = DailyTotals(spark, str(tmp_path))
    batch_df = create_input_df(spark, "purchases", [make_purchase()])
    totals.add(2, batch_df)
    with pytest.raises(ValueError, match="comes too late"):
        totals.add(1, batch_df)
    assert_rows_equal(totals.read().select("n_purchases"), [(1,)])


def test_late_arriving_revision_does_not_overwrite_newer_one(
    spark, tmp_path, stop_before_commit
):
    panel = RevisedPanel(spark, str(tmp_path))
    panel.start_from(
        create_input_df(
            spark, "water_panel", [water("A"), water("A"), *[water("B", 2001)] * 2]
        )
    )
    newer_df = create_input_df(
        spark,
        "water_revisions",
        [make_revision(1, 20, water("A", total_consumption=None))],
    )
    null_key_row = make_revision(4, 1, water(None))
    late_rows = [
        make_revision(2, 10, water("A")),
        make_revision(3, 1, water("C")),
        null_key_row,
        null_key_row,
    ]
    older_df = create_input_df(spark, "water_revisions", late_rows)

    panel.revise(0, newer_df)
    stop_before_commit()
    with pytest.raises(InterruptedError):
        panel.revise(1, older_df)
    for batch_id in (1, 1, 2):
        panel.revise(batch_id, older_df)
    for _ in range(2):
        panel.set_aside_keyless(1, older_df)

    assert_rows_equal(
        panel.read().select("country", "total_consumption", "revision_id"),
        [("A", None, 1), ("B", 10.0, None), ("B", 10.0, None), ("C", 10.0, 3)],
    )
    assert_rows_equal(panel.quarantine.read().select("revision_id"), [(4,)])


def test_revisions_are_deduplicated_by_key_and_compaction_drops_superseded_rows(
    spark, tmp_path
):
    panel = RevisedPanel(spark, str(tmp_path))
    panel.winners.fan_in = 2
    panel.start_from(
        create_input_df(spark, "water_panel", [water(f"C{n}") for n in range(500)])
    )
    for batch_id, countries in enumerate([["C1", "C1", "C2"], ["C1", "C3"], ["C4"]]):
        rows = [
            make_revision(10 * batch_id + n, 1, water(country))
            for n, country in enumerate(countries)
        ]
        panel.revise(batch_id, create_input_df(spark, "water_revisions", rows))

    rows_per_batch = [
        spark.read.parquet(str(batch_dir)).count()
        for batch_dir in sorted(tmp_path.glob("*/batch=*"))
    ]
    assert rows_per_batch == [500, 2, 2, 1 + 3]
    assert panel.winners.read().count() == 4
    revised_df = (
        panel.read().filter("revision_id IS NOT NULL").select("country", "revision_id")
    )
    assert_rows_equal(revised_df, [("C1", 10), ("C2", 2), ("C3", 11), ("C4", 20)])
    superseded = [
        Path(path).relative_to(tmp_path) for path in panel.winners.superseded_paths()
    ]
    assert superseded == [Path(f"winners/batch={n}/period=2010") for n in (0, 1)]


def test_table_with_many_batches_is_compacted_and_opens_without_directory_listing(
    spark, tmp_path, monkeypatch
):
    def open_table() -> AppendTable:
        return AppendTable(
            spark, str(tmp_path), "id long", Partitioning("odd", F.col("id") % 2)
        )

    monkeypatch.setattr(AppendTable, "fan_in", 2)
    for batch_id in range(16):
        open_table().append(
            batch_id, spark.range(2 * batch_id, 2 * batch_id + 2, numPartitions=1)
        )

    with monkeypatch.context() as patch:
        patch.delattr(Folder, "names")
        assert [len(folders) for folders in open_table().partitions().values()] == [
            2,
            2,
        ]
        assert_rows_equal(open_table().read(), [(n,) for n in range(32)])
    # Simulate the truncated file left by a job that crashes while updating the latest-batch pointer.
    Folder(spark, str(tmp_path)).write_text("_LATEST", "[1")
    assert open_table().last_batch() == 15
