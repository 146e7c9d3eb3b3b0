"""Tests that compaction merges purchase history files without changing any rows."""

import datetime as dt
from pathlib import Path

import pytest

from tests.support import assert_rows_equal, create_input_df, make_purchase, run_sql
from tillwater.cli import main
from tillwater.plans.sales.history import PurchaseHistory, purchases_compact
from tillwater.plans.sales.history_sql import SALES_PER_MONTH
from tillwater.schemas import PURCHASES_SCHEMA
from tillwater.sources.batch_tables import NULL_PARTITION_VALUE
from tillwater.sources.filesystem import TemporaryFolder

MARCH, MAY = "2024-03-01", "2024-05-01"


@pytest.fixture
def history(spark, tmp_path):
    """Load three batches that each add a file to the March and null partitions; one also to May."""
    table = PurchaseHistory(spark, str(tmp_path), PURCHASES_SCHEMA)
    base_rows = [make_purchase(), make_purchase(), make_purchase(date_achat=None)]
    may_row = make_purchase(date_achat=dt.date(2024, 5, 2))
    for index, rows in enumerate([base_rows, [*base_rows, may_row], base_rows]):
        table.add(
            f"load-{index}", create_input_df(spark, "purchases", rows).coalesce(1)
        )
    return table


def count_files_per_month(history: PurchaseHistory) -> dict[str, int]:
    return {month: size.n_files for month, size in history.sizes().items()}


def test_interrupted_compaction_allows_retry_and_later_loads(
    spark, history, stop_before_commit
):
    rows = history.read().collect()
    files = set(history.read().inputFiles())
    stop_before_commit()
    with pytest.raises(InterruptedError):
        history.compact()
    assert set(history.read().inputFiles()) == files
    assert history.superseded_paths() == []

    assert history.compact() == 2
    assert history.compact() == 0
    assert_rows_equal(history.read(), rows)
    assert count_files_per_month(history) == {MARCH: 1, MAY: 1, NULL_PARTITION_VALUE: 1}
    (unchanged_file,) = files & set(history.read().inputFiles())
    assert MAY in unchanged_file and len(history.superseded_paths()) == 6

    for load_id in ("load-0", "load-3"):
        history.add(load_id, create_input_df(spark, "purchases", [make_purchase()]))
    assert history.read().count() == len(rows) + 1


def test_compact_command_preserves_all_columns_and_deletes_no_files(
    history, tmp_path, capsys
):
    rows = history.read().collect()
    files = set(tmp_path.rglob("part-*"))
    assert main(["compact-history", str(tmp_path)]) == 0
    assert capsys.readouterr().out.count("Superseded") == 6
    assert_rows_equal(history.read(), rows)
    assert files < set(tmp_path.rglob("part-*"))
    assert main(["compact-history", str(tmp_path), "--target-bytes", "0"]) == 1
    assert main(["compact-history", str(tmp_path / "mistyped")]) == 1


def test_large_partition_of_identical_rows_is_split_evenly_by_target_size(
    spark, tmp_path
):
    history = PurchaseHistory(spark, str(tmp_path))
    history.start_from(
        create_input_df(spark, "purchases", [make_purchase()] * 900).repartition(9)
    )
    history.compact(history.sizes()[MARCH].n_bytes // 3 + 1)
    rows_per_file = history.read().groupBy("_metadata.file_path").count().collect()
    assert len(rows_per_file) == 3 and sum(n_rows for _, n_rows in rows_per_file) == 900
    assert all(200 < n_rows < 400 for _, n_rows in rows_per_file)


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables_dir"])
def test_compact_query_preserves_totals_and_leaves_one_file_per_month(
    request, spark, tables
):
    tables_dir = request.getfixturevalue(tables)
    result_df = purchases_compact(spark, tables_dir)
    months = result_df.collect()
    assert_rows_equal(
        [month[:3] for month in months], run_sql(SALES_PER_MONTH, tables_dir).fetchall()
    )
    assert {month.files_after for month in months} == {1}
    assert max(month.files_before for month in months) > 1
    table_path = Path(result_df.inputFiles()[0].removeprefix("file:")).parents[2]
    assert len(list(table_path.rglob("month=*/part-*"))) == len(months)


def test_temporary_folder_refuses_to_delete_outside_paths(spark, tmp_path):
    (tmp_path / "kept").mkdir()
    with TemporaryFolder(spark, str(tmp_path), "own") as folder:
        for path in (
            str(tmp_path / "kept"),
            f"{folder.path}/../kept",
            f"{folder.path}-other",
        ):
            with pytest.raises(ValueError):
                folder.discard(path)
    assert (tmp_path / "kept").exists()
