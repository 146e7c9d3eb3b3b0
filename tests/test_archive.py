"""Tests for archiving and restoring raw files. The malformed lines are synthetic test data."""

import random

from tests.odd_rows import PURCHASE_LINES
from tests.support import (
    archive,
    assert_rows_equal,
    write_text_files,
    create_input_df,
    read_output_lines,
)
from tillwater.session import session_settings
from tillwater.sources.archive import archive_files, restore_files, restored_files
from tillwater.sources.filesystem import Folder


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path, either_method):
    files = {
        "long": [f"line {n}" if n % 7 else "" for n in range(3000)],
        "a b+c%.txt": ["x", "x"],
    }
    input_dir = write_text_files(tmp_path / "in box", **files)
    write_text_files(tmp_path / "in box" / "nested", long=PURCHASE_LINES)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        archived_rows = archive_files(spark, input_dir, str(tmp_path / "out")).collect()

    expected = archive(**files, **{"nested/long": PURCHASE_LINES})
    assert_rows_equal(
        [row[1:] for row in archived_rows], [line.values() for line in expected]
    )
    assert len({row.line_id for row in archived_rows}) == len(expected)


def test_archives_single_file_under_its_file_name(spark, tmp_path):
    write_text_files(tmp_path, week=["only"])
    archived_df = archive_files(spark, f"file://{tmp_path}/week", str(tmp_path / "out"))
    assert_rows_equal(archived_df.drop("line_id"), [("week", 1, "only")])


def test_restore_preserves_line_order(spark, tmp_path):
    rows = archive(week=PURCHASE_LINES)
    shuffled_df = create_input_df(
        spark, "purchase_lines", random.Random(2).sample(rows, len(rows))
    )
    with session_settings(spark, {"spark.tillwater.rowsPerTask": "8"}):
        assert (
            read_output_lines(restore_files(shuffled_df, str(tmp_path)))
            == PURCHASE_LINES
        )


def test_restore_writes_header_to_every_part_file(spark, tmp_path):
    raw_df = create_input_df(
        spark, "water_lines", archive(file=["header", "a", "b", "c"])
    )
    with session_settings(spark, {"spark.tillwater.rowsPerTask": "2"}):
        restored_dir = restore_files(raw_df, str(tmp_path), with_header=True)
    assert read_output_lines(restored_dir) == ["header", "a", "header", "b", "c"]


def test_temporary_restore_uses_checkpoint_dir_and_cleans_up(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    with restored_files(
        create_input_df(spark, "purchase_lines", archive(week=["a"]))
    ) as restored_dir:
        assert restored_dir.startswith(checkpoint_dir) and read_output_lines(
            restored_dir
        ) == ["a"]
    assert (
        Folder(spark, checkpoint_dir).exists()
        and not Folder(spark, restored_dir).exists()
    )
