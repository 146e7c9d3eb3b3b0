"""Tests for resuming an interrupted pipeline from stage checkpoints."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal
from tillwater.llm.stage_results import StageCheckpointStore
from tillwater.sources.filesystem import Folder


def never():
    raise AssertionError("a finished stage was computed again")


def test_reuses_completed_stages_and_recomputes_uncommitted_stage(
    spark, tmp_path, monkeypatch
):
    def interrupt_commit(*_):
        raise InterruptedError("stopped before the record")

    initial_store = StageCheckpointStore(spark, str(tmp_path), "tables")
    numbers_df = initial_store.advance("numbers", lambda: spark.range(6))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move", interrupt_commit)
        initial_store.advance("even", lambda: numbers_df)

    resumed_store = StageCheckpointStore(spark, str(tmp_path), "tables/")
    numbers_df = resumed_store.advance("numbers", never)
    even_df = resumed_store.advance(
        "even", lambda: numbers_df.filter(F.col("id") % 2 == 0)
    )
    assert_rows_equal(even_df, [(0,), (2,), (4,)])
    assert resumed_store.advance("none", lambda: even_df.limit(0)).columns == ["id"]
    assert resumed_store.row_counts == {"numbers": 6, "even": 3, "none": 0}


def test_rejects_checkpoints_with_different_source_or_stage_order(spark, tmp_path):
    store = StageCheckpointStore(spark, str(tmp_path), "tables")
    for stage in ("first", "second"):
        store.advance(stage, lambda: spark.range(1))
    for source, stage in (("other tables", "first"), ("tables", "second")):
        with pytest.raises(ValueError, match="another input"):
            StageCheckpointStore(spark, str(tmp_path), source).advance(stage, never)
