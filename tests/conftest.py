"""Shared fixtures, including the local Spark session and test data directories."""

import os

import pytest

from tests.odd_rows import make_edge_case_tables
from tests.support import write_tables
from tillwater.session import build_session, session_settings
from tillwater.sources.batch_tables import BatchFolders


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tillwater tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a zone with DST and a half-hour offset to expose time zone dependencies.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture
def as_if_huge(spark):
    """Force the large-input code paths on small data: many partitions, salting, no broadcast."""
    with session_settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.tillwater.broadcastBytes": "0",
            "spark.tillwater.rowsPerTask": "7",
            "spark.tillwater.denseUnknowns": "0",
        },
    ):
        yield


@pytest.fixture(params=["small", "huge"])
def either_method(request):
    """Run a test against both the small-input and large-input code paths."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture(scope="session")
def odd_tables_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_tables_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Simulate a job crash by failing a table's next commit after its rows are written."""

    def inject_failure(table_name: str = "") -> None:
        original_commit = BatchFolders._commit

        def fail_once(table: BatchFolders, *args) -> None:
            if not table.path.endswith(table_name):
                return original_commit(table, *args)
            monkeypatch.setattr(BatchFolders, "_commit", original_commit)
            raise InterruptedError("stopped before the commit")

        monkeypatch.setattr(BatchFolders, "_commit", fail_once)

    return inject_failure
