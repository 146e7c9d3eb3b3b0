"""Check that query results can be recomputed after executor loss."""

import pytest

from tests.support import QUERIES, assert_rows_equal


def simulate_executor_loss(spark) -> None:
    """Drop all shuffle output and cached blocks, as happens when executors are lost."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


@pytest.mark.parametrize(
    "name", ["sales_total_strict", "purchase_amount_outliers", "water_revision_history"]
)
def test_result_is_recomputed_from_shared_storage(
    spark, odd_tables_dir, as_if_huge, name
):
    result_df = QUERIES[name](spark, odd_tables_dir)
    expected = result_df.collect()
    simulate_executor_loss(spark)
    assert expected
    assert_rows_equal(result_df, expected)
