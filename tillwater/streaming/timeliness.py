"""Derive each purchase's event time and check that it arrived within the allowed delay."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwater.functions.dates import time_since, wall_clock_minute
from tillwater.operators.projection import with_columns_no_pushdown

ALLOWED_DELAY_HOURS = 24


def with_timeliness(purchases: DataFrame) -> DataFrame:
    """Add ``minute`` (the purchase's wall-clock minute) and ``fault`` (the rejection reason).

    ``fault`` is ``untimed``, ``future_dated`` or ``late``, or null for an on-time purchase. It
    depends only on the row itself, so batch size and file order cannot affect it.
    """
    event_time_df = purchases.withColumn(
        "minute", wall_clock_minute(F.col("date_achat"), F.col("heure"))
    )
    event_time_df = with_columns_no_pushdown(
        event_time_df, delay=time_since(F.col("minute"), F.col("received_at"))
    )
    delay = F.col("delay")
    rejection_reason = (
        F.when(delay.isNull(), "untimed")
        .when(delay < dt.timedelta(0), "future_dated")
        .when(delay > dt.timedelta(hours=ALLOWED_DELAY_HOURS), "late")
    )
    return event_time_df.withColumn("fault", rejection_reason).drop("delay")


def filter_on_time_purchases(purchases: DataFrame) -> DataFrame:
    """Return the purchases received within the allowed delay, with their ``minute``."""
    return with_timeliness(purchases).filter(F.isnull("fault")).drop("fault")


def filter_rejected_purchases(purchases: DataFrame) -> DataFrame:
    """Return the purchases that fail the timeliness check, with the reason in ``fault``."""
    return with_timeliness(purchases).filter(F.isnotnull("fault")).drop("minute")
