"""Change point detection on category sales: launches, withdrawals and sustained rises or falls."""

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwater.functions.nulls import all_not_null
from tillwater.functions.numbers import is_finite
from tillwater.operators.steps import ChangePointCriteria, detect_change_points
from tillwater.sources.tables import read_table


def _compute_robust_daily_sales(purchases: DataFrame) -> DataFrame:
    """Compute purchase count times geometric mean amount per category and day.

    This tracks both volume and price while staying robust to a single mistyped amount.
    """
    amount = F.when((F.col("montant") > 0) & is_finite("montant"), F.col("montant"))
    return (
        purchases.filter(all_not_null("categorie", "date_achat"))
        .groupBy("categorie", F.unix_date("date_achat").alias("day"))
        .agg(F.zeroifnull(F.count(amount) * F.exp(F.avg(F.log(amount)))).alias("value"))
    )


def _build_day_range(
    purchases: DataFrame, first_day: dt.date | None, last_day: dt.date | None
) -> np.ndarray:
    """Return every day in the period as days since the epoch, including days with no sales.

    By default the range runs from the earliest received date to the latest purchase date that is
    not after its own received date. Late-arriving records do not extend the trading period.
    """
    purchase_date = F.col("date_achat")
    received_date = F.col("received_at").cast("date")
    start = F.lit(first_day) if first_day else F.min(received_date)
    end = (
        F.lit(last_day)
        if last_day
        else F.max(F.when(purchase_date <= received_date, purchase_date))
    )
    start, end = purchases.agg(F.unix_date(start), F.unix_date(end)).first()
    return np.arange(0) if None in (start, end) else np.arange(start, end + 1)


def detect_level_shifts(
    purchases: DataFrame,
    criteria: ChangePointCriteria = ChangePointCriteria(),
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
) -> DataFrame:
    """Return one row per sustained level shift in a category's daily sales, ``up`` or ``down``.

    ``shift_date`` is the first day of the new level and ``ratio`` is the new level divided by the
    old one, adjusted for trend, seasonality, weekday and peak days. ``score`` is the strength of
    the evidence in standard deviations. A category with too few sales days to estimate a level
    gets one row with these columns null and ``direction`` set to ``too_sparse``.

    The period defaults to when purchases were received; dates outside it are treated as data entry
    errors. Pass ``first_day`` for backfilled history.
    """
    days = _build_day_range(purchases, first_day, last_day)
    ratio = F.col("ratio")
    direction = F.when(ratio > 1, "up").when(ratio <= 1, "down").otherwise("too_sparse")
    return detect_change_points(
        _compute_robust_daily_sales(purchases), "categorie", days, criteria
    ).select(
        "categorie",
        F.date_from_unix_date("day").alias("shift_date"),
        direction.alias("direction"),
        "ratio",
        "score",
    )


def sales_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the date and magnitude of each level shift in category sales."""
    return detect_level_shifts(read_table(spark, tables_dir, "purchases"))
