"""Four-week forecast of daily sales per category, reported alongside the actuals.

forecast = recent purchases per day x seasonal factor x typical amount x weekday factor

The model uses purchase counts rather than sums wherever possible, since counts are robust to
mistyped amounts. All terms are aggregated from one row per category and day.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwater.functions.nulls import all_not_null
from tillwater.functions.numbers import rounded_total
from tillwater.sources.tables import read_table

TRAINING_START = dt.date(2023, 1, 1)
TRAINING_END = dt.date(2024, 12, 3)
HORIZON_DAYS = 28

# Whole weeks, so that every window contains each weekday equally often.
_RECENT_DAYS, _YEAR_DAYS = 28, 364
# Pseudocounts that shrink a factor towards 1 when it has few observations.
_SEASON_SMOOTHING, _WEEKDAY_SMOOTHING = 100.0, 5.0
_MAX_VALID_AMOUNT = 1e15


def forecast_sales(
    purchases: DataFrame,
    start: dt.date = TRAINING_START,
    end: dt.date = TRAINING_END,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Train on ``start`` to ``end``; return ``actual`` and ``forecast`` for each horizon day."""
    valid_amount = F.when(F.abs("montant") < _MAX_VALID_AMOUNT, F.col("montant"))
    daily_sales = (
        purchases.filter(all_not_null("categorie", "montant"))
        .filter(F.col("date_achat").between(start, end + dt.timedelta(horizon_days)))
        .groupBy("categorie", "date_achat")
        .agg(
            F.count("*").alias("n"),
            F.avg(valid_amount).alias("mean_amount"),
            rounded_total("montant").alias("total"),
        )
    )
    day_offset = F.datediff("date_achat", F.lit(end))
    is_training = day_offset <= 0

    def count_training_purchases(condition: Column) -> Column:
        return F.sum(F.when(is_training & condition, F.col("n")).otherwise(0))

    def compute_daily_rate(end_offset: int, n_days: int) -> Column:
        return (
            count_training_purchases(
                day_offset.between(end_offset - n_days + 1, end_offset)
            )
            / n_days
        )

    # The seasonal factor is the change over the same weeks a year earlier, given enough history.
    last_year_base_rate = compute_daily_rate(-_YEAR_DAYS, _RECENT_DAYS)
    last_year_horizon_rate = compute_daily_rate(horizon_days - _YEAR_DAYS, horizon_days)
    prior = _SEASON_SMOOTHING / _RECENT_DAYS
    has_history = F.min(day_offset) <= -_YEAR_DAYS - _RECENT_DAYS + 1
    seasonal_factor = F.when(
        has_history, (last_year_horizon_rate + prior) / (last_year_base_rate + prior)
    ).otherwise(1.0)

    in_trailing_year = is_training & (day_offset > -_YEAR_DAYS)
    typical_amount = F.zeroifnull(
        F.median(F.when(in_trailing_year, F.col("mean_amount")))
    )
    weekday_factors = (
        (
            count_training_purchases(F.weekday("date_achat") == weekday)
            + _WEEKDAY_SMOOTHING
        )
        / (count_training_purchases(is_training) / 7 + _WEEKDAY_SMOOTHING)
        for weekday in range(7)
    )
    actuals = F.collect_list(F.when(~is_training, F.struct("date_achat", "total")))
    models = daily_sales.groupBy("categorie").agg(
        F.bool_or(is_training).alias("is_trained"),
        (compute_daily_rate(0, _RECENT_DAYS) * seasonal_factor * typical_amount).alias(
            "level"
        ),
        F.array(*weekday_factors).alias("weekday_factors"),
        F.map_from_entries(actuals).alias("outcomes"),
    )

    horizon = F.sequence(
        F.date_add(F.lit(end), 1), F.date_add(F.lit(end), horizon_days)
    )
    return (
        models.filter("is_trained")
        .withColumn("date_achat", F.explode(horizon))
        .select(
            "categorie",
            "date_achat",
            F.zeroifnull(F.try_element_at("outcomes", "date_achat")).alias("actual"),
            (F.col("level") * F.get("weekday_factors", F.weekday("date_achat"))).alias(
                "forecast"
            ),
        )
    )


def sales_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return forecast and actual daily sales per category for the last four weeks of 2024."""
    return forecast_sales(read_table(spark, tables_dir, "purchases"))
