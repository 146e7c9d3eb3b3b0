"""Impute missing purchase categories so that their sales can be attributed.

The model is naive Bayes on the amount band and the month. Training is one aggregation.
Both features have low cardinality, so the most likely category is precomputed per combination and
prediction is a lookup join, regardless of the number of categories.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwater.functions.numbers import clamp
from tillwater.sources.tables import read_table
from tillwater.sources.workspace import checkpoint

HOLDOUT_START_DATE = dt.date(2024, 10, 1)

# Bands are about 22% wide; amounts below a cent or above a million are clamped to the outer bands.
_BANDS_PER_LOG_UNIT = 5
_LOWEST_BAND = -24
_HIGHEST_BAND = 70
_ANY_BAND, _ANY_MONTH = _LOWEST_BAND - 1, 0
# Pseudocount added to every month, which keeps a rare category from looking seasonal by chance.
_MONTH_SMOOTHING = 10.0


def _build_features() -> dict[str, Column]:
    """Build the amount band and month features.

    A refund gets the same band as the purchase it reverses. Zero and null amounts carry no signal
    and map to ``_ANY_BAND``.
    """
    band = clamp(
        F.log(F.abs("montant")) * _BANDS_PER_LOG_UNIT, _LOWEST_BAND, _HIGHEST_BAND
    )
    return {
        "band": F.coalesce(F.floor(band).cast("int"), F.lit(_ANY_BAND)),
        "month": F.coalesce(F.month("date_achat"), F.lit(_ANY_MONTH)),
    }


def fit_category_model(training_df: DataFrame) -> DataFrame:
    """Return the most likely category per amount band and month (at most 96 x 13 rows)."""
    n = F.col("n")
    band = F.col("band")
    month = F.col("month")
    month_cols = [f"month_{month_number}" for month_number in range(1, 13)]
    counts = (
        training_df.withColumns(_build_features())
        .groupBy("categorie", band, month)
        .count()
    )
    per_band = counts.groupBy("categorie", band).agg(
        F.sum("count").alias("n"),
        *(
            F.sum(F.when(month == month_number, F.col("count")).otherwise(0)).alias(
                name
            )
            for month_number, name in enumerate(month_cols, start=1)
        ),
    )
    any_band = F.struct(F.lit(_ANY_BAND).alias("band"), F.sum(n).alias("n"))
    bands = F.collect_list(F.when(band != _ANY_BAND, F.struct(band, n)))
    month_shares = (
        (F.sum(name) + _MONTH_SMOOTHING) / (F.sum(n) + 12 * _MONTH_SMOOTHING)
        for name in month_cols
    )
    per_category = per_band.groupBy("categorie").agg(
        F.array_append(bands, any_band).alias("bands"),
        F.array(F.lit(1.0), *month_shares).alias("month_shares"),
    )
    top_category = F.min(F.struct(-n * F.col("month_share"), "categorie"))["categorie"]
    return (
        per_category.select("categorie", "month_shares", F.inline("bands"))
        .select(
            "categorie",
            band,
            n,
            F.posexplode("month_shares").alias("month", "month_share"),
        )
        .groupBy(band, month)
        .agg(top_category.alias("likeliest"))
    )


def predict_categories(purchases: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_categorie``, falling back to the month alone for unseen amount bands."""
    model = checkpoint(model)
    month_fallback = model.filter(F.col("band") == _ANY_BAND).select(
        "month", F.col("likeliest").alias("likeliest_in_month")
    )
    prediction = F.coalesce("likeliest", "likeliest_in_month")
    return (
        purchases.withColumns(_build_features())
        .join(F.broadcast(model), ["band", "month"], "left")
        .join(F.broadcast(month_fallback), "month", "left")
        .select(*purchases.columns, prediction.alias("predicted_categorie"))
    )


def impute_categories(
    purchases: DataFrame, holdout_start: dt.date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict categories for unlabelled purchases and, to measure accuracy, for the holdout set."""
    is_labelled = F.isnotnull("categorie")
    is_holdout = F.col("date_achat") >= holdout_start
    model = fit_category_model(purchases.filter(is_labelled & ~is_holdout))
    predictions = predict_categories(purchases.filter(~is_labelled | is_holdout), model)
    return predictions.select("purchase_id", "categorie", "predicted_categorie")


def purchase_category_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return predicted categories for unlabelled purchases and those in the holdout period."""
    return impute_categories(read_table(spark, tables_dir, "purchases"))
