"""Relative price levels by city, controlling for category mix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwater.functions.nulls import all_not_null
from tillwater.functions.numbers import is_finite
from tillwater.operators.fixed_effects import fit_unit_effects
from tillwater.sources.tables import read_table


def fit_price_levels(purchases: DataFrame) -> DataFrame:
    """Fit log amount on city and category fixed effects; a level of 1.1 means 10% higher prices.

    Only cities connected through shared categories are comparable. Within each connected
    component, the levels have a purchase-weighted geometric mean of 1.
    """
    amount = F.col("montant")
    valid_purchases = purchases.filter(
        all_not_null("ville", "categorie") & (amount > 0) & is_finite(amount)
    )
    return fit_unit_effects(
        valid_purchases, "ville", "categorie", F.log(amount)
    ).select(
        "ville",
        F.col("n_rows").alias("n_purchases"),
        F.exp("effect").alias("price_level"),
    )


def city_price_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each city's price level, controlling for category mix."""
    return fit_price_levels(read_table(spark, tables_dir, "purchases"))
