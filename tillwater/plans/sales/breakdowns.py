"""Sales breakdowns by city, category, payment method, month and hour.

Every job first reduces the purchases to its own grain with one partial aggregation, so a skewed
city or category key does not affect the later stages.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwater.functions.dates import minute_of_day, month_start
from tillwater.functions.nulls import all_not_null
from tillwater.functions.numbers import rounded_total, sum_amounts
from tillwater.operators.joins import Lookup
from tillwater.operators.ordering import with_window_columns, top_n_per_group
from tillwater.sources.tables import read_table
from tillwater.sources.workspace import checkpoint

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)


def rank_cities(purchases: DataFrame) -> DataFrame:
    """Rank cities by descending sales, with mean purchase amount and cumulative share of sales."""
    city_totals = purchases.groupBy("ville").agg(
        F.count("*").alias("n_purchases"),
        rounded_total("montant").alias("total_ventes"),
        F.avg("montant").alias("mean_montant"),
    )
    # Whole cents sum without rounding error, so the cumulative share ends at exactly 1.
    cents = F.rint(F.col("total_ventes") * 100)
    ranked = with_window_columns(
        city_totals,
        keys=[],
        order=[F.desc_nulls_last("total_ventes"), "ville"],
        running={"sales_rank": F.lit(1), "cents_so_far": cents},
        total={"all_cents": cents},
    )
    share = F.try_divide("cents_so_far", "all_cents")
    return ranked.select(
        *city_totals.columns, "sales_rank", share.alias("cumulative_share")
    )


def build_sales_cube(purchases: DataFrame) -> DataFrame:
    """Aggregate sales by month, category and payment method, with all subtotals.

    ``rolled_up`` is the grouping ID bitmask: 4 for month, 2 for category and 1 for payment method.
    The cube expands its input eightfold, so purchases are pre-aggregated to the finest grain.
    """
    dimensions = ["month_start", "categorie", "paiement"]
    base_totals = (
        purchases.withColumn("month_start", month_start("date_achat"))
        .groupBy(dimensions)
        .agg(F.count("*").alias("n_purchases"), sum_amounts("montant").alias("montant"))
    )
    cube = base_totals.cube(dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("n_purchases").alias("n_purchases"),
        rounded_total("montant").alias("total_ventes"),
    )
    return cube.select("rolled_up", *dimensions, "n_purchases", "total_ventes")


def top_categories_per_city(purchases: DataFrame, limit: int = 3) -> DataFrame:
    """Return each city's best-selling categories.

    ``lift`` is the category's share of the city's purchases divided by its share of all purchases.
    """
    city_category_totals = checkpoint(
        purchases.filter(all_not_null("ville", "categorie", "montant"))
        .groupBy("ville", "categorie")
        .agg(
            F.count("*").alias("n_purchases"),
            rounded_total("montant").alias("total_ventes"),
        )
    )
    n_purchases = F.sum("n_purchases")
    category_counts = city_category_totals.groupBy("categorie").agg(
        n_purchases.alias("n_in_category")
    )
    category_lookup = Lookup(category_counts, ["categorie"])
    n_overall = category_lookup.rows.agg(F.sum("n_in_category")).first()[0]
    top_categories = top_n_per_group(
        city_category_totals,
        ["ville"],
        [F.desc("total_ventes"), "categorie"],
        limit,
        "category_rank",
    )
    top_categories = top_categories.join(
        city_category_totals.groupBy("ville").agg(n_purchases.alias("n_in_city")),
        "ville",
    )
    lift = (F.col("n_purchases") / F.col("n_in_city")) / (
        F.col("n_in_category") / n_overall
    )
    return category_lookup.join_to(top_categories).select(
        "ville",
        "category_rank",
        "categorie",
        "n_purchases",
        "total_ventes",
        lift.alias("lift"),
    )


def compute_payment_mix(purchases: DataFrame) -> DataFrame:
    """Compute purchase count, sales and share per city and payment method; flag the most used."""
    payment_totals = purchases.groupBy("ville", "paiement").agg(
        F.count("*").alias("n_purchases"),
        rounded_total("montant").alias("total_ventes"),
    )
    rank_window = Window.partitionBy("ville").orderBy(F.desc("n_purchases"), "paiement")
    city_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return payment_totals.withColumns(
        {
            "purchase_share": F.col("n_purchases")
            / F.sum("n_purchases").over(city_window),
            "is_main": F.row_number().over(rank_window) == 1,
        }
    )


def pivot_hourly_sales_by_weekday(purchases: DataFrame) -> DataFrame:
    """Pivot sales per category and hour into one column per weekday, dropping malformed times."""
    hour = F.floor(minute_of_day(F.col("heure")) / 60).cast("int")
    hourly_totals = (
        purchases.filter(all_not_null("date_achat", "montant"))
        .groupBy(
            "categorie",
            hour.alias("hour_of_day"),
            F.weekday("date_achat").alias("weekday"),
        )
        .agg(rounded_total("montant").alias("total"))
        .filter(F.col("hour_of_day").isNotNull())
    )
    return hourly_totals.groupBy("categorie", "hour_of_day").agg(
        *(
            F.sum(
                F.when(F.col("weekday") == index, F.col("total")).otherwise(0.0)
            ).alias(name)
            for index, name in enumerate(WEEKDAYS)
        )
    )


def sales_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all cities ranked by sales, with the cumulative share of sales."""
    return rank_cities(read_table(spark, tables_dir, "purchases"))


def sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return sales by month, category and payment method, with subtotals and the grand total."""
    return build_sales_cube(read_table(spark, tables_dir, "purchases"))


def sales_top_categories_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each city's three best-selling categories and their lift over the overall share."""
    return top_categories_per_city(read_table(spark, tables_dir, "purchases"))


def sales_payment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the payment method breakdown for each city."""
    return compute_payment_mix(read_table(spark, tables_dir, "purchases"))


def sales_by_hour_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each category's sales by hour of day and weekday."""
    return pivot_hourly_sales_by_weekday(read_table(spark, tables_dir, "purchases"))
