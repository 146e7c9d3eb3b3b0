"""Nearest-neighbour search and clustering of countries by water profile."""

from pyspark.sql import DataFrame, SparkSession

from tillwater.functions.nulls import all_not_null
from tillwater.functions.numbers import mean_of
from tillwater.operators.kmeans import kmeans
from tillwater.operators.moments import filter_finite_rows, standardise
from tillwater.operators.neighbours import find_nearest_neighbours
from tillwater.sources.tables import read_table
from tillwater.sources.workspace import checkpoint

PROFILE_COLUMNS = ["per_capita", "agri_use", "rainfall", "groundwater_depletion"]


def build_country_profiles(panel: DataFrame) -> DataFrame:
    """Average four measures per country and standardise across the countries that have all four."""
    means = (
        panel.filter(all_not_null("country"))
        .groupBy("country")
        .agg(*(mean_of(measure).alias(measure) for measure in PROFILE_COLUMNS))
    )
    return standardise(
        checkpoint(filter_finite_rows(means, PROFILE_COLUMNS)), PROFILE_COLUMNS
    )


def find_similar_countries(panel: DataFrame, n_peers: int = 5) -> DataFrame:
    """Find each country's exact nearest neighbours by Euclidean distance between profiles."""
    return find_nearest_neighbours(
        build_country_profiles(panel), "country", PROFILE_COLUMNS, n_peers
    )


def cluster_countries(
    panel: DataFrame, n_clusters: int = 5, seed: int = 42
) -> DataFrame:
    """Return each country's k-means cluster and its distance to the cluster centroid."""
    return kmeans(
        build_country_profiles(panel), "country", PROFILE_COLUMNS, n_clusters, seed
    )


def water_similar_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each country's five nearest neighbours by water profile."""
    return find_similar_countries(read_table(spark, tables_dir, "water_panel"))


def water_country_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group countries into five clusters by water profile."""
    return cluster_countries(read_table(spark, tables_dir, "water_panel"))
