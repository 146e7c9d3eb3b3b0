"""Statistical analysis of the water measures: correlations, regression and PCA."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwater.operators.correlation import pairwise_correlations
from tillwater.operators.moments import compute_moments
from tillwater.schemas import FIRST_YEAR, LAST_YEAR, WATER_MEASURES
from tillwater.sources.tables import read_table, create_small_df

ELAPSED_YEARS_COLUMN = f"years_since_{FIRST_YEAR}"
DEPLETION_FEATURES = ["agri_use", "per_capita", "rainfall", ELAPSED_YEARS_COLUMN]


def compute_measure_correlations(panel: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations between measures, using pairwise-complete rows."""
    return pairwise_correlations(panel, WATER_MEASURES).withColumnsRenamed(
        {"column_a": "measure_a", "column_b": "measure_b"}
    )


def fit_depletion_regression(panel: DataFrame) -> DataFrame:
    """Fit an ordinary least squares model of groundwater depletion and return one row per term.

    Coefficients are null if there is no unique solution.
    """
    observations = panel.filter(
        F.col("report_year").between(FIRST_YEAR, LAST_YEAR)
    ).withColumn(ELAPSED_YEARS_COLUMN, F.col("report_year") - float(FIRST_YEAR))
    moments = compute_moments(
        observations, [*DEPLETION_FEATURES, "groundwater_depletion"]
    )
    fit = moments.regress_last()
    rows = [
        (term, fit and fit.coefficients[index], moments.n_rows, fit and fit.r_squared)
        for index, term in enumerate(["intercept", *DEPLETION_FEATURES])
    ]
    schema = "term string, coefficient double, n_rows bigint, r_squared double"
    return create_small_df(panel.sparkSession, rows, schema)


def compute_principal_components(panel: DataFrame, n_components: int = 3) -> DataFrame:
    """Run PCA on standardised measures; return the top components' loadings and variance ratios."""
    eigenpairs = compute_moments(panel, WATER_MEASURES).principal_axes()[:n_components]
    rows = [
        (component, measure, loading, variance / len(WATER_MEASURES))
        for component, (variance, eigenvector) in enumerate(eigenpairs, start=1)
        for measure, loading in zip(WATER_MEASURES, eigenvector.tolist())
    ]
    schema = "component int, measure string, loading double, explained_share double"
    return create_small_df(panel.sparkSession, rows, schema)


def water_measure_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return Pearson and Spearman correlations for every pair of water measures."""
    return compute_measure_correlations(read_table(spark, tables_dir, "water_panel"))


def water_depletion_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regress groundwater depletion on agricultural use, per capita use, rainfall and time."""
    return fit_depletion_regression(read_table(spark, tables_dir, "water_panel"))


def water_principal_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the first three principal components of the seven water measures."""
    return compute_principal_components(read_table(spark, tables_dir, "water_panel"))
