"""Predict the probability that a country is at water risk in a given year from prior years.

A country is at risk only if it meets all three criteria, so the one with the smallest margin is
decisive. A logistic regression uses that minimum margin, for the previous year and smoothed over
recent years, together with the country's recent at-risk rate.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwater.functions.risk import DEFAULT_RISK_RULE, RiskRule
from tillwater.plans.water.risk import filter_assessable_rows
from tillwater.schemas import FIRST_YEAR, LAST_YEAR, WATER_KEY
from tillwater.sources.tables import read_table
from tillwater.sources.workspace import checkpoint

FIRST_PREDICTED_YEAR = 2020
LOOKBACK_YEARS = (1, 3, 8)
_RIDGE_PENALTY = 0.003


def _margins(rule: RiskRule) -> dict[str, Column]:
    """Scale each criterion's margin to [-1, 1]; divisors are a few times typical yearly changes."""
    distances = {
        "depletion_margin": (F.col("groundwater_depletion") - rule.depletion_above)
        / 1.0,
        "agri_margin": (F.col("agri_use") - rule.agri_above) / 8.0,
        "rainfall_margin": (rule.rainfall_below - F.col("rainfall")) / 350.0,
    }
    return {
        name: F.nanvl(F.tanh(distance), F.lit(0.0))
        for name, distance in distances.items()
    }


def build_risk_features(
    panel: DataFrame, rule: RiskRule = DEFAULT_RISK_RULE
) -> DataFrame:
    """Build ``at_risk`` labels and lag features for country-years with an assessed prior year."""
    margins = _margins(rule)
    yearly_risk = (
        filter_assessable_rows(panel)
        .filter(F.col("report_year").between(FIRST_YEAR, LAST_YEAR))
        .groupBy(WATER_KEY)
        .agg(
            F.bool_or(rule.condition()).alias("at_risk"),
            *(F.avg(margin).alias(name) for name, margin in margins.items()),
        )
        .withColumn("label", F.col("at_risk").cast("double"))
    )
    country_window = Window.partitionBy("country").orderBy("report_year")
    features = []
    for n_years in LOOKBACK_YEARS:
        lookback_window = country_window.rangeBetween(-n_years, -1)
        features.append(F.avg("label").over(lookback_window))
        features.append(
            F.least(*(F.avg(name).over(lookback_window) for name in margins))
        )
    examples = yearly_risk.select(
        *WATER_KEY, "at_risk", "label", F.array(*features).alias("history")
    )
    return examples.filter(F.get("history", 0).isNotNull())


def predict_risk(
    panel: DataFrame,
    split_year: int = FIRST_PREDICTED_YEAR,
    rule: RiskRule = DEFAULT_RISK_RULE,
) -> DataFrame:
    """Train on years before ``split_year``; return the outcome and risk probability for the rest.

    If the training set does not contain both classes, fall back to the previous year's status.
    """
    examples = checkpoint(build_risk_features(panel, rule))
    examples = examples.withColumn("features", array_to_vector(F.col("history")))
    is_training = F.col("report_year") < split_year
    training = examples.filter(is_training)
    holdout = examples.filter(~is_training)
    if training.agg(F.min("label") < F.max("label")).first()[0]:
        model = LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4).fit(training)
        holdout = model.transform(holdout)
        probability = vector_to_array(F.col("probability"))[1]
    else:
        probability = F.get("history", 0)
    return holdout.select(*WATER_KEY, "at_risk", probability.alias("probability"))


def water_next_year_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each country's predicted and actual water risk for the panel's last five years."""
    return predict_risk(read_table(spark, tables_dir, "water_panel"))
