"""Check the water models against NumPy reference results and holdout years."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, at_risk, create_input_df, run_sql, water
from tillwater.plans.water import outlook, peers, statistics
from tillwater.plans.water.peers_sql import COUNTRY_PROFILES
from tillwater.plans.water.risk_sql import RISK_STATUS
from tillwater.schemas import WATER_MEASURES
from tillwater.sources.tables import read_table


@pytest.fixture(params=["sample_tables", "odd_tables_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def panel(spark, sample_tables):
    return read_table(spark, sample_tables, "water_panel")


def test_regression_matches_numpy_least_squares(spark, tables):
    query_result = run_sql(
        """SELECT 1, agri_use, per_capita, rainfall, report_year - 2000, groundwater_depletion
        FROM water_panel WHERE report_year BETWEEN 2000 AND 2024""",
        tables,
    )
    data = query_result.df().dropna().to_numpy(float)
    coefficients, (rss,), *_ = np.linalg.lstsq(data[:, :-1], data[:, -1], rcond=None)
    r_squared = float(1 - rss / len(data) / data[:, -1].var())
    terms = ["intercept", "agri_use", "per_capita", "rainfall", "years_since_2000"]
    expected = [
        (*pair, len(data), r_squared) for pair in zip(terms, coefficients.tolist())
    ]
    assert_rows_equal(statistics.water_depletion_regression(spark, tables), expected)


@pytest.mark.parametrize("rainfall", ["0.1D", "3 * agri_use - per_capita / 7 + 5"])
def test_regression_returns_nulls_for_collinear_features(panel, rainfall):
    rows = statistics.fit_depletion_regression(
        panel.withColumn("rainfall", F.expr(rainfall))
    ).collect()
    assert [(row.coefficient, row.r_squared) for row in rows] == [(None, None)] * 5


def test_constant_target_has_coefficients_but_null_r_squared(panel):
    regression_df = statistics.fit_depletion_regression(
        panel.withColumn("groundwater_depletion", F.lit(0.3))
    )
    assert_rows_equal(
        regression_df.select("coefficient", "r_squared"),
        [(0.3, None), *[(0.0, None)] * 4],
    )


def test_principal_components_are_leading_eigenvectors(spark, tables):
    measures_pdf = (
        run_sql(f"SELECT {', '.join(WATER_MEASURES)} FROM water_panel", tables)
        .df()
        .dropna()
    )
    correlations = measures_pdf.corr().to_numpy()
    rows = statistics.water_principal_components(spark, tables).collect()
    rows_by_key = {row[:2]: row for row in rows}

    assert len(rows) == 21
    for component, eigenvalue in enumerate(
        np.linalg.eigvalsh(correlations)[:-4:-1], start=1
    ):
        loadings = np.array(
            [rows_by_key[component, measure].loading for measure in WATER_MEASURES]
        )
        assert correlations @ loadings == pytest.approx(eigenvalue * loadings)
        assert np.linalg.norm(loadings) == pytest.approx(1)
        assert loadings.max() == abs(loadings).max()
        assert rows_by_key[component, "rainfall"].explained_share == pytest.approx(
            eigenvalue / 7
        )


def test_constant_measure_yields_no_components_and_null_correlations(panel):
    constant_rainfall_df = panel.withColumn("rainfall", F.lit(0.1))
    assert statistics.compute_principal_components(constant_rainfall_df).isEmpty()
    for row in statistics.compute_measure_correlations(constant_rainfall_df).collect():
        assert (
            (row.pearson is None) == (row.spearman is None) == ("rainfall" in row[:2])
        )


def test_five_clusters_explain_most_variance(spark, large_tables):
    profiles = dict(run_sql(COUNTRY_PROFILES, large_tables).fetchall())
    rows = peers.water_country_clusters(spark, large_tables).collect()
    assert sorted(row.country for row in rows) == sorted(profiles)
    assert {row.cluster_no for row in rows} == {1, 2, 3, 4, 5}
    assert (
        sum(row.distance**2 for row in rows)
        <= 0.2 * np.square(list(profiles.values())).sum()
    )


def test_profiles_zero_constant_features_and_skip_countries_without_finite_means(spark):
    rows = [
        *[water("A", per_capita=100.0, rainfall=0.1)] * 3,
        water("B", per_capita=300.0, rainfall=0.1),
        water("C", per_capita=math.nan),
        water("D", rainfall=None),
    ]
    profiles_df = peers.build_country_profiles(
        create_input_df(spark, "water_panel", rows)
    )
    assert_rows_equal(
        profiles_df, [("A", -1.0, 0.0, 0.0, 0.0), ("B", 1.0, 0.0, 0.0, 0.0)]
    )


def test_predicts_risk_for_every_year_with_prior_year_status(spark, tables):
    expected = run_sql(
        f"""WITH status AS ({RISK_STATUS})
        SELECT b.* FROM status a JOIN status b
            ON a.country = b.country AND a.report_year = b.report_year - 1
        WHERE b.report_year BETWEEN 2020 AND 2024""",
        tables,
    )
    rows = outlook.water_next_year_risk(spark, tables).collect()
    assert_rows_equal([row[:3] for row in rows], expected.fetchall())
    assert all(0 <= row.probability <= 1 for row in rows)


def test_risk_prediction_beats_best_constant_baseline(panel):
    rows = outlook.predict_risk(panel).collect()
    brier_score = np.mean([(row.probability - row.at_risk) ** 2 for row in rows])
    assert brier_score <= 0.4 * np.var([row.at_risk for row in rows])


def test_risk_prediction_does_not_leak_target_or_later_years(panel):
    rainfall_offset = F.when(F.col("report_year") >= 2022, 5000).otherwise(0)
    perturbed_df = panel.withColumn("rainfall", F.col("rainfall") + rainfall_offset)
    before_df, after_df = (
        outlook.predict_risk(df).filter("report_year <= 2022").drop("at_risk")
        for df in (panel, perturbed_df)
    )
    assert_rows_equal(before_df, after_df)


def test_risk_prediction_falls_back_to_prior_status_without_training_data(spark):
    rows = [at_risk("A", 2020), water("A", 2021), water("A", 2022)]
    predictions_df = outlook.predict_risk(create_input_df(spark, "water_panel", rows))
    assert_rows_equal(
        predictions_df, [("A", 2021, False, 1.0), ("A", 2022, False, 0.0)]
    )
