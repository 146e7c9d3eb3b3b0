"""Tests for the sales models: holdout accuracy, data leakage and detection of injected effects."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, create_input_df, make_purchase, run_sql
from tillwater.plans.sales import category_fill, forecast, level_shifts, price_levels
from tillwater.sources.tables import read_table

EXTREME_AMOUNTS = [math.nan, math.inf, -math.inf, 1e308, 5e-324, 0.0]


def test_forecast_beats_prior_year_mean_baseline(spark, large_tables):
    daily_totals = run_sql(
        """SELECT categorie, date_achat, round(sum(montant), 2) FROM purchases
        WHERE categorie IS NOT NULL AND montant IS NOT NULL
            AND date_achat BETWEEN '2023-01-01' AND '2024-12-31' GROUP BY ALL""",
        large_tables,
    ).fetchall()
    actuals = {row[:2]: row[2] for row in daily_totals}
    yearly_mean = {}
    for category, day, total in daily_totals:
        age_days = (forecast.TRAINING_END - day).days
        if age_days >= 0:
            yearly_mean[category] = (
                yearly_mean.get(category, 0) + (age_days < 364) * total / 364
            )
    rows = forecast.sales_forecast(spark, large_tables).collect()

    horizon = [dt.date(2024, 12, day) for day in range(4, 32)]
    expected = [
        (c, day, actuals.get((c, day), 0.0)) for c in yearly_mean for day in horizon
    ]
    assert_rows_equal([row[:3] for row in rows], expected)
    total_abs_error = sum(abs(row.forecast - row.actual) for row in rows)
    assert total_abs_error <= 0.75 * sum(
        abs(yearly_mean[row.categorie] - row.actual) for row in rows
    )


def test_forecast_does_not_leak_future_data(spark, sample_tables):
    purchases_df = read_table(spark, sample_tables, "purchases")
    train_df = purchases_df.where(F.col("date_achat") <= forecast.TRAINING_END)
    assert_rows_equal(
        *(forecast.forecast_sales(df).drop("actual") for df in (purchases_df, train_df))
    )


def test_forecast_is_finite_for_extreme_amounts(spark):
    rows = [
        make_purchase(
            date_achat=forecast.TRAINING_END, categorie=str(amount), montant=amount
        )
        for amount in EXTREME_AMOUNTS * 2
    ]
    forecasts = forecast.forecast_sales(
        create_input_df(spark, "purchases", rows)
    ).collect()
    assert len(forecasts) == 28 * len(EXTREME_AMOUNTS)
    assert all(math.isfinite(row.forecast) for row in forecasts)


def test_category_imputation_beats_majority_class_baseline(spark, sample_tables):
    rows = category_fill.purchase_category_fill(spark, sample_tables).collect()
    from_clause = "FROM purchases WHERE categorie IS NULL OR date_achat >= '2024-10-01'"
    expected = run_sql(
        f"SELECT purchase_id, categorie {from_clause}", sample_tables
    ).fetchall()
    assert_rows_equal([row[:2] for row in rows], expected)

    train_sql = "SELECT mode(categorie), list(DISTINCT categorie) FROM purchases"
    train_sql += " WHERE date_achat < '2024-10-01'"
    [(majority_category, train_categories)] = run_sql(
        train_sql, sample_tables
    ).fetchall()
    assert {row.predicted_categorie for row in rows} <= set(train_categories) - {None}
    n_correct = sum(row.predicted_categorie == row.categorie for row in rows)
    assert n_correct >= 3 * sum(row.categorie == majority_category for row in rows)


def test_imputation_uses_training_categories_for_unseen_or_missing_values(spark):
    train_rows = [
        *[make_purchase(montant=2.0)] * 3,
        make_purchase(categorie="Bikes", montant=500.0),
    ]
    holdout_rows = [
        make_purchase(date_achat=dt.date(2024, 10, 1), categorie="New", montant=500.0)
    ] * 9
    unlabelled_rows = [
        make_purchase(categorie=None, montant=amount) for amount in EXTREME_AMOUNTS
    ]

    def predict_categories(rows):
        imputed_df = category_fill.impute_categories(
            create_input_df(spark, "purchases", rows)
        )
        return [row.predicted_categorie for row in sorted(imputed_df.collect())]

    assert (
        predict_categories([*train_rows, *holdout_rows, *unlabelled_rows, {}])
        == ["Bikes"] * 9 + ["Tea"] * 7
    )
    assert predict_categories(holdout_rows) == [None] * 9


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables_dir"])
def test_price_levels_solve_normal_equations(spark, request, tables):
    tables = request.getfixturevalue(tables)
    levels_pdf = (
        price_levels.city_price_levels(spark, tables).toPandas().set_index("ville")
    )
    from_clause = "FROM purchases WHERE montant > 0 AND ville IS NOT NULL AND categorie IS NOT NULL"
    sales_pdf = run_sql(
        f"SELECT ville, categorie, ln(montant) AS y {from_clause}", tables
    ).df()

    city_effect = np.log(sales_pdf["ville"].map(levels_pdf["price_level"]))
    partial_residual = sales_pdf["y"] - city_effect
    residual = partial_residual - partial_residual.groupby(
        sales_pdf["categorie"]
    ).transform("mean")
    assert residual.groupby(sales_pdf["ville"]).mean().abs().max() < 1e-10
    assert abs(city_effect.mean()) < 1e-10
    assert (
        levels_pdf["n_purchases"].to_dict()
        == sales_pdf["ville"].value_counts().to_dict()
    )


def test_detects_injected_level_shifts_and_ignores_seasonality_and_spikes(spark):
    rng = np.random.default_rng(11)
    days = pd.date_range("2023-01-01", "2024-12-31")
    day_index = np.arange(len(days))
    demand_factor = np.where(days.weekday == 5, 1.8, 1) * np.exp(
        0.5 * np.sin(day_index / 58.1) + day_index / 5000
    )
    demand_factor[[40, 300, 600]] *= 4
    volume_and_price = {
        "steady": (1, 1),
        "more sold": (np.where(day_index >= 450, 1.6, 1), 1),
        "dearer": (1, np.where(day_index >= 200, 1.5, 1)),
        "withdrawn": (day_index < 365, 1),
        "launched and cut": (
            (day_index >= 150) * np.where(day_index >= 550, 0.5, 1),
            1,
        ),
    }
    category_pdfs = []
    for category, (volume, price) in volume_and_price.items():
        sale_days = np.repeat(day_index, rng.poisson(40 * demand_factor * volume))
        amounts = (price * np.full(len(days), 10.0))[sale_days] * rng.lognormal(
            0, 0.3, len(sale_days)
        )
        amounts[::2000] = 9999.99
        dates = np.append(days.date[sale_days[1:]], dt.date(2000, 1, 1))
        columns = {
            "received_at": days.date[sale_days],
            "date_achat": dates,
            "montant": amounts,
        }
        category_pdfs.append(pd.DataFrame({"categorie": category, **columns}))

    shifts = sorted(
        level_shifts.detect_level_shifts(
            spark.createDataFrame(pd.concat(category_pdfs))
        ).collect()
    )
    start_date = days[0].date()
    assert [
        (s.categorie, (s.shift_date - start_date).days, s.direction) for s in shifts
    ] == [
        ("dearer", pytest.approx(200, abs=5), "up"),
        ("launched and cut", pytest.approx(150, abs=5), "up"),
        ("launched and cut", pytest.approx(550, abs=5), "down"),
        ("more sold", pytest.approx(450, abs=5), "up"),
        ("withdrawn", pytest.approx(365, abs=5), "down"),
    ]
    ratios = [shift.ratio for shift in shifts]
    assert [ratios[0], *ratios[2:]] == pytest.approx([1.5, 0.5, 1.6, 0], abs=0.12)


def test_discontinued_dominant_category_does_not_mask_later_shift(spark):
    day = F.col("id").cast("int")
    daily_counts = {
        "dominant": F.when(day < 365, 400).otherwise(0),
        "small": F.when(day < 547, 2).otherwise(5),
        "rare": F.when(day % 100 == 0, 1).otherwise(0),
        "steady": F.lit(3),
    }
    categories = F.concat(
        *(F.array_repeat(F.lit(name), count) for name, count in daily_counts.items())
    )
    date = F.date_add(F.lit(dt.date(2023, 1, 1)), day)
    purchases_df = spark.range(731).select(
        F.explode(categories).alias("categorie"),
        date.alias("date_achat"),
        F.date_add(date, F.when(day == 730, 60).otherwise(0)).alias("received_at"),
        F.lit(10.0).alias("montant"),
    )

    def detect_shifts(**date_range):
        return level_shifts.detect_level_shifts(purchases_df, **date_range).drop(
            "ratio", "score"
        )

    upward_shift = ("small", dt.date(2024, 7, 1), "up")
    too_sparse = ("rare", None, "too_sparse")
    assert_rows_equal(
        detect_shifts(),
        [("dominant", dt.date(2024, 1, 1), "down"), upward_shift, too_sparse],
    )
    assert_rows_equal(
        detect_shifts(first_day=dt.date(2024, 1, 1)),
        [("dominant", *too_sparse[1:]), upward_shift, too_sparse],
    )
