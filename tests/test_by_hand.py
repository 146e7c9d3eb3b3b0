"""Small cases with hand-computed results, to catch bugs shared by a query and its reference SQL."""

from datetime import date

import pytest

from tests.odd_rows import WATER_HEADER
from tests.support import (
    QUERIES,
    archive,
    assert_rows_equal,
    make_purchase,
    water,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](spark, write_tables(tmp_path, **tables))


def sales(*dated_amounts: tuple[date, float]) -> list[dict]:
    return [
        make_purchase(date_achat=day, montant=amount) for day, amount in dated_amounts
    ]


def test_sales_cube_distinguishes_subtotals_from_nulls(run):
    rows = [make_purchase(montant=1.0), make_purchase(montant=2.0, paiement=None)]
    march = date(2024, 3, 1)
    expected = [
        row
        for level, *keys in [
            (0, march, "Tea"),
            (2, march, None),
            (4, None, "Tea"),
            (6, None, None),
        ]
        for row in (
            (level, *keys, "Card", 1, 1.0),
            (level, *keys, None, 1, 2.0),
            (level + 1, *keys, None, 2, 3.0),
        )
    ]
    assert_rows_equal(run("sales_cube", purchases=rows), expected)


def test_top_payment_method_breaks_ties_alphabetically(run):
    rows = [
        make_purchase(paiement=method) for method in ("Cash", "Card", "Cash", "Card")
    ]
    assert_rows_equal(
        run(
            "sales_payment_mix",
            purchases=[*rows, make_purchase(paiement=None, montant=None)],
        ),
        [
            ("Aville", "Card", 2, 20.0, 0.4, True),
            ("Aville", "Cash", 2, 20.0, 0.4, False),
            ("Aville", None, 1, None, 0.2, False),
        ],
    )


def test_gap_fill_linearly_interpolates_missing_years(run):
    reports = [(2001, 1.0), (2001, 3.0), (2002, None), (2004, 8.0), (1999, 50.0)]
    rows = [water("A", year, total_consumption=value) for year, value in reports]
    assert_rows_equal(
        run("water_gap_fill", water_panel=rows).drop("country"),
        [(2001, 2.0, False), (2002, 4.0, True), (2003, 6.0, True), (2004, 8.0, False)],
    )


def test_file_audit_counts_each_line_type(run):
    body = ['"A,B",1,2,3,4,5,6,7,8', " ", "A,1", "A" + "," * 9, WATER_HEADER]
    lines = archive(odd=[WATER_HEADER.replace("Year", "Yr"), *body], bare=[""])
    audit_df = run("water_file_audit", water_lines=lines)
    assert_rows_equal(audit_df, [("odd", 1, 1, 4, 1, 1, 1), ("bare", 9, 0, 0, 0, 0, 0)])


def test_risk_grid_thresholds_are_exclusive(run):
    row = water(groundwater_depletion=2.5, agri_use=46.0, rainfall=1200.0)
    grid_df = run(
        "water_risk_threshold_grid", water_panel=[row, row, {**row, "country": None}]
    )
    assert grid_df.count() == 125
    assert_rows_equal(
        grid_df.filter("n_risk > 0"), [(2.0, 40, 1400, 3, 1), (2.0, 45, 1400, 3, 1)]
    )


def test_percentiles_and_gini_of_four_values(run):
    rows = [water(per_capita=value) for value in (40.0, 10.0, 30.0, 20.0, 0.0)]
    assert_rows_equal(
        run("water_per_capita_spread", water_panel=rows),
        [(2010, 4, 13.0, 25.0, 37.0, 0.25)],
    )
