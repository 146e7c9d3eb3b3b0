"""Tests for parsing, text, rounding and sum expressions on hand-picked and generated values."""

import datetime as dt
import math
from decimal import Decimal
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import assert_rows_equal
from tillwater.functions import numbers, parsing, text
from tillwater.session import session_settings
from tillwater.sources.delimited import count_csv_fields, parse_csv_lines
from tillwater.sources.tables import create_small_df


def assert_column_function(spark, data_type: str, function, expected: dict) -> None:
    df = create_small_df(spark, enumerate(expected), f"position int, value {data_type}")
    assert_rows_equal(
        df.select("position", function(F.col("value"))), enumerate(expected.values())
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_number_accepts_only_numeric_literals(spark, ansi):
    valid = {
        "+4.10": 4.1,
        "4.": 4.0,
        ".10": 0.1,
        "410E-2": 4.1,
        "4.10d": 4.1,
        "-2F": -2.0,
    }
    padded = {" 7 ": 7.0, "\t7\x1a": 7.0, "0x1p3": 8.0}
    invalid = [
        "",
        ".",
        "-",
        "12,50",
        "1e",
        "1 2",
        "inf",
        "nan",
        "NaN",
        "7\xa0",
        "7\x85",
        "٧",
        None,
    ]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_column_function(
            spark,
            "string",
            parsing.parse_number,
            valid | padded | dict.fromkeys(invalid),
        )


def test_csv_number_parsing_matches_parse_number(spark):
    tokens = [
        "",
        " ",
        "\x1a",
        "\xa0",
        "-",
        "+",
        "1",
        ".",
        "e",
        "d",
        "0x1p",
        "%",
        "NaN",
        "Inf",
    ]
    texts = sorted({"".join(parts) for parts in product(tokens, repeat=4)})
    lines_df = create_small_df(
        spark, ((t, f"{t},x") for t in texts), "text string, line_text string"
    )
    parsed_df = parse_csv_lines(
        lines_df, StructType.fromDDL("number double"), keep=["text"]
    )
    is_match = F.col("number").eqNullSafe(parsing.parse_number(F.col("text")))
    assert parsed_df.filter(~is_match).take(3) == []
    assert parsed_df.filter("number IS NOT NULL").count() > 100


def test_non_finite_literals_require_opt_in_and_exact_spelling(spark):
    expected = {
        "NaN": math.nan,
        " -Infinity": -math.inf,
        "infinity": None,
        "NaNd": None,
    }
    assert_column_function(
        spark, "string", lambda value: parsing.parse_number(value, True), expected
    )


def test_parse_integer_rejects_non_integers_and_overflow(spark):
    invalid = dict.fromkeys(["FY2017", "2017.0", "2017*", "2147483648", "", "1e3"])
    assert_column_function(
        spark, "string", parsing.parse_integer, {" +2017\t": 2017, "-007": -7} | invalid
    )


def test_parse_date_accepts_only_valid_complete_iso_dates(spark):
    invalid = [
        "2025-02-29",
        "2025-1-02",
        "2025-01",
        "2025-01-02 10:00",
        "0000-01-01",
        "01/02/2025",
    ]
    expected = {" 2024-02-29 ": dt.date(2024, 2, 29)} | dict.fromkeys(invalid)
    assert_column_function(spark, "string", parsing.parse_date, expected)


def test_padding_includes_tabs_but_not_non_breaking_spaces(spark):
    assert_column_function(
        spark,
        "string",
        text.strip_padding,
        {"\t a\tb \x00\x1a": "a\tb", "\xa0a": "\xa0a"},
    )
    assert_column_function(
        spark,
        "string",
        text.has_content,
        {"": False, " \t\x1a": False, " a": True, "é": True},
    )


def test_normalises_name_case_whitespace_and_unicode_but_keeps_accents(spark):
    expected = {
        " CAFE\N{COMBINING ACUTE ACCENT}\xa0\t Noir": "café noir",
        "\xa0": None,
        None: None,
    }
    assert_column_function(spark, "string", text.normalise_name, expected)


def test_quoted_commas_do_not_separate_fields(spark):
    expected = {
        "a": 1,
        "a,,": 3,
        '"a,b",c': 2,
        '"a"",b",c': 2,
        'a"b,c"d': 2,
        'a,"b,c': 2,
    }
    assert_column_function(spark, "string", count_csv_fields, expected)


def test_rounding_modes_differ_on_ties(spark):
    assert_column_function(
        spark, "double", numbers.round_cents, {-0.125: -0.13, 0.125: 0.13, 1.005: 1.01}
    )
    expected_upward = {
        -0.125: -0.12,
        0.125: 0.13,
        1.005: 1.0,
        math.nan: 0.0,
        None: None,
    }
    expected_upward |= {value: value for value in (1e18, -3e20, 1e308)}
    assert_column_function(spark, "double", numbers.round_cents_upward, expected_upward)


@pytest.mark.parametrize("decimals", [1, 2, 3])
def test_round_half_up_matches_spark_round(spark, decimals):
    midpoint = f"(id - 50000 + 0.5D) / 1e{decimals}"
    value_exprs = [
        midpoint,
        f"{midpoint} * (1 + 2e-16)",
        f"{midpoint} * (1 - 2e-16)",
        f"{midpoint} + pow(10, id % 17)",
        "randn(1) * pow(10, id % 40 - 15)",
        *(f"double('{literal}')" for literal in ("NaN", "-Infinity", "-0.0", "1e308")),
        "NULL",
    ]
    df = spark.range(100_000).selectExpr(
        f"explode(array({', '.join(value_exprs)})) AS value"
    )
    actual = numbers.round_half_up("value", decimals)
    expected = F.round("value", decimals)
    assert (
        df.filter(~actual.cast("string").eqNullSafe(expected.cast("string"))).take(3)
        == []
    )


def compute_sum(spark, amounts):
    df = create_small_df(spark, ([amount] for amount in amounts), "amount double")
    return df.agg(numbers.sum_amounts("amount")).first()[0]


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(-(10**12), 10**12), min_size=1, max_size=200))
def test_sum_amounts_matches_decimal_arithmetic(spark, thousandths):
    amounts = [Decimal(value) / 1000 for value in thousandths]
    assert compute_sum(spark, map(float, amounts)) == float(sum(amounts))


def test_sum_amounts_handles_null_extreme_and_non_finite_values(spark):
    assert compute_sum(spark, [None]) is None
    assert compute_sum(spark, [1e-7, 2e-7, None]) == pytest.approx(3e-7)
    assert compute_sum(spark, [1e308, 1.0]) == 1e308
    assert compute_sum(spark, [math.inf, 1.0]) == math.inf
    assert math.isnan(compute_sum(spark, [math.nan, 1.0]))
