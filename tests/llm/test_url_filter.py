"""Tests for the URL filter, using hand-written cases and a brute-force SQL reference."""

import datetime as dt
import random

import duckdb
from pyspark.sql import functions as F

from tests.support import assert_rows_equal
from tillwater.llm.url_filter import apply_url_rules, build_validity_intervals
from tillwater.llm.url_filter_sql import JUDGED_CAPTURES
from tillwater.sources.tables import create_small_df

CAPTURES_SCHEMA = "page_id long, url string, fetched_at timestamp_ntz"
ENTRIES_SCHEMA = (
    "list_name string, domain string, path string, action string, "
    "effective_at timestamp_ntz, expires_at timestamp_ntz"
)


def day(day_of_month: int | None) -> dt.datetime | None:
    return day_of_month and dt.datetime(2024, 1, day_of_month)


def create_entries_df(spark, *rows: tuple):
    return create_small_df(
        spark, [(*row[:4], day(row[4]), day(row[5])) for row in rows], ENTRIES_SCHEMA
    )


def test_builds_validity_intervals_from_entries(spark):
    history = [
        ("block", 2, None),
        ("remove", 5, None),
        ("allow", 7, 20),
        ("block", 7, 9),
    ]
    entries_df = create_entries_df(
        spark, *(("spam", "a.example", None, *entry) for entry in history * 2)
    )
    assert_rows_equal(
        build_validity_intervals(entries_df).select(
            "version", "action", "valid_from", "valid_to"
        ),
        [
            (1, "block", day(2), day(5)),
            (2, "remove", day(5), day(7)),
            (3, "block", day(7), day(9)),
        ],
    )


def test_applies_most_specific_rule_active_at_fetch_time(spark):
    entries_df = create_entries_df(
        spark,
        ("spam", "Bad.example", None, "block", 10, None),
        ("spam", "bad.example.", "/", "remove", 20, None),
        ("appeals", "bad.example", "/docs", "allow", 12, 15),
    )
    cases = [
        ("http://bad.example", 9, "unlisted"),
        ("http://bad.example", 10, "block"),
        ("http://bad.example", 20, "unlisted"),
        ("HTTPS://user@www.BAD.example.:8443/a?b#c", 19, "block"),
        ("http://notbad.example/bad.example", 12, "unlisted"),
        ("http://bad.example@good.example/", 12, "unlisted"),
        ("http://bad.example\\@good.example/", 12, "block"),
        ("http://bad.example/docs\\..\\a", 12, "block"),
        ("http://bad.example/docs\\a", 12, "allow"),
        ("http://bad.example/docs/a/b", 12, "allow"),
        ("http://bad.example/docs/a/b", 15, "block"),
        ("http://bad.example/docs2", 12, "block"),
        ("http://bad.example", None, "unknown"),
        ("no address", 12, "unknown"),
        (None, 12, "unknown"),
    ]
    rows = [
        (page_id, url, day(fetch_day))
        for page_id, (url, fetch_day, _) in enumerate(cases)
    ]
    captures_df = create_small_df(spark, rows, CAPTURES_SCHEMA).withColumns(
        {"host": F.lit(1), "decision": F.lit(2)}
    )
    result_df = apply_url_rules(
        captures_df, entries_df, keep=["page_id", "host", "decision"]
    )
    expected = [(page_id, 1, decision) for page_id, (*_, decision) in enumerate(cases)]
    assert_rows_equal(result_df.select("page_id", "host", "decision"), expected)


def test_matches_sql_on_random_histories_with_skewed_host(spark, either_method):
    choice = random.Random(6).choice
    days = [None, *range(1, 25)]
    hosts = [*["hot.example"] * 3, "m.hot.example", "example", "other.test"]
    paths = ["", "/a", "/a/", "/a//b", "/ab"]
    field_values = [
        ["x", "y", None],
        [*hosts, None],
        [*paths, None],
        ["block", "ALLOW", "remove", "?", None],
    ]
    entries_df = create_entries_df(
        spark, *(tuple(map(choice, [*field_values, days, days])) for _ in range(150))
    )
    rows = [
        (choice([n, None]), f"http://{choice(hosts)}{choice(paths)}", day(choice(days)))
        for n in range(300)
    ]
    captures_df = create_small_df(spark, rows + rows[:9], CAPTURES_SCHEMA)

    connection = duckdb.connect()
    connection.register("captures", captures_df.toArrow())
    connection.register("entries", entries_df.toArrow())
    assert_rows_equal(
        apply_url_rules(captures_df, entries_df),
        connection.sql(JUDGED_CAPTURES).fetchall(),
    )


def test_empty_tables(spark):
    captures_df = create_small_df(
        spark, [(1, "http://a.example" + "/x" * 50_000, day(1))], CAPTURES_SCHEMA
    )
    assert_rows_equal(
        apply_url_rules(captures_df, create_entries_df(spark)).select("decision"),
        [("unlisted",)],
    )
    entries_df = create_entries_df(spark, ("spam", "example", None, "block", 1, None))
    assert apply_url_rules(captures_df.limit(0), entries_df).isEmpty()


def test_normalizes_paths_and_treats_unparseable_timestamps_as_null(spark):
    entries_df = create_small_df(
        spark,
        [
            ("own", "a.example", "/bad/caf%C3%A9", "block", "2020-01-01", "never"),
            ("own", "a.example", "/c++/100%", "block", "2020-01-01", None),
            ("own", "a.example", None, "block", "some day", None),
        ],
        "list_name string, domain string, path string, action string, "
        "effective_at string, expires_at string",
    )
    decisions = {
        "/bad/café": "block",
        "/%62ad/./caf%c3%a9/x": "block",
        "/../good/%2E%2E/bad/café": "block",
        "/c%2B+/100%25": "block",
        "/bad/café/../tea": "unlisted",
        "/bad%2Fcafé": "unlisted",
        "/%2562ad/café": "unlisted",
        "/%zz/%": "unlisted",
    }
    rows = [(path, f"http://a.example{path}", "2021-01-01") for path in decisions]
    rows.append(("undated", "http://a.example/bad/café", "soon"))
    captures_df = create_small_df(
        spark, rows, "spelling string, url string, fetched_at string"
    )
    result_df = apply_url_rules(captures_df, entries_df, keep=["spelling"])
    assert_rows_equal(
        result_df.select("spelling", "decision"),
        [*decisions.items(), ("undated", "unknown")],
    )
