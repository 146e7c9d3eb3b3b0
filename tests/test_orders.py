"""Tests that ordered queries are sorted and previews show the expected rows without truncation."""

import pytest

from tests.support import (
    QUERIES,
    at_risk,
    write_text_files,
    create_input_df,
    parse_printed_tables,
    make_purchase_line,
)
from tillwater.plans.sales.totals import run_sales_report
from tillwater.plans.water.report import run_readback, store_datasets

LONG_NAME_SUFFIX = "with a name too long for a narrow column"


def asc_nulls_first_key(value) -> tuple:
    return value is not None, value


def desc_nulls_last_key(value) -> tuple:
    return value is None, -(value or 0)


SORT_KEYS = {
    "sales_ranked": lambda row: (
        desc_nulls_last_key(row.total_ventes),
        asc_nulls_first_key(row.categorie),
    ),
    "sales_key_ordered": lambda row: asc_nulls_first_key(row.categorie),
    "yearly_evolution": lambda row: asc_nulls_first_key(row.report_year),
    "topk_entities": lambda row: (
        desc_nulls_last_key(row.mean_consumption),
        asc_nulls_first_key(row.country),
    ),
    "risk_sorted": lambda row: (
        asc_nulls_first_key(row.country),
        asc_nulls_first_key(row.report_year),
    ),
    "risk_count_ranked": lambda row: (
        desc_nulls_last_key(row.n),
        asc_nulls_first_key(row.country),
    ),
    "risk_count_by_year": lambda row: asc_nulls_first_key(row.report_year),
}


@pytest.mark.parametrize("name", SORT_KEYS)
def test_query_returns_rows_in_expected_sort_order(spark, sample_tables, name):
    rows = QUERIES[name](spark, sample_tables).collect()
    assert len(rows) >= 10 and rows == sorted(rows, key=SORT_KEYS[name])


def test_sales_report_previews_five_input_rows_and_thirty_totals(
    spark, tmp_path, capsys
):
    amounts = [n * 7 % 40 for n in range(40)]
    source = write_text_files(
        tmp_path / "in",
        week=[make_purchase_line(f"{n} {LONG_NAME_SUFFIX}", str(n)) for n in amounts],
    )
    run_sales_report(spark, source, str(tmp_path / "out"))

    input_preview, totals_preview = parse_printed_tables(
        capsys.readouterr().out
    ).values()
    assert [row[3] for row in input_preview] == [
        f"{n} {LONG_NAME_SUFFIX}" for n in amounts[:5]
    ]
    assert totals_preview == [
        [f"{n} {LONG_NAME_SUFFIX}", f"{n}.0"] for n in range(39, 9, -1)
    ]


def test_water_readback_previews_each_dataset_up_to_its_row_limit(
    spark, tmp_path, capsys
):
    def make_country_name(index: int) -> str:
        return f"{index:02} {LONG_NAME_SUFFIX}"

    # Country n has a consumption of n and is at risk for n years starting in 2000.
    records = [(n, 2000 + offset) for n in range(1, 31) for offset in range(n)]
    rows = [
        at_risk(make_country_name(n), year, total_consumption=float(n))
        for n, year in reversed(records)
    ]
    store_datasets(create_input_df(spark, "water_panel", rows), str(tmp_path))
    run_readback(spark, str(tmp_path))

    previews = {
        title: [row[:2] for row in table]
        for title, table in parse_printed_tables(capsys.readouterr().out).items()
    }
    assert previews == {
        "top10_consommateurs, 10 rows": [
            [make_country_name(n), f"{n}.0"] for n in range(30, 20, -1)
        ],
        "evolution_annuelle, 30 rows": [
            [str(2000 + offset), f"{sum(range(offset + 1, 31))}.0"]
            for offset in range(25)
        ],
        "pays_a_risque, 465 rows": [
            [make_country_name(n), str(year)] for n, year in records[:20]
        ],
        "Risk records by country": [
            [make_country_name(n), str(n)] for n in range(30, 10, -1)
        ],
        "Risk records by year": [
            [str(2000 + offset), str(30 - offset)] for offset in range(25)
        ],
    }
