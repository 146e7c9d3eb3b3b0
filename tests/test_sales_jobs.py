"""End-to-end tests for the sales jobs. The malformed lines are synthetic."""

import datetime as dt
import random

import pytest
from pyspark.errors import AnalysisException

from tests.support import (
    archive,
    assert_rows_equal,
    write_text_files,
    create_input_df,
    make_purchase_line,
    read_output_lines,
)
from tillwater.plans.sales import lines, rejects, totals
from tillwater.sources.delimited import parse_purchase_lines


@pytest.mark.parametrize(
    ("line", "strict", "lenient"),
    [
        (make_purchase_line("Hats", "214.05"), [("Hats", 214.05)], [("Hats", 214.05)]),
        (" \t", [], []),
        (make_purchase_line("Hats", "bad"), [], [("Hats", None)]),
        ("d\tt\tc\tHats\t5.5", [], [("Hats", 5.5)]),
        ("d\tt\tc\tHats\t7.25\t", [], [("Hats", 7.25)]),
        ("\tt\tc\tHats\t3\tCard", [], [("Hats", 3.0)]),
        (make_purchase_line("Hats", "1") + "\textra", [("Hats", 1.0)], [("Hats", 1.0)]),
        (make_purchase_line("", "2"), [("", 2.0)], [(None, 2.0)]),
        (make_purchase_line('"Hats"', "4"), [('"Hats"', 4.0)], [("Hats", 4.0)]),
        (make_purchase_line('"Hats', "4"), [('"Hats', 4.0)], [("Hats\t4\tCard", None)]),
    ],
)
def test_strict_vs_lenient_parsing(spark, line, strict, lenient):
    raw_df = create_input_df(spark, "purchase_lines", archive(week=[line]))
    assert_rows_equal(lines.parse_strict_sales(raw_df), strict)
    assert_rows_equal(
        parse_purchase_lines(raw_df).select("categorie", "montant"), lenient
    )


def test_every_line_is_either_parsed_or_quarantined(spark, tmp_path, capsys):
    rng = random.Random(1)
    tokens = ["\t", "\t", "\t", " ", "1", "2.5", '"', "x", "NaN"]
    random_lines = [
        "".join(rng.choices(tokens, k=rng.randrange(30))) for _ in range(3000)
    ]
    raw_df = create_input_df(spark, "purchase_lines", archive(week=random_lines))
    valid_ids = [
        row.line_id for row in lines.parse_strict_sales(raw_df, ["line_id"]).collect()
    ]
    rejected_rows = lines.quarantine_lines(raw_df, str(tmp_path)).collect()

    assert valid_ids and sorted(
        valid_ids + [row.line_id for row in rejected_rows]
    ) == list(range(3000))
    n_blank = sum(not line.strip() for line in random_lines)
    assert f"Lines rejected as blank: {n_blank}\n" in capsys.readouterr().out


def test_strict_parsing_matches_python_strip_and_split(spark):
    rng = random.Random(4)
    values = [
        "",
        " ",
        "\x1a",
        "7",
        " 2.5 ",
        "-1e2",
        "x",
        '"',
        "\N{GRINNING FACE}",
        "caf\xe9",
    ]
    random_lines = [
        "\t".join(rng.choices(values, k=rng.randrange(10))) for _ in range(5000)
    ]
    expected = []
    for line_id, line in enumerate(random_lines):
        fields = line.strip(" \t\x1a").split("\t")
        if len(fields) >= 6 and fields[4] in ("7", " 2.5 ", "-1e2"):
            expected.append((line_id, fields[3], float(fields[4])))
    raw_df = create_input_df(spark, "purchase_lines", archive(week=random_lines))
    assert len(expected) > 100
    assert_rows_equal(lines.parse_strict_sales(raw_df, ["line_id"]), expected)


def test_repairs_only_unambiguous_lines(spark):
    repairable = {
        "d;t;c;Hats;1,50;Card": ("other_separator", 1.5),
        "d;t;c;Dep;-0.125;Card": ("other_separator", -0.125),
        "d;t;c;Hats;12;Card": ("other_separator", 12.0),
        make_purchase_line("Hats", "-2,25"): ("decimal_comma", -2.25),
        make_purchase_line("Hats", "\N{EURO SIGN}3.00"): ("decorated_amount", 3.0),
        make_purchase_line("Hats", "4.10 net"): ("decorated_amount", 4.1),
        "\tt\tc\tHats\t5.00\tCard": ("missing_field", 5.0),
    }
    truncated = "d\tt\tc\tHats\t17.8"
    ambiguous_comma = make_purchase_line("Hats", "1,500")
    skipped = [
        truncated,
        ambiguous_comma,
        "d,t,c,Hats,1,50,Card",
        "",
        make_purchase_line("Hats", "6.00"),
    ]
    skipped += [
        make_purchase_line("Hats", "1.20 million"),
        make_purchase_line("Hats", "12.50 refund"),
        "d,t,c,Hats,1,50",
    ]
    raw_df = create_input_df(
        spark, "purchase_lines", archive(week=[*repairable, *skipped])
    )
    assert_rows_equal(
        rejects.repair_lines(raw_df).select("repair", "montant"), repairable.values()
    )


def test_strict_job_writes_key_value_text_sorted_by_category(
    spark, tmp_path, as_if_huge
):
    first_file_lines = [
        make_purchase_line("Toys", "57000000"),
        make_purchase_line("", "1"),
        make_purchase_line("Deposit", "-0.125"),
        make_purchase_line("Odd", "NaN"),
    ]
    input_dir = write_text_files(
        tmp_path / "in",
        a=first_file_lines,
        b=[make_purchase_line("Men's Hats", "900.5"), make_purchase_line("Odd", "3")],
    )
    ranked_df = totals.run_strict_totals(spark, input_dir, str(tmp_path / "out"))

    assert read_output_lines(tmp_path / "out") == [
        "\t1.0",
        "Deposit\t-0.12",
        "Men's Hats\t900.5",
        "Odd\t0.0",
        "Toys\t5.7E7",
    ]
    ranked_categories = [
        row.categorie for row in ranked_df.orderBy("sales_rank").collect()
    ]
    assert ranked_categories == ["Toys", "Men's Hats", "", "Odd", "Deposit"]


def test_strict_job_overwrites_only_when_replace_is_set(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    totals.run_strict_totals(
        spark,
        write_text_files(tmp_path / "old", a=[make_purchase_line("Old", "1")]),
        output_dir,
    )
    new_input_dir = write_text_files(
        tmp_path / "new", a=[make_purchase_line("New", "2")]
    )
    with pytest.raises(FileExistsError, match="already exists"):
        totals.run_strict_totals(spark, new_input_dir, output_dir)
    assert read_output_lines(output_dir) == ["Old\t1.0"]
    totals.run_strict_totals(spark, new_input_dir, output_dir, replace=True)
    assert read_output_lines(output_dir) == ["New\t2.0"]


def test_rejects_existing_output_before_reading_input(spark, tmp_path):
    # Reading this file would fail: it has a .gz extension but is not compressed.
    input_dir = write_text_files(tmp_path / "in", **{"week.gz": ["plain text"]})
    with pytest.raises(FileExistsError):
        totals.run_strict_totals(spark, input_dir, write_text_files(tmp_path / "out"))


def test_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    input_dir = write_text_files(
        tmp_path / "in", week=[make_purchase_line("Hats", "1")]
    )
    with pytest.raises(FileExistsError, match="notes"):
        totals.run_sales_report(
            spark, input_dir, write_text_files(tmp_path / "home", notes=["keep me"])
        )
    assert (tmp_path / "home" / "notes").read_text() == "keep me\n"


def test_report_overwrites_stale_output_with_ranked_csv(
    spark, tmp_path, capsys, as_if_huge
):
    input_lines = [
        make_purchase_line("Small", "1"),
        "",
        make_purchase_line(" Pots, Pans ", "30"),
        make_purchase_line("None", "?"),
        make_purchase_line("", "2"),
    ]
    output_dir = write_text_files(tmp_path / "out", **{"part-99999.csv": ["left,over"]})
    totals.run_sales_report(
        spark, write_text_files(tmp_path / "in", a=input_lines), output_dir
    )

    header, *remaining_lines = read_output_lines(output_dir)
    assert header == "categorie,total_ventes"
    assert [line for line in remaining_lines if line != header] == [
        '" Pots, Pans ",30.0',
        ",2.0",
        "Small,1.0",
        "None,",
    ]
    assert "Rows read: 4\n" in capsys.readouterr().out


@pytest.mark.parametrize("job", [totals.run_sales_report, totals.run_strict_totals])
def test_missing_input_fails_before_writing(spark, tmp_path, job):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        job(spark, str(tmp_path / "absent"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("output", ["in", "in/", "in/totals", ".", "other/../in"])
def test_rejects_output_path_overlapping_input(spark, tmp_path, output):
    input_dir = write_text_files(
        tmp_path / "in", week=[make_purchase_line("Hats", "1")]
    )
    with pytest.raises(ValueError, match="overlaps"):
        totals.run_sales_report(spark, input_dir, f"file://{tmp_path}/{output}")
    assert_rows_equal(
        totals.run_sales_report(spark, input_dir, f"{input_dir}put"), [("Hats", 1.0, 1)]
    )
