"""Test helpers for building small inputs and comparing results."""

import datetime as dt
import io
import math
import re
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillwater.catalog import iter_job_modules, get_named_queries
from tillwater.schemas import TABLE_SCHEMAS

QUERIES = get_named_queries()
SQL = {
    name: getattr(module, name.upper())
    for module in iter_job_modules(sql=True)
    for name in QUERIES
    if hasattr(module, name.upper())
}


def make_purchase(**overrides) -> dict:
    """Build a valid purchase row received the same evening, with optional field overrides."""
    day = overrides.get("date_achat") or dt.date(2024, 3, 4)
    return {
        "received_at": dt.datetime.combine(day, dt.time(23, 59)),
        "date_achat": day,
        "heure": "10:00",
        "ville": "Aville",
        "categorie": "Tea",
        "montant": 10.0,
        "paiement": "Card",
        **overrides,
    }


def water(country="Aland", report_year=2010, **overrides) -> dict:
    """Build a valid water panel row that is not at risk, with optional field overrides."""
    return {
        "country": country,
        "report_year": report_year,
        "total_consumption": 10.0,
        "per_capita": 200.0,
        "agri_use": 60.0,
        "industrial_use": 20.0,
        "household_use": 20.0,
        "rainfall": 800.0,
        "groundwater_depletion": 1.0,
        **overrides,
    }


def at_risk(country="Aland", report_year=2010, **overrides) -> dict:
    """Build a valid water panel row that is at risk."""
    return water(country, report_year, **{"groundwater_depletion": 4.0, **overrides})


def make_revision(revision_id: int, day: int, row: dict) -> dict:
    """Build a revision from a panel row, issued on the given day of January 2026."""
    return {"revision_id": revision_id, "issued_at": dt.datetime(2026, 1, day), **row}


def archive(**files: Iterable[str]) -> list[dict]:
    """Build archive table rows, one for each line of the given files."""
    return [
        {"source_file": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def make_purchase_line(category: str, amount: str) -> str:
    """Build a well-formed raw purchase line."""
    return f"2025-01-02\t10:00\tAville\t{category}\t{amount}\tCard"


def write_text_files(directory: Path, **files: list[str]) -> str:
    """Write text files to a directory and return its path."""
    directory.mkdir(exist_ok=True)
    for name, lines in files.items():
        (directory / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(directory)


def read_output_lines(directory: Path | str) -> list[str]:
    """Read the lines of all part files under a directory, in file path order."""
    part_files = sorted(Path(str(directory).removeprefix("file:")).rglob("part-*"))
    return [
        line for path in part_files for line in path.read_text("utf-8").split("\n")[:-1]
    ]


def _to_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    rows_with_ids = [
        {"purchase_id": n, "line_id": n, **row} for n, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(
        rows_with_ids, to_arrow_schema(TABLE_SCHEMAS[table_name])
    )


def create_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame with an input table's schema; IDs default to the 0-based row index."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_table(path: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Write rows to a single Parquet file with an input table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table_name, rows), path)


def write_tables(tables_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to a directory; omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        write_table(tables_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(tables_dir)


def run_sql(sql: str, tables_dir: str) -> duckdb.DuckDBPyRelation:
    """Run DuckDB SQL over a directory of input tables."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{tables_dir}/{name}.parquet").create_view(name)
    return connection.sql(sql)


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return non_float_key, [round(value, 6) for value in row if isinstance(value, float)]


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-10, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs have the same rows, ignoring order and float rounding error."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, data.collect() if isinstance(data, DataFrame) else data),
            key=_sort_key,
        )
        for data in (actual, expected)
    )
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if len(a) != len(b) or not all(map(_values_equal, a, b))
    ]
    assert (len(actual_rows), mismatches[:3]) == (
        len(expected_rows),
        [],
    ), f"{len(mismatches)} rows differ"


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def count_operator_output_rows(operator_name: str, df: DataFrame) -> int:
    """Execute the DataFrame and sum numOutputRows over all plan operators with the given name."""

    def sum_output_rows(node) -> int:
        name = node.nodeName()
        if name.endswith("QueryStage"):
            return sum_output_rows(node.plan())
        row_count = (
            node.metrics().apply("numOutputRows").value()
            if name == operator_name
            else 0
        )
        return row_count + sum(
            sum_output_rows(node.children().apply(n))
            for n in range(node.children().size())
        )

    df.collect()
    return sum_output_rows(df._jdf.queryExecution().executedPlan().executedPlan())


def parse_printed_tables(output: str) -> dict[str, list[list[str]]]:
    """Parse printed tables into rows of cells, keyed by table title and excluding header rows."""
    tables = re.findall(r"^(.*):\n((?:[+|].*\n)+)", output, re.MULTILINE)
    return {
        title: [
            [cell.strip() for cell in line.strip("|").split("|")]
            for line in table.splitlines()
            if line.startswith("|")
        ][1:]
        for title, table in tables
    }
