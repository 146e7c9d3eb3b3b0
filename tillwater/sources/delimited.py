"""Readers for raw text: plain lines, tab-separated purchases and comma-separated water files.

Fields are parsed by position. Missing or empty fields are null, extra fields are ignored, and
values that can't be cast to their type become null, so malformed lines never fail a job.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import starmap
from operator import or_

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tillwater.functions.numbers import is_finite
from tillwater.functions.parsing import parse_as
from tillwater.functions.text import has_content
from tillwater.operators.joins import Lookup
from tillwater.schemas import PURCHASE_FILE_SCHEMA, WATER_FILE_SCHEMA, WATER_HEADERS
from tillwater.sources.filesystem import Folder
from tillwater.sources.workspace import checkpoint, create_working_dir

# Quotes are escaped by doubling, so a backslash is an ordinary character. Spark's parser fails on
# a line with more fields than maxColumns, and concatenated lines can exceed the default limit.
_MAX_FIELDS = 1 << 20
CSV_DIALECT = {"escape": '"', "maxColumns": str(_MAX_FIELDS)}

FILES_PER_LOAD = 10_000


def _parse_delimited_line(line: Column, schema: StructType, separator: str) -> Column:
    """Parse a line's leading fields, truncating lines that exceed the parser's field limit."""
    truncated = F.substring_index(line, separator, _MAX_FIELDS - 1)
    line = F.when(F.octet_length(line) < _MAX_FIELDS - 1, line).otherwise(truncated)
    return F.from_csv(line, schema.toDDL(), {"sep": separator, **CSV_DIALECT})


def parse_quoted_fields(
    line: Column, separator: str, field_names: Sequence[str]
) -> Column:
    """Parse a line's leading fields into a struct of strings, honouring double quotes."""
    string_schema = StructType(
        [StructField(name, StringType()) for name in field_names]
    )
    return _parse_delimited_line(line, string_schema, separator)


def count_csv_fields(line: Column) -> Column:
    """Count the fields in a CSV line, including empty fields and ignoring quoted commas."""
    unquoted = F.regexp_replace(line, r'(?<![^,])"(?:[^"]++|"")*+"?', "")
    return F.size(F.split(F.when(line.contains('"'), unquoted).otherwise(line), ","))


def parse_purchase_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each non-blank ``line_text`` into six typed columns, preceded by the ``keep`` columns.

    Only lines with a field that starts with a quote need the CSV parser. The vast majority use a
    plain split, which is faster on lines that are mostly text.
    """
    line = F.col("line_text")
    quoted_fields = F.col("quoted")
    has_quoted_field = line.startswith('"') | line.contains('\t"')
    split_df = lines.filter(has_content(line)).select(
        *keep,
        F.split(line, "\t", len(PURCHASE_FILE_SCHEMA) + 1).alias("plain"),
        F.when(
            has_quoted_field,
            parse_quoted_fields(line, "\t", PURCHASE_FILE_SCHEMA.names),
        ).alias("quoted"),
    )

    def parse_field(position: int, field: StructField) -> Column:
        plain_value = F.nullif(F.get("plain", position), F.lit(""))
        text = F.when(quoted_fields.isNotNull(), quoted_fields[field.name]).otherwise(
            plain_value
        )
        return parse_as(text, field.dataType).alias(field.name)

    return split_df.select(
        *keep, *starmap(parse_field, enumerate(PURCHASE_FILE_SCHEMA))
    )


def _build_csv_read_schema(schema: StructType) -> StructType:
    """Build a read schema that keeps double fields and reads all other fields as strings.

    Spark parses doubles with the same grammar as ``parse_number``. Its rules differ for other
    types, so those are converted by ``_cast_field``.
    """
    return StructType(
        [
            f if f.dataType == DoubleType() else StructField(f.name, StringType())
            for f in schema
        ]
    )


def _cast_field(field: StructField) -> Column:
    value = F.col(field.name)
    if field.dataType == DoubleType():
        return F.when(is_finite(value), value).alias(field.name)
    return parse_as(value, field.dataType).alias(field.name)


def parse_csv_lines(
    lines: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each non-blank CSV ``line_text`` into typed columns, preceded by the ``keep`` columns."""
    fields = _parse_delimited_line(
        F.col("line_text"), _build_csv_read_schema(schema), ","
    )
    parsed_df = lines.filter(has_content(F.col("line_text"))).select(
        *keep, fields.alias("fields")
    )
    return parsed_df.select(*keep, "fields.*").select(*keep, *map(_cast_field, schema))


def _get_recursive_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.option("recursiveFileLookup", True)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line of a file, or of all files under a directory, as ``line_text``."""
    return _get_recursive_reader(spark).schema("line_text string").text(path)


def source_file(
    spark: SparkSession, path: str, uri_col: str = "_metadata.file_path"
) -> Column:
    """Return each row's source file path relative to ``path``, falling back to the file name."""
    root = Folder(spark, path).full_path
    file_path = F.url_decode(F.replace(uri_col, F.lit("+"), F.lit("%2B")))
    relative_path = F.when(
        file_path.startswith(root), F.substr(file_path, F.lit(len(root) + 1))
    )
    return relative_path.otherwise(F.substring_index(file_path, "/", -1)).alias(
        "source_file"
    )


def read_new_files(
    spark: SparkSession,
    path: str,
    known_files_df: DataFrame,
    files_per_load: int = FILES_PER_LOAD,
) -> Iterator[DataFrame]:
    """Read ``source_file`` and ``line_text`` from files under ``path`` not in ``known_files_df``.

    Yields batches of at most ``files_per_load`` files to limit the paths collected to the driver.
    New files are identified from the file listing, so known files are never opened.
    """
    file_uri = F.col("_metadata.file_path")
    files_df = (
        _get_recursive_reader(spark)
        .load(path, "binaryFile")
        .select(source_file(spark, path), file_uri)
    )
    pending_df = new_files_df = checkpoint(
        files_df.join(known_files_df, "source_file", "left_anti").select("file_path")
    )
    lines = read_lines(spark, path)
    while batch_paths := [
        row.file_path for row in pending_df.orderBy("file_path").head(files_per_load)
    ]:
        yield lines.filter(file_uri.isin(batch_paths)).select(
            source_file(spark, path), "line_text"
        )
        pending_df = new_files_df.filter(F.col("file_path") > batch_paths[-1])


def stream_lines(spark: SparkSession, path: str, files_per_batch: int) -> DataFrame:
    """Stream lines from files arriving under a directory, in the same format as ``read_lines``."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    return reader.text(path).toDF("line_text")


def read_purchase_files(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless tab-separated purchase files into six typed columns."""
    return parse_purchase_lines(read_lines(spark, path))


class CsvFiles:
    """CSV files parsed in a single scan and staged as Parquet under ``staging_dir``.

    Line 1 of each file is always treated as its header, even if blank. The scan provides no line
    numbers, but IDs increase within a split, so the header has the lowest ID in a file's first
    split. Lines containing a column name keep their raw text for later header validation.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, staging_dir: str
    ):
        line, self._schema = F.col("line_text"), schema
        has_column_name = reduce(or_, (line.contains(name) for name in schema.names))
        metadata_cols = {
            "_file": F.when(
                F.col("_metadata.file_block_start") == 0, F.col("_metadata.file_path")
            ),
            "_place": F.monotonically_increasing_id(),
            "_text": F.when(has_column_name, line),
            "_filled": has_content(line),
        }
        parsed_df = (
            read_lines(spark, path)
            .withColumns(
                {
                    **metadata_cols,
                    "fields": _parse_delimited_line(
                        line, _build_csv_read_schema(schema), ","
                    ),
                }
            )
            .select(*metadata_cols, "fields.*")
            .select(*metadata_cols, *map(_cast_field, schema))
        )
        parsed_df.write.parquet(f"{staging_dir}/lines")
        self._lines = spark.read.schema(parsed_df.schema).parquet(
            f"{staging_dir}/lines"
        )
        first_line_id = F.min("_place").alias("_place")
        headers_df = (
            self._lines.filter(F.isnotnull("_file")).groupBy("_file").agg(first_line_id)
        )
        self._headers = Lookup(headers_df.select("_place"), ["_place"])
        self._file_name = source_file(spark, path, "_file")

    def rows(self) -> DataFrame:
        """Return the typed data rows, excluding headers and blank lines."""
        non_blank_df = self._lines.filter("_filled")
        return self._headers.join_to(non_blank_df, "left_anti").select(
            self._schema.names
        )

    def faulty_headers(
        self, rename: Callable[[Column], Column] | None = None
    ) -> DataFrame:
        """Return each ``source_file`` with an invalid header, along with its ``missing`` columns.

        A column counts as missing if its name is not at the expected position. Identical results
        are deduplicated for files that ``rename`` maps to the same name.
        """
        expected = self._schema.names
        headers_df = self._headers.join_to(self._lines, "left_semi").select(
            (rename(self._file_name) if rename else self._file_name).alias(
                "source_file"
            ),
            parse_quoted_fields(F.col("_text"), ",", expected).alias("header"),
        )
        missing = (
            F.when(~F.col("header")[name].eqNullSafe(name), name) for name in expected
        )
        checked_df = headers_df.select(
            "source_file", F.array_compact(F.array(*missing)).alias("missing")
        )
        return checked_df.filter(F.size("missing") > 0).distinct()


def read_csv_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files into typed rows, always skipping the first line of each file."""
    return CsvFiles(spark, path, schema, create_working_dir(spark, "parsed")).rows()


def read_water_files(spark: SparkSession, path: str) -> DataFrame:
    """Read water-use CSV files into nine typed columns, renamed to their short names."""
    return read_csv_files(spark, path, WATER_FILE_SCHEMA).withColumnsRenamed(
        WATER_HEADERS
    )
