"""Archive raw text files as a table of numbered lines, and restore files from that table.

Lines are stored verbatim, so bad records can be traced to their source file and line number, and
file-based jobs can be rerun on historical data.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwater import limits
from tillwater.operators.joins import join_lookup
from tillwater.schemas import ARCHIVED_LINES_SCHEMA
from tillwater.session import session_settings
from tillwater.sources.delimited import read_lines, source_file
from tillwater.sources.sinks import require_output_available, materialize_parquet
from tillwater.sources.workspace import create_scratch_dir

# Use several chunks per core to balance the load when chunk sizes are uneven.
_CHUNKS_PER_CORE = 4
_MIN_LINES_PER_CHUNK = 20_000


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines and number them within each source file.

    IDs are consecutive within a file split, so per-split counts convert them to line numbers.
    """
    split_keys = ["source_file", "split_start"]
    lines = read_lines(spark, path).select(
        F.monotonically_increasing_id().alias("line_id"),
        source_file(spark, path),
        F.col("_metadata.file_block_start").alias("split_start"),
        "line_text",
    )
    last_line_no = F.sum("n_lines").over(
        Window.partitionBy("source_file").orderBy("split_start")
    )
    offsets_df = (
        lines.groupBy(split_keys)
        .agg(F.count("*").alias("n_lines"), F.max("line_id").alias("last_id"))
        .select(*split_keys, (last_line_no - F.col("last_id")).alias("shift"))
    )
    joined_df = join_lookup(lines, offsets_df, split_keys)
    line_no = F.col("line_id") + F.col("shift")
    return joined_df.withColumn("line_no", line_no).select(ARCHIVED_LINES_SCHEMA.names)


def archive_files(
    spark: SparkSession, input_path: str, output_path: str, replace: bool = False
) -> DataFrame:
    """Archive every line under ``input_path`` with a unique ID, source file and line number.

    Files are scanned twice, large files are read in parallel splits, and lines are not shuffled.
    """
    if not replace:
        require_output_available(spark, output_path)
    # Both scans must use identical file splits, even if the executor count changes between them.
    split_conf = {
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)
    }
    with session_settings(spark, split_conf):
        return materialize_parquet(
            _read_numbered_lines(spark, input_path), output_path, replace
        )


def _with_header_per_chunk(lines: DataFrame) -> DataFrame:
    is_header = F.col("line_no") == 1
    headers_by_file = lines.filter(is_header).groupBy("source_file")
    headers_df = headers_by_file.agg(F.min("line_text").alias("line_text"))
    # Use an empty placeholder header if line 1 is missing from the archive.
    chunk_headers_df = (
        lines.select("source_file", "piece")
        .distinct()
        .join(headers_df, "source_file", "left")
        .fillna({"line_text": ""})
    )
    return lines.filter(~is_header).unionByName(
        chunk_headers_df, allowMissingColumns=True
    )


def _compute_lines_per_chunk(lines: DataFrame) -> int:
    spark = lines.sparkSession
    target_lines = lines.count() // (
        _CHUNKS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return min(
        max(target_lines, _MIN_LINES_PER_CHUNK), limits.get_max_rows_per_task(spark)
    )


def restore_files(lines: DataFrame, output_dir: str, with_header: bool = False) -> str:
    """Write archived lines as text, per source file in line order, and return the output path.

    Large files are split into chunks so that no single task has to sort and write an entire file.
    If ``with_header`` is set, every chunk starts with line 1 of its source file.
    """
    path = f"{output_dir}/files"
    chunk_id = F.floor((F.col("line_no") - 1) / _compute_lines_per_chunk(lines))
    chunked_df = lines.select(
        "source_file", chunk_id.alias("piece"), "line_no", "line_text"
    )
    if with_header:
        chunked_df = _with_header_per_chunk(chunked_df)
    chunk_name = F.concat_ws("-", F.url_encode("source_file"), "piece")
    (
        chunked_df.repartition("source_file", "piece")
        .select(chunk_name.alias("file"), "line_no", "line_text")
        .sortWithinPartitions("file", F.asc_nulls_first("line_no"))
        .drop("line_no")
        .write.partitionBy("file")
        .text(path)
    )
    return path


def archived_name(piece: Column) -> Column:
    """Extract the source file name from a chunk's path, relative to the restore directory."""
    # Decode twice: restore_files encodes the name, then Spark escapes it as a partition value.
    encoded_name = F.regexp_extract(piece, r"^file=([^/]*)-\d+/", 1)
    return F.url_decode(F.url_decode(encoded_name))


@contextmanager
def restored_files(lines: DataFrame, with_header: bool = False) -> Iterator[str]:
    """Run ``restore_files`` in a scratch directory, yield the path, and delete the files on exit."""
    with create_scratch_dir(lines.sparkSession, "restored") as scratch_dir:
        yield restore_files(lines, scratch_dir.path, with_header)
