"""Replay a table as successive batches, or as a stream, for incremental jobs.

Used to backfill a job or rerun it on historical data. Rows pass through unchanged.
"""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwater.session import run_concurrently
from tillwater.sources.workspace import create_scratch_dir

REPLAY_BATCHES = 3

# Small row groups let all cores read a batch in parallel even when it has few files.
_ROW_GROUP_SIZE_BYTES = 4 << 20


def split_into_batches(
    df: DataFrame, arrival_col: str, n_batches: int = REPLAY_BATCHES
) -> list[DataFrame]:
    """Split ``df`` into roughly equal batches by ``arrival_col``, which must not contain nulls."""
    quantiles = [i / n_batches for i in range(1, n_batches)]
    cutoffs = df.agg(
        F.percentile_approx(arrival_col, quantiles, 100).cast("array<string>")
    ).first()[0]
    batches, remaining_df = [], df
    for cutoff in cutoffs or []:
        within_cutoff = F.col(arrival_col) <= F.lit(cutoff).cast(
            df.schema[arrival_col].dataType
        )
        batches.append(remaining_df.filter(within_cutoff))
        remaining_df = df.filter(~within_cutoff)
    return [*batches, remaining_df]


def replay_as_stream(
    df: DataFrame, arrival_col: str, n_batches: int = REPLAY_BATCHES
) -> Iterator[DataFrame]:
    """Replay ``df`` through a file stream, yielding the stream after each batch is added."""
    spark = df.sparkSession
    batches = split_into_batches(df, arrival_col, n_batches)
    with create_scratch_dir(spark, "replay") as scratch_dir:

        def stage_batch(batch_id: int) -> None:
            writer = batches[batch_id].write.option(
                "parquet.block.size", _ROW_GROUP_SIZE_BYTES
            )
            writer.parquet(f"{scratch_dir.path}/waiting-{batch_id}")

        batch_ids = range(len(batches))
        run_concurrently(
            spark, [partial(stage_batch, batch_id) for batch_id in batch_ids]
        )
        scratch_dir.create("inbox")
        reader = spark.readStream.schema(df.schema).option("recursiveFileLookup", True)
        stream_df = reader.parquet(f"{scratch_dir.path}/inbox")
        for batch_id in batch_ids:
            scratch_dir.move(f"waiting-{batch_id}", f"inbox/{batch_id}")
            yield stream_df
