"""Run Python over the texts of a DataFrame, in Arrow batches of bounded size."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwater.llm.arrays import balanced_slices, find_run_offsets

BATCH_BYTES = 2 << 20


class PerWorker:
    """An object that each Python worker builds once from broadcast data and keeps across tasks."""

    def __init__(self, spark: SparkSession, build: Callable[..., Any], *arguments: Any):
        self._build = build
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        """This worker's object."""
        slot = self._shared.value
        if "built" not in slot:
            slot["built"] = self._build(*slot["arguments"])
        return slot["built"]


def share(spark: SparkSession, value: Any) -> PerWorker:
    """Broadcast an object of bounded size whose class the workers need not be able to import."""
    return PerWorker(spark, pickle.loads, cloudpickle.dumps(value))


def column(name: str) -> Column:
    """The column of exactly this name, even if the name holds dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def clean_text(name: str) -> Column:
    """A column as valid UTF-8 that is never null."""
    return F.coalesce(F.make_valid_utf8(column(name).cast("string")), F.lit(""))


def get_passthrough_columns(keep: Sequence[str], added: Iterable[str]) -> list[str]:
    """The kept columns that no added column replaces."""
    taken = {name.lower() for name in added}
    return [name for name in keep if name.lower() not in taken]


def alias_by_position(columns: Sequence[Column]) -> list[Column]:
    """The columns under the names ``_0``, ``_1``..., so that no two of them can clash."""
    return [value.alias(f"_{index}") for index, value in enumerate(columns)]


def to_numpy_arrays(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Some columns of a batch as numpy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Lists, numpy arrays or Arrow arrays as a batch of the given types."""
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def map_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """Like ``mapInArrow``, for a function that yields the columns of each batch in any form."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    layout = to_arrow_schema(fields)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            yield to_record_batch(columns, layout)
            # Workers outlive tasks, and Arrow would keep the most that any of them ever needed.
            pa.default_memory_pool().release_unused()

    convert.__name__ = work.__name__
    return rows.mapInArrow(convert, fields)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], budget: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Recut batches, whose first column is text, into ones with about equally many bytes of it."""
    for batch in batches:
        for rows in balanced_slices(pc.binary_length(batch[0]).to_numpy(), budget):
            yield batch[rows]


def rebatch_by_keys(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], min_rows: int = 1
) -> Iterator[pa.RecordBatch]:
    """Recut sorted batches so that rows with equal keys stay together. Groups must be bounded."""
    held, n_held = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        last_group = int(find_run_offsets(*to_numpy_arrays(batch, *keys))[-2])
        if last_group and n_held + batch.num_rows >= min_rows:
            yield pa.concat_batches([*held, batch[:last_group]])
            held, n_held, batch = [], 0, batch[last_group:]
        held.append(batch)
        n_held += batch.num_rows
    if held:
        yield pa.concat_batches(held)


def map_text_column(
    rows: DataFrame,
    text: str,
    keep: Sequence[str],
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """The kept columns of each row, followed by those that ``compute`` makes of its text."""
    added = StructType.fromDDL(schema)
    keep = get_passthrough_columns(keep, added.names)
    inputs = rows.select(alias_by_position([clean_text(text), *map(column, keep)]))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in rebatch_by_bytes(batches, batch_bytes):
            yield [*batch.columns[1:], *compute(batch[0])]

    work.__name__ = compute.__name__
    outputs = StructType([*inputs.schema.fields[1:], *added.fields])
    return map_batches(inputs, work, outputs).toDF(*keep, *added.names)
