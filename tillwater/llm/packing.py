"""Split documents into power-of-two training sequences with no padding or cross-document spans.

A document of 4096 + 512 + 8 + 1 tokens becomes four sequences of those lengths. Sequences of equal
length form a bucket, and a training batch takes a fixed number of tokens from one bucket. See
Pouransari et al., "Dataset Decomposition" (2024).
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwater.llm.arrays import sizes_to_offsets, concat_ranges
from tillwater.llm.batches import (
    rebatch_by_bytes,
    clean_text,
    column,
    map_batches,
    alias_by_position,
    get_passthrough_columns,
)
from tillwater.llm.encoding import broadcast_encoder

_SEQUENCE_SCHEMA = (
    "start long, length long, doc_tokens long, ids binary, "
    "bucket int, batch_id long, sequence_id long"
)
# A sequence id bit-packs the bucket, the partition id and the index within that pair.
_PARTITION_BITS, _PLACE_BITS = 25, 33


def split_into_power_of_two_chunks(
    n_tokens: np.ndarray, max_bucket: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and bucket (log2 of the length) of each chunk, in text order."""
    buckets = np.arange(max_bucket, -1, -1)
    chunk_counts = n_tokens[:, None] >> buckets
    chunk_counts[:, 1:] &= 1
    doc_idx = np.repeat(np.arange(len(n_tokens)), chunk_counts.sum(axis=1))
    return doc_idx, np.repeat(np.tile(buckets, len(n_tokens)), chunk_counts.ravel())


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    *,
    end_id: int,
    max_length: int = 4096,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and return one row per sequence.

    Every token belongs to exactly one sequence. A sequence covers ``length`` = 2 ** ``bucket`` of
    its document's ``doc_tokens`` tokens, beginning at ``start``; ``ids`` stores them as
    little-endian uint32. Sequences with the same ``batch_id`` share a bucket and total
    ``max_length`` tokens, except in each partition's last batch for that bucket.

    Buckets are filled per partition to avoid a shuffle, so ``sequence_id`` is unique but depends
    on the partitioning. A null or empty text yields one sequence containing only ``end_id``. Rows
    are packed independently, including those with a duplicate or null id.
    """
    if not 0 < max_length < 1 << 31 or max_length & (max_length - 1):
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    max_bucket = max_length.bit_length() - 1
    encoder = broadcast_encoder(docs.sparkSession, tokenizer)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        bucket_sizes = np.zeros(max_bucket + 1, np.int64)
        for batch in rebatch_by_bytes(batches):
            ids, offsets = encoder.get().ids(batch[0])
            ids = np.insert(ids, offsets[1:], end_id)
            n_tokens = np.diff(offsets) + 1
            doc_idx, bucket = split_into_power_of_two_chunks(n_tokens, max_bucket)
            chunk_offsets = sizes_to_offsets(1 << bucket)
            chunks = pa.Array.from_buffers(
                pa.large_binary(),
                len(bucket),
                [None, pa.py_buffer(chunk_offsets * ids.itemsize), pa.py_buffer(ids)],
            )

            order = np.argsort(bucket, kind="stable")
            doc_idx, bucket = doc_idx[order], bucket[order]
            chunk_counts = np.bincount(bucket, minlength=len(bucket_sizes))
            sequence_idx = concat_ranges(bucket_sizes, chunk_counts)
            bucket_sizes += chunk_counts
            sequence_id = (
                (bucket << _PARTITION_BITS | batch[1][0].as_py()) << _PLACE_BITS
            ) | sequence_idx
            yield [
                *(passthrough.take(doc_idx) for passthrough in batch.columns[2:]),
                chunk_offsets[order] - sizes_to_offsets(n_tokens)[doc_idx],
                1 << bucket,
                n_tokens[doc_idx],
                chunks.take(order),
                bucket,
                sequence_id - sequence_idx % (max_length >> bucket),
                sequence_id,
            ]

    sequence_schema = StructType.fromDDL(_SEQUENCE_SCHEMA)
    keep = get_passthrough_columns(keep, sequence_schema.names)
    inputs = docs.select(
        alias_by_position(
            [clean_text(text), F.spark_partition_id(), *map(column, keep)]
        )
    )
    output_schema = StructType([*inputs.schema.fields[2:], *sequence_schema.fields])
    return map_batches(inputs, pack_partition, output_schema).toDF(
        *keep, *sequence_schema.names
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences to a new Parquet directory, partitioned by bucket and sorted by batch."""
    sorted_sequences = sequences.sortWithinPartitions("bucket", "sequence_id")
    sorted_sequences.write.partitionBy("bucket").parquet(path)
