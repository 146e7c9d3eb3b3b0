"""Join a large, possibly skewed table to a lookup table whose size is only known at runtime."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, NumericType, StringType, StructType

from tillwater import limits
from tillwater.sources.workspace import checkpoint

# Maximum number of hot keys to salt. Any other key accounts for less than 0.1% of the rows.
_SALTED_KEYS = 1000
_BYTES_PER_ROW, _BYTES_PER_FIELD = 32, 8


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        n_bytes = F.octet_length(value).cast("long")
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        n_bytes = F.array_size(value).cast("long") * _BYTES_PER_FIELD
    elif isinstance(data_type, ArrayType):
        n_bytes = F.aggregate(
            value,
            F.lit(0).cast("long"),
            lambda acc, x: acc + _estimate_size_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, StructType):
        n_bytes = sum(
            _estimate_size_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    else:
        return F.lit(_BYTES_PER_FIELD)
    return F.zeroifnull(n_bytes) + _BYTES_PER_FIELD


def fits_broadcast(rows: DataFrame) -> Column:
    """Return an aggregate that checks if the estimated uncompressed size fits the broadcast limit."""
    row_bytes = sum(
        _estimate_size_bytes(rows[field.name], field.dataType) for field in rows.schema
    )
    total_bytes = F.zeroifnull(F.sum(row_bytes + _BYTES_PER_ROW))
    return total_bytes <= limits.get_max_broadcast_bytes(rows.sparkSession)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, salting each hot key in ``rows`` in proportion to its row count.

    Only the lookup rows for hot keys are replicated. The salt is derived from the partition id,
    so duplicate rows can get different salts and task retries assign the same ones.

    Pass ``key_counts`` with ``n_rows`` per key, including null keys, to avoid recounting them.
    """
    keys = list(keys)
    rows_per_task = limits.get_max_rows_per_task(rows.sparkSession)
    join_key = F.struct(*keys).alias("_key")
    if key_counts is None:
        counts = rows.groupBy(join_key).agg(F.count("*").alias("n_rows"))
    else:
        counts = key_counts.select(join_key, "n_rows")
    hot_keys = checkpoint(
        counts.select(
            "_key", F.ceil(counts.n_rows / rows_per_task).cast("int").alias("_n_salts")
        )
        .filter(F.col("_n_salts") > 1)
        .orderBy(F.desc("_n_salts"))
        .limit(_SALTED_KEYS)
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        # Struct fields compare null-safely, so skewed null keys are salted like any other hot key.
        keyed_df = df.withColumn("_key", F.struct(*keys))
        joined_df = keyed_df.join(F.broadcast(hot_keys), "_key", "left")
        return joined_df.select(*df.columns, salt.alias("_salt"))

    n_salts = F.coalesce("_n_salts", F.lit(1))
    salted_df = add_salt(rows, F.pmod(F.spark_partition_id(), n_salts))
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_df.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


class Lookup:
    """A lookup table with few rows per key, checkpointed and sized once for reuse across joins."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self.rows = checkpoint(rows)
        self.keys = list(keys)
        self.is_small = self.rows.agg(fits_broadcast(self.rows)).first()[0]

    def join_to(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Use a broadcast join if the lookup is small enough, otherwise a salted shuffle join.

        ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``, with ``rows`` on the left.
        """
        if self.is_small:
            return rows.join(F.broadcast(self.rows), self.keys, how)
        return salted_join(rows, self.rows, self.keys, how)


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table that is used only once; see ``Lookup``."""
    return Lookup(lookup, keys).join_to(rows, how)
