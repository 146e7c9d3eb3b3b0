"""Deterministic, size-limited training samples, independent of row order and partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwater.operators.joins import join_lookup
from tillwater.operators.ordering import top_n_per_group

_HASH_RANGE = 1 << 62


def sample_per_class(
    df: DataFrame, label: str, size: int, sample_key: Column
) -> DataFrame:
    """Sample up to ``size`` rows per non-null ``label`` value, using a hash of ``sample_key``.

    Class counts are computed first so the scan can filter out nearly all unselected rows. Rows are
    deduplicated by ``sample_key`` within each class so duplicates cannot dominate the sample.
    """
    fraction = F.least(F.lit(1.0), (size + 4 * size**0.5) / F.count("*"))
    fractions = df.groupBy(label).agg(fraction.alias("_share"))
    hashed = join_lookup(df, fractions, [label]).withColumn(
        "_draw", F.pmod(F.xxhash64(sample_key), F.lit(_HASH_RANGE))
    )
    candidates = hashed.filter(F.col("_draw") <= F.col("_share") * _HASH_RANGE)
    deduplicated = candidates.dropDuplicates([label, "_draw"])
    return top_n_per_group(deduplicated, [label], ["_draw"], size, "_number").select(
        df.columns
    )
