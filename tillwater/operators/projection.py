"""A projection that blocks predicate pushdown."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns without letting a downstream filter re-evaluate them.

    Spark pushes a filter below a plain projection by inlining the expressions into it, and so
    parses each line several times. Filters on the output of a generator are not pushed down.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", F.inline(F.array(values)))
