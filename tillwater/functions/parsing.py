"""Parse strings into typed values. Invalid input becomes null regardless of ANSI mode.

Each cast is guarded by a regex because Spark's casts accept more than the file formats allow
(``inf``, ``2025-1``, ``2017.5``) and incur the cost of an exception for every rejected value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DoubleType, IntegerType, StringType

# The grammar of a Java floating-point literal.
_DECIMAL = r"(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_HEXADECIMAL = r"0[xX](?:\p{XDigit}++\.?+\p{XDigit}*+|\.\p{XDigit}++)[pP][+-]?+\d++"
_LITERAL = rf"(?:{_DECIMAL}|{_HEXADECIMAL})[dDfF]?+"


def _padded_number_pattern(pattern: str) -> str:
    return rf"\A[\x00-\x20]*+[+-]?+(?:{pattern})[\x00-\x20]*+\z"


def parse_number(text: Column, allow_non_finite: bool = False) -> Column:
    """Parse a floating-point literal such as ``+4.10``, ``.1``, ``410E-2`` or ``4.10d``.

    If ``allow_non_finite`` is set, also accept the exact strings ``NaN`` and ``Infinity``.
    """
    pattern = f"{_LITERAL}|NaN|Infinity" if allow_non_finite else _LITERAL
    return F.when(text.rlike(_padded_number_pattern(pattern)), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed string of digits as a 32-bit integer."""
    return F.when(text.rlike(_padded_number_pattern(r"\d++")), text.try_cast("int"))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format, allowing surrounding spaces."""
    return F.when(
        text.rlike(r"\A *+(?!0000)\d{4}-\d\d-\d\d *+\z"), text.try_cast("date")
    )


_PARSERS = {
    StringType(): lambda text: text,
    DoubleType(): parse_number,
    IntegerType(): parse_integer,
    DateType(): parse_date,
}


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a field as the data type declared in its schema."""
    return _PARSERS[data_type](text)
