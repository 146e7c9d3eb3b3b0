"""String helpers for trimming, blank-line detection and name normalisation."""

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Padding is every character up to U+0020: space, tab and the other control characters.
PADDING = "".join(map(chr, range(0x21)))

# Matches one or more characters with the Unicode White_Space property.
_WHITE_SPACE = re.compile(
    r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"
)


def strip_padding(text: Column) -> Column:
    """Strip leading and trailing padding; unlike ``trim``, this also removes tabs."""
    # Trimming a set of characters is slow, and nearly every line has nothing to trim.
    is_trimmed = (text >= "!") & (text.substr(-1, 1) >= "!")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(PADDING)))


def has_content(text: Column) -> Column:
    """Check whether the text contains any non-padding character."""
    # Comparing the first byte short-circuits the regex for nearly every line.
    return (text >= "!") | text.rlike(r"[^\x00-\x20]")


def _normalise(name: str) -> str | None:
    return (
        unicodedata.normalize("NFC", _WHITE_SPACE.sub(" ", name).strip(" ").lower())
        or None
    )


def normalise_name(name: Column) -> Column:
    """Normalise whitespace, case and Unicode form; blank names become null.

    Spark has no Unicode normalisation, so this uses a pandas UDF. Deduplicate the names first.
    """

    @F.pandas_udf("string")
    def normalise(names: pd.Series) -> pd.Series:
        return names.map(_normalise, na_action="ignore")

    return normalise(name)
