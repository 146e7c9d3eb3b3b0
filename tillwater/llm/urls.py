"""Column expressions for parsing URLs. Malformed input never raises an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?"  # scheme and userinfo
    r"(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*"  # host and port
    r"([^?#\s]*)"  # path
)


def normalise_host(host: Column) -> Column:
    """Lowercase a hostname and trim dots and spaces, returning null if the result is empty."""
    return F.nullif(F.btrim(F.lower(host), F.lit(". ")), F.lit(""))


def _extract_url_part(url: Column, group_idx: int) -> Column:
    # Browsers treat a backslash as a slash, so in "a\@b" the host is "a" rather than "b".
    return F.regexp_extract(
        F.replace(url, F.lit("\\"), F.lit("/")), _URL_PATTERN, group_idx
    )


def url_host(url: Column) -> Column:
    """Return the normalised host without userinfo or port, or null if the URL has no host."""
    return normalise_host(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Return the URL path without the query string or fragment."""
    return _extract_url_part(url, 2)


def _normalise_escapes(segment: Column) -> Column:
    """Percent-decode a segment, re-encoding only ``%`` and ``/`` to keep this idempotent."""
    decoded = F.coalesce(
        F.try_url_decode(F.replace(segment, F.lit("+"), F.lit("%2B"))), segment
    )
    return F.replace(
        F.replace(decoded, F.lit("%"), F.lit("%25")), F.lit("/"), F.lit("%2F")
    )


def _resolve_segment(reached: Column, segment: Column) -> Column:
    parent = F.slice(reached, 1, F.greatest(F.size(reached) - 1, F.lit(0)))
    return F.when(segment == "..", parent).otherwise(F.array_append(reached, segment))


def path_segments(path: Column) -> Column:
    """Split a path into non-empty segments, normalised as a web server would interpret them.

    Percent escapes are decoded, and ``.`` and ``..`` are resolved. A segment with a malformed
    escape is treated literally. A null path returns an empty array.
    """
    parts = F.array_remove(F.split(F.coalesce(path, F.lit("")), "/"), "")
    decoded = F.array_remove(F.transform(parts, _normalise_escapes), ".")
    resolved = F.aggregate(decoded, F.array().cast("array<string>"), _resolve_segment)
    is_normalised = ~path.rlike(r"%|(?:^|/)\.")
    return (
        F.when(is_normalised, parts)
        .when(F.array_contains(decoded, ".."), resolved)
        .otherwise(decoded)
    )
