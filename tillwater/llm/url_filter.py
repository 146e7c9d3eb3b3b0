"""Filter captured URLs against blocklists and allowlists as of each URL's fetch time.

Domain ownership changes, so a current list says little about a page captured years ago. The dated
entries of each rule are converted to validity intervals, and an as-of join finds the interval
active at each fetch time. Everything runs in the JVM.

An entry has ``list_name``, ``domain``, ``path`` (null: the whole site), ``action`` (``block``,
``allow`` or ``remove``), ``effective_at`` and ``expires_at`` (null: never). The first three
identify its rule. A rule also matches subdomains and subpaths. Paths are normalised before
matching, so ``/a/../%62`` equals ``/b``. Unparseable timestamps are treated as null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwater.llm.batches import column, alias_by_position, get_passthrough_columns
from tillwater.llm.urls import normalise_host, path_segments, url_host, url_path
from tillwater.operators.joins import join_lookup
from tillwater.operators.ordering import with_window_columns
from tillwater.sources.workspace import checkpoint

# In ascending priority, to break ties between entries of a rule with the same effective time.
ACTIONS = ("remove", "allow", "block")

_RULE_KEYS = ["list_name", "pattern"]
_RESULT_COLUMNS = (
    "decision",
    "list_name",
    "pattern",
    "valid_from",
    "valid_to",
    "n_active",
)


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return one row per rule version, with its ``action`` over [``valid_from``, ``valid_to``).

    A version ends when it expires or the next one begins; ``version`` is numbered from 1. Among
    entries with the same effective time, the highest-priority action wins, with its latest expiry.
    Entries without a domain, an effective time or a known action are ignored, and a null list name
    becomes an empty string.
    """
    labels = F.split(normalise_host(F.col("domain")), r"\.")
    segments = path_segments(F.col("path"))
    action = F.lower("action")
    priority = F.array_position(F.lit(list(ACTIONS)), action)
    start = F.col("effective_at").try_cast("timestamp_ntz")
    expiry = F.col("expires_at").try_cast("timestamp_ntz")
    ranked_entry = F.struct(
        priority, expiry.isNull(), expiry.alias("expiry"), action.alias("action")
    )
    versions = (
        entries.filter(labels.isNotNull() & start.isNotNull() & (priority > 0))
        .groupBy(
            F.coalesce("list_name", F.lit("")).alias("list_name"),
            _build_pattern(labels, segments).alias("pattern"),
            F.size(labels).alias("n_labels"),
            F.size(segments).alias("n_segments"),
            start.alias("valid_from"),
        )
        .agg(F.max(ranked_entry).alias("terms"))
    )
    numbered_versions = with_window_columns(
        versions,
        _RULE_KEYS,
        ["valid_from"],
        running={"version": F.lit(1)},
        following={"replaced_at": F.col("valid_from")},
    )
    return numbered_versions.select(
        *(
            *_RULE_KEYS,
            "n_labels",
            "n_segments",
            "version",
            "terms.action",
            "valid_from",
        ),
        F.least("terms.expiry", "replaced_at").alias("valid_to"),
    )


def _explode_url_patterns(fetches: DataFrame, max_labels: int) -> DataFrame:
    """Explode each fetch into one row per combination of host suffix and path prefix."""
    n_labels = F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(max_labels)))
    suffix = F.slice("labels", -F.col("n_labels"), F.col("n_labels"))
    return (
        fetches.withColumn("labels", F.split("host", r"\."))
        .withColumn("segments", path_segments(F.col("path")))
        .withColumn("n_labels", F.explode(n_labels))
        .withColumn("n_segments", F.explode(F.sequence(F.lit(0), F.size("segments"))))
        .select(
            *fetches.columns,
            _build_pattern(suffix, F.slice("segments", 1, F.col("n_segments"))).alias(
                "pattern"
            ),
        )
    )


def _as_of_join(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each probe row to the version of its rule that is active at its ``time``.

    Probes and versions are range-partitioned and sorted together, and a running count of versions
    gives each probe its join key. This avoids skew: no single task receives all the fetches and
    versions of a hot rule, and each probe joins to at most one version.
    """
    starts = intervals.select(
        *_RULE_KEYS, F.col("valid_from").alias("time"), F.lit(1).alias("opens")
    )
    events = probes.withColumn("opens", F.lit(0)).unionByName(
        starts, allowMissingColumns=True
    )
    order_by = ["time", F.desc("opens"), "host", "path"]
    versioned = with_window_columns(
        checkpoint(events), _RULE_KEYS, order_by, running={"version": F.col("opens")}
    )
    matched = join_lookup(
        versioned.filter(F.col("opens") == 0), intervals, [*_RULE_KEYS, "version"]
    )
    is_active = F.col("valid_to").isNull() | (F.col("time") < F.col("valid_to"))
    return matched.filter(is_active & (F.col("action") != "remove"))


def apply_url_rules(
    captures: DataFrame,
    entries: DataFrame,
    *,
    url: str = "url",
    fetched_at: str = "fetched_at",
    keep: Sequence[str] = ("page_id", "url", "fetched_at"),
) -> DataFrame:
    """Add a ``decision``, its rule and validity interval, and the active rule count ``n_active``.

    The most specific active rule decides between ``block`` and ``allow``: the longest domain, then
    the longest path. Ties go to ``block``, then to the first list by name. A capture that matches
    no active rule is ``unlisted``; one without a host or a fetch time is ``unknown``.
    """
    intervals = checkpoint(build_validity_intervals(entries))
    max_labels, max_segments = intervals.agg(
        F.max("n_labels"), F.max("n_segments")
    ).first()

    # Segments beyond the deepest rule cannot affect a match; dropping them improves deduplication.
    keep, fetch_keys = get_passthrough_columns(keep, _RESULT_COLUMNS), [
        "host",
        "path",
        "time",
    ]
    segments = F.slice(path_segments(url_path(column(url))), 1, max_segments or 0)
    fetches = captures.select(
        url_host(column(url)).alias("host"),
        F.array_join(segments, "/").alias("path"),
        column(fetched_at).try_cast("timestamp_ntz").alias("time"),
        *alias_by_position([column(name) for name in keep]),
    )
    patterns = _explode_url_patterns(
        fetches.select(fetch_keys).dropna(), max_labels or 1
    )
    probes = join_lookup(
        patterns, intervals.select(_RULE_KEYS).distinct(), ["pattern"]
    ).distinct()

    precedence = (-F.col("n_labels"), -F.col("n_segments"), F.col("action") != "block")
    rule = F.min(
        F.struct(*precedence, *_RULE_KEYS, "valid_from", "valid_to", "action")
    ).alias("rule")
    decisions = (
        _as_of_join(probes, intervals)
        .groupBy(fetch_keys)
        .agg(rule, F.count("*").alias("n_active"))
    )
    has_host_and_time = F.col("host").isNotNull() & F.col("time").isNotNull()
    result = join_lookup(fetches, decisions, fetch_keys, "left").select(
        *fetches.columns[len(fetch_keys) :],
        F.coalesce(
            "rule.action", F.when(has_host_and_time, "unlisted"), F.lit("unknown")
        ),
        *(f"rule.{name}" for name in _RESULT_COLUMNS[1:-1]),
        F.zeroifnull("n_active"),
    )
    return result.toDF(*keep, *_RESULT_COLUMNS)
