"""Classify captured pages using the blocklist and allowlist rules in effect at fetch time.

If a domain was hijacked for a month, only that month's captures should be blocked. Timestamped list entries are
converted to validity intervals, and an as-of join finds the active intervals for each capture. The join uses a
running aggregate over range partitions, so a host that dominates the captures or entries is spread across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carehouse.operators.frames import prevent_filter_pushdown, union_all
from carehouse.operators.joins import lookup_join
from carehouse.operators.ordered import (
    previous_row,
    running_max,
    with_running_aggregates,
)
from carehouse.sources.scratch import materialize

# In ascending order of priority, used to break ties between entries.
ACTIONS = ("remove", "allow", "block")

VERDICT_COLUMNS = (
    "blocked",
    "list_name",
    "pattern",
    "valid_from",
    "valid_to",
    "active_rules",
)

# Captures the host (group 1) and path (group 2), skipping any scheme, user info and port.
_URL = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)(?::\d*)?(/[^?#\s]*)?"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert list entries to intervals with `list_name`, `pattern`, `action`, `valid_from` and exclusive `valid_to`.

    Each entry has a `list_name`, a `pattern`, an `action` from `ACTIONS`, `effective_at` and an optional
    `expires_at`. A pattern is a host (including its subdomains) with an optional prefix of path segments. An entry
    is valid until it expires or is superseded by a later entry for the same list and pattern; otherwise `valid_to`
    is null. Timestamp ties are broken by highest action priority, then latest expiry. Entries without a host, a
    timestamp or a known action are ignored. A null list name is treated as a separate list.
    """
    expiry = F.col("expires_at") if "expires_at" in entries.columns else F.lit(None)
    normalized = entries.select(
        "list_name",
        _format_pattern(*_parts("pattern")).alias("pattern"),
        F.col("effective_at").cast("timestamp").alias("valid_from"),
        expiry.cast("timestamp").alias("expiry"),
        F.array_position(F.lit(list(ACTIONS)), F.lower("action")).alias("strength"),
    )
    valid_entries = prevent_filter_pushdown(normalized).filter(
        "pattern RLIKE '^[^/]' AND valid_from IS NOT NULL AND strength > 0"
    )
    top_entry = F.max(F.struct("strength", F.isnull("expiry"), "expiry")).alias(
        "winner"
    )
    changes = valid_entries.groupBy("list_name", "pattern", "valid_from").agg(top_entry)
    return (
        with_running_aggregates(
            changes,
            ["list_name", "pattern"],
            [F.desc("valid_from")],
            following=previous_row("valid_from"),
        )
        .select(
            "list_name",
            "pattern",
            F.element_at(
                F.lit(list(ACTIONS)), F.col("winner.strength").cast("int")
            ).alias("action"),
            "valid_from",
            F.least("following.valid_from", "winner.expiry").alias("valid_to"),
        )
        .filter("action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)")
    )


def apply_url_rules(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Add verdict columns for each `url` as of `fetched_at`, using the output of `build_validity_intervals`.

    The rule with the longest host, then the longest path, takes precedence. Ties prefer a block rule, then the list
    name that sorts last. Adds `blocked`, the selected rule's `list_name`, `pattern`, `valid_from` and `valid_to`, and
    the `active_rules` count. Hosts are case-insensitive; paths are case-sensitive. Captures with a null URL, no host
    or a null timestamp match no rules. All rows are preserved, including duplicates, and existing verdict columns
    are overwritten. Every column is shuffled once, so exclude page content from the input.
    """
    intervals = materialize(intervals)
    join_keys = [F.col("url"), F.col("fetched_at").cast("timestamp")]
    candidates = _candidate_patterns(
        captures.select(*join_keys).dropna().distinct(), intervals
    )
    matched = lookup_join(
        candidates,
        intervals.select("pattern", "list_name").distinct(),
        "pattern",
        "inner",
    )

    rules = intervals.select(
        "list_name",
        "pattern",
        F.struct("valid_from", "valid_to", "action").alias("rule"),
    )
    timeline = union_all([matched, rules]).withColumn(
        "at", F.coalesce("fetched_at", "rule.valid_from")
    )
    as_of = with_running_aggregates(
        timeline,
        ["list_name", "pattern"],
        ["at", F.isnull("rule")],
        latest=running_max("rule"),
    )
    active = as_of.filter(
        "rule IS NULL AND latest IS NOT NULL AND coalesce(at < latest.valid_to, true)"
    )

    is_blocked = F.expr("latest.action = 'block' AS blocked")
    priority = F.struct(
        "labels",
        "segments",
        is_blocked,
        "list_name",
        "pattern",
        "latest.valid_from",
        "latest.valid_to",
    )
    verdicts = active.groupBy("url", "fetched_at").agg(
        F.max(priority).alias("best"), F.count("*").alias("active_rules")
    )
    keyed_captures = captures.drop(*VERDICT_COLUMNS).select(
        *join_keys, F.struct("*").alias("row")
    )
    classified = lookup_join(
        keyed_captures, verdicts.select("*", "best.*"), ["url", "fetched_at"]
    )
    return classified.fillna({"blocked": False, "active_rules": 0}).select(
        "row.*", *VERDICT_COLUMNS
    )


def _candidate_patterns(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Generate every `pattern` that could match a capture, with its `labels` and `segments` counts.

    Both counts are capped at their maximum in `intervals`, which bounds the fan-out for deeply nested URLs.
    """
    max_labels, max_segments = intervals.agg(
        *[F.max(F.size(part)) for part in _parts("pattern")]
    ).first()
    host, path = _parts("url")
    parsed = prevent_filter_pushdown(
        captures.withColumns({"host": host, "path": path})
    ).filter("size(host) > 0")
    label_counts = F.sequence(F.lit(1), F.least(F.size("host"), F.lit(max_labels or 1)))
    segment_counts = F.sequence(
        F.lit(0), F.least(F.size("path"), F.lit(max_segments or 0))
    )
    pattern = _format_pattern(
        F.expr("slice(host, -labels, labels)"), F.expr("slice(path, 1, segments)")
    )
    exploded = parsed.withColumn("labels", F.explode(label_counts)).withColumn(
        "segments", F.explode(segment_counts)
    )
    return exploded.select(
        "url", "fetched_at", "labels", "segments", pattern.alias("pattern")
    )


def _parts(url_col: str) -> tuple[Column, Column]:
    """Split a URL into lowercase host labels and path segments."""
    host = F.lower(F.regexp_extract(url_col, _URL, 1))
    path = F.regexp_extract(url_col, _URL, 2)
    return F.array_remove(F.split(host, r"\."), ""), F.array_remove(
        F.split(path, "/"), ""
    )


def _format_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)
