"""Filter captures against URL blocklists and allowlists as of each page's fetch time.

Lists are provided as timestamped entries with these columns:

- `list_name`: the list the entry belongs to. Each list has an independent history.
- `pattern`: a host, which also matches its subdomains, and an optional path prefix.
- `action`: `block`, `allow`, or `remove` to delete the pattern from the list.
- `listed_at`: when the entry takes effect, superseding the pattern's previous entry on that list.
- `expires_at`: when the entry expires. The column is optional and nullable.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.llm.bloom import sparse_join
from kerbline.llm.frames import (
    alias_columns,
    broadcast_if_small,
    quoted_col,
    unnest_columns,
    nest_columns,
)
from kerbline.operators.hot_keys import SLICE, HotKeys
from kerbline.operators.timeline import Timeline
from kerbline.sources.scratch import Scratch, materialize
from kerbline.sources.values import compute_aggregates

BLOCK, ALLOW, REMOVE = "block", "allow", "remove"

_KEY = ["rule", "list_name"]
# Skips the scheme, user and port. Unlike `parse_url`, it also extracts the host of a malformed URL.
_HOST_AND_PATH = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]/]*\]|[^/?#:\s]*)(?::\d*)?(/[^?#]*)?"
)


def flag_blocked_captures(
    captures: DataFrame,
    entries: DataFrame,
    url_column: str = "url",
    time_column: str = "fetched_at",
) -> DataFrame:
    """Add a `blocked` flag to each capture, plus the deciding entry if one was active.

    The entry's `rule`, `list_name`, `action`, `valid_from` and `valid_to` are added. If several
    match, precedence goes to the longest host, then the longest path, then a block, then the list
    name that sorts last. Hosts match case-insensitively; paths match exactly, by whole segments.

    A capture without a host or timestamp is not blocked. Duplicate captures are all returned with
    the same result. Output columns overwrite input columns of the same name. If `entries` is
    empty, nothing is blocked. If `captures` is empty, so is the result.
    """
    entry_fields = ("rule", "list_name", "action", "valid_from", "valid_to")
    flagged = _apply_url_rules(captures, entries, url_column, time_column)
    return unnest_columns(
        flagged, "blocked", **{name: F.col("entry")[name] for name in entry_fields}
    )


def drop_blocked(
    captures: DataFrame,
    entries: DataFrame,
    url_column: str = "url",
    time_column: str = "fetched_at",
) -> DataFrame:
    """Drop the captures that `flag_blocked_captures` marks as blocked. Columns are unchanged."""
    return unnest_columns(
        _apply_url_rules(captures, entries, url_column, time_column).where(
            "not blocked"
        )
    )


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return the intervals [`valid_from`, `valid_to`) in which a list blocked or allowed a `rule`.

    A null `valid_to` means open-ended. Entries with the same list, rule and timestamp are
    deduplicated by action (block over allow over remove), then by latest expiry. Entries without
    a host, a timestamp or a known action are ignored. A null list name becomes an empty string.
    """
    expiry = F.col("expires_at") if "expires_at" in entries.columns else F.lit(None)
    pattern = F.col("pattern")
    changes = entries.select(
        *alias_columns(
            rule=_format_rule(_host_labels(pattern), _path_segments(pattern)),
            list_name=F.coalesce("list_name", F.lit("")),
            action=F.lower(F.trim("action")),
            valid_from=F.col("listed_at").cast("timestamp"),
            expires_at=expiry.cast("timestamp"),
        )
    )
    action_priority = F.array_position(F.lit([REMOVE, ALLOW, BLOCK]), F.col("action"))
    is_valid = (
        F.col("rule").rlike("^[^/]") & F.isnotnull("valid_from") & (action_priority > 0)
    )
    tiebreakers = [action_priority.desc(), F.desc_nulls_first("expires_at")]
    valid_to = F.least("replaced_at", "expires_at").alias("valid_to")
    return (
        Timeline.of(
            materialize(changes).where(is_valid), _KEY, "valid_from", tiebreakers
        )
        .with_next("replaced_at", F.col("valid_from"))
        .select(*_KEY, "action", "valid_from", valid_to)
        .where(
            (F.col("action") != REMOVE)
            & _is_before(F.col("valid_from"), F.col("valid_to"))
        )
    )


def _apply_url_rules(
    captures: DataFrame, entries: DataFrame, url_column: str, time_column: str
) -> DataFrame:
    nested = nest_columns(
        captures,
        url=quoted_col(url_column),
        time=quoted_col(time_column).cast("timestamp"),
    )
    with Scratch(captures.sparkSession) as scratch:
        intervals = scratch.keep(build_validity_intervals(entries))
        rules = scratch.keep(intervals.select(*_KEY).distinct())
        candidates = scratch.keep(
            _match_candidate_rules(
                nested.select("url", "time").dropna().distinct(), rules
            )
        )
        precedence = F.struct(
            *_rule_depths(F.col("rule")),
            "action",
            "list_name",
            "rule",
            "valid_from",
            "valid_to",
        )
        active_entries = _join_intervals_as_of(candidates, intervals).groupBy(
            "url", "time"
        )
        best_matches = materialize(active_entries.agg(F.max(precedence).alias("entry")))
    joined = sparse_join(nested, best_matches, ["url", "time"], "left")
    return joined.withColumn("blocked", F.col("entry.action").eqNullSafe(BLOCK))


def _match_candidate_rules(fetches: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each fetch to every rule on any list that matches its URL, regardless of time.

    Each URL is exploded into all combinations of host suffix and path prefix, up to the maximum
    rule depth. This turns pattern matching into an equi-join.
    """
    depths = rules.select(*_rule_depths(F.col("rule")))
    max_depths = compute_aggregates(
        depths, labels=F.max("labels"), segments=F.max("segments")
    )
    url = F.col("url")
    num_labels = F.least(F.size("host"), F.lit(max_depths.labels or 1))
    num_segments = F.least(F.size("path"), F.lit(max_depths.segments or 0))
    rule = _format_rule(
        F.slice("host", -F.col("labels"), "labels"), F.slice("path", 1, "segments")
    )
    return (
        fetches.withColumns({"host": _host_labels(url), "path": _path_segments(url)})
        .withColumn(
            "labels",
            F.explode(F.when(num_labels > 0, F.sequence(F.lit(1), num_labels))),
        )
        .withColumn("segments", F.explode(F.sequence(F.lit(0), num_segments)))
        .select("url", "time", rule.alias("rule"))
        .join(broadcast_if_small(rules), "rule")
    )


def _join_intervals_as_of(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join candidates to their rule's active interval, dropping those without one.

    Both inputs are unioned and sorted, and the latest interval is forward-filled, which avoids a
    per-rule cross join. Hot keys are split into time slices to mitigate skew.
    """
    period = F.struct("action", "valid_from", "valid_to").alias("period")
    intervals = intervals.select(
        *_KEY, F.col("valid_from").alias("time"), "valid_to", period
    )
    events = candidates.unionByName(intervals, allowMissingColumns=True)
    keys = _KEY
    if hot_keys := HotKeys.find(events, _KEY, "time"):
        keys = [*_KEY, SLICE]
        num_partitions = (
            int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            + hot_keys.slices
        )
        candidates = hot_keys.spread_points(candidates, "time")
        intervals = hot_keys.spread_periods(intervals, "time", "valid_to")
        events = candidates.unionByName(
            intervals, allowMissingColumns=True
        ).repartition(num_partitions, *keys)
    fill_window = (
        Window.partitionBy(*keys)
        .orderBy("time", F.isnull("period"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        events.withColumn(
            "period", F.last("period", ignorenulls=True).over(fill_window)
        )
        .dropna(subset=["url", "period"])
        .select("url", "time", *_KEY, "period.*")
        .where(_is_before(F.col("time"), F.col("valid_to")))
    )


def _host_labels(url: Column) -> Column:
    labels = F.split(F.lower(F.regexp_extract(url, _HOST_AND_PATH, 1)), r"\.")
    return F.array_remove(F.array_remove(labels, ""), "*")


def _path_segments(url: Column) -> Column:
    return F.array_remove(
        F.split(F.rtrim(F.regexp_extract(url, _HOST_AND_PATH, 2)), "/"), ""
    )


def _format_rule(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.concat_ws(".", labels), segments)


def _rule_depths(rule: Column) -> list[Column]:
    num_labels = F.size(F.split(F.substring_index(rule, "/", 1), r"\."))
    return alias_columns(labels=num_labels, segments=F.size(F.split(rule, "/")) - 1)


def _is_before(time: Column, end: Column) -> Column:
    return F.coalesce(time < end, F.lit(True))
