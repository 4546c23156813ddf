"""Point-in-time filtering of web captures against blocklists and allowlists, as of each page's fetch time.

Only DataFrame operations are used. A pattern is a host, which also matches its subdomains, with an optional path
prefix: ``example.com/forum`` matches ``https://www.example.com/forum/12?page=2`` but not
``example.com/forums``. Scheme, user, port, query, fragment, empty path segments and host case are ignored.

Time columns are dates or timestamps. Both entries and captures may be skewed toward the same pattern: its history
is never sorted in a single task, and a capture is joined only to those of its intervals near the fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscout.operators.skew import lookup_join
from shelfscout.workspace import materialize

BLOCK, ALLOW, REMOVE = "block", "allow", "remove"

# Group 1 is the host, which may be a bracketed IPv6 address. Group 2 is the path.
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"

# Patterns with at most this many intervals skip time bucketing, so a capture is joined to all of their intervals.
_SHORT_HISTORY_THRESHOLD = 16

# Time buckets are 2 ** scale microseconds wide. The scales in use are _SCALE_STEP apart.
_SCALE_STEP, _ABOUT_A_DAY, _ALL_TIME = 4, 36, 63
_EARLIEST, _LATEST = -(1 << 63), (1 << 63) - 1


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert dated entries (list_name, pattern, action, dated_at) into a validity interval for each rule.

    Returns list_name, the normalized pattern, action, valid_from and valid_to (exclusive; null while still active).
    A "block" or "allow" rule is active until the same list changes the pattern's action, and "remove" ends it.
    An entry that repeats the current action does not start a new interval. For entries with the same time, block
    takes precedence over allow, and both over remove.

    A null time means an unbounded start and produces a null valid_from. Entries with no host or an unknown action are
    ignored, as are other columns. A null list_name is treated as a list of its own.
    """
    priority = F.array_position(
        F.lit([REMOVE, ALLOW, BLOCK]), F.lower(F.trim("action"))
    )
    labels = _labels("pattern")
    segments = _segments("pattern")
    valid = entries.where((priority > 0) & (F.size(labels) > 0)).select(
        "list_name",
        _pattern(labels, segments).alias("pattern"),
        F.col("dated_at").alias("valid_from"),
        F.lower(F.trim("action")).alias("action"),
        priority.alias("strength"),
    )
    deduped = valid.groupBy("list_name", "pattern", "valid_from").agg(
        F.max_by("action", "strength").alias("action")
    )
    day = F.shiftright(
        _microseconds("valid_from", dict(deduped.dtypes)["valid_from"]), _ABOUT_A_DAY
    )
    history = _with_adjacent_value(
        deduped.withColumn("day", day), "action", -1, "before"
    )
    changes = history.where("action IS DISTINCT FROM before")
    intervals = _with_adjacent_value(changes, "valid_from", 1, "valid_to").where(
        F.col("action") != REMOVE
    )
    return intervals.select("list_name", "pattern", "action", "valid_from", "valid_to")


def classify_captures(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return each distinct (page_id, url, fetched_at) with a ``blocked`` flag and the rule that determined it.

    The rule columns are list_name, pattern, action, valid_from and valid_to, all null if no rule matched. Among the
    rules active at fetched_at, the longest host takes precedence, then the longest path, then block over allow.

    A capture with a null fetched_at is evaluated against the currently active rules. A URL that is null or has no host
    matches no rule. Other columns are dropped so that page contents are never shuffled.
    """
    rules = materialize(intervals)
    n_labels = F.size(_labels("pattern"))
    n_segments = F.size(_segments("pattern"))
    max_labels, max_segments = rules.agg(F.max(n_labels), F.max(n_segments)).first()
    precedence = [
        n_labels.alias("labels"),
        n_segments.alias("segments"),
        (F.col("action") == BLOCK).alias("blocks"),
    ]
    rules = rules.select(
        "pattern", F.struct(*precedence, *intervals.columns).alias("rule")
    )

    captures = captures.select("page_id", "url", "fetched_at")
    queries = _with_covering_patterns(captures, max_labels or 1, max_segments or 0)
    active = join_candidate_rules(queries, rules).where(
        "coalesce(rule.valid_from <= fetched_at, true) AND (rule.valid_to IS NULL OR fetched_at < rule.valid_to)"
    )
    return (
        captures.unionByName(active.drop("pattern"), allowMissingColumns=True)
        .groupBy(*captures.columns)
        .agg(F.max("rule").alias("rule"))
        .select(
            *captures.columns,
            F.coalesce("rule.blocks", F.lit(False)).alias("blocked"),
            *(f"rule.{name}" for name in intervals.columns),
        )
    )


def join_candidate_rules(queries: DataFrame, rules: DataFrame) -> DataFrame:
    """Join (pattern, fetched_at, ...) once to each (pattern, rule) active at that time, plus a few false positives.

    In a long history, each interval is assigned to the one or two time buckets it overlaps, at the finest scale whose
    buckets are at least as long as it is. A list's intervals are disjoint, so at most 18 share a bucket. A capture
    probes its own bucket at each scale its pattern uses. Open intervals and short histories use the all-time scale.
    """
    time_type = (
        queries.select("fetched_at").union(rules.select("rule.valid_from")).dtypes[0][1]
    )
    start, end, time = (
        _microseconds(name, time_type)
        for name in ("rule.valid_from", "rule.valid_to", "fetched_at")
    )
    rule_scale = F.least(
        F.ceil(F.log2(end - start) / _SCALE_STEP) * _SCALE_STEP, F.lit(_ALL_TIME)
    ).cast("int")
    histories = rules.groupBy("pattern").agg(
        F.count("*").alias("length"), F.collect_set(rule_scale).alias("scales")
    )
    long_histories = materialize(
        histories.where(F.col("length") > _SHORT_HISTORY_THRESHOLD).drop("length")
    )

    def to_time_bucket(microseconds: Column, default: int) -> Column:
        return F.call_function(
            "shiftright", F.coalesce(microseconds, F.lit(default)), F.col("scale")
        )

    join_key = F.struct("pattern", "scale", "period").alias("slot")
    bucketed = (
        lookup_join(rules, long_histories, "pattern", "left")
        .withColumn(
            "scale", F.when(F.col("scales").isNull(), _ALL_TIME).otherwise(rule_scale)
        )
        .withColumn(
            "period",
            F.explode(
                F.sequence(
                    to_time_bucket(start, _EARLIEST), to_time_bucket(end, _LATEST)
                )
            ),
        )
    )
    probes = (
        lookup_join(queries, long_histories, "pattern", "left")
        .withColumn("scale", F.explode(F.coalesce("scales", F.lit([_ALL_TIME]))))
        .withColumn("period", to_time_bucket(time, _LATEST))
    )
    return lookup_join(
        probes.select(*queries.columns, join_key),
        bucketed.select(join_key, "rule"),
        "slot",
    ).drop("slot")


def _with_adjacent_value(
    history: DataFrame, column: str, offset: int, alias: str
) -> DataFrame:
    """Add ``column`` from the next (``offset`` 1) or previous (-1) entry of the same list and pattern as ``alias``.

    The first window is partitioned by ``day``. Only each day's first and last entries are windowed across days.
    """
    by_day = Window.partitionBy("list_name", "pattern", "day").orderBy("valid_from")
    is_inner = (
        F.lag("action").over(by_day).isNotNull()
        & F.lead("action").over(by_day).isNotNull()
    )
    df = history.withColumns(
        {
            alias: F.lead(column, offset).over(by_day),
            "inner_day": F.when(is_inner, F.col("day")),
        }
    )
    across_days = Window.partitionBy("list_name", "pattern", "inner_day").orderBy(
        "valid_from"
    )
    return df.withColumn(
        alias, F.coalesce(alias, F.lead(column, offset).over(across_days))
    ).drop("inner_day")


def _microseconds(time_col: str, time_type: str) -> Column:
    """Convert to epoch microseconds. Naive values skip time zone conversion, since DST changes could reorder them."""
    if time_type not in ("date", "timestamp_ntz"):
        return F.unix_micros(F.col(time_col).cast("timestamp"))
    elapsed = F.col(time_col).cast("timestamp_ntz") - F.expr(
        "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    )
    return (elapsed.cast("decimal(19, 6)") * 1_000_000).cast("bigint")


def _with_covering_patterns(
    captures: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Explode each capture into one row per pattern that would match it, up to the longest listed host and path."""
    return (
        captures.select(
            "*",
            _labels("url").alias("labels"),
            F.slice(_segments("url"), 1, max_segments).alias("path"),
        )
        .where("size(labels) > 0")
        .selectExpr(
            "*", f"explode(sequence(1, least(size(labels), {max_labels}))) AS suffix"
        )
        .selectExpr("*", "explode(sequence(0, size(path))) AS prefix")
        .select(
            *captures.columns,
            _pattern(
                F.expr("slice(labels, -suffix, suffix)"),
                F.expr("slice(path, 1, prefix)"),
            ).alias("pattern"),
        )
    )


def _labels(url_col: str) -> Column:
    return F.array_remove(
        F.split(F.lower(F.regexp_extract(url_col, _URL_PATTERN, 1)), r"\."), ""
    )


def _segments(url_col: str) -> Column:
    return F.array_remove(F.split(F.regexp_extract(url_col, _URL_PATTERN, 2), "/"), "")


def _pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.concat_ws(".", labels), segments)
