"""Evaluate web captures against a blocklist as of each capture's fetch time.

Timestamped entries are converted to validity intervals. Each capture is expanded into the patterns that could match
its URL, and an as-of join finds the active interval for each. Every step uses built-in Spark functions, and neither
side has to be small: the join never pairs a hot host's captures with its entire rule history.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waymark.llm.rows import wrap_rows, unwrap_rows
from waymark.plans.joins import skew_aware_join
from waymark.plans.layout import union_all
from waymark.plans.workspace import materialize, materialize_with_metric

# Actions in ascending priority. Among entries with the same pattern and timestamp, the highest priority wins.
ACTIONS = ["remove", "allow", "block"]

# Scheme and user, both optional, then the host (group 1), the port and the path (group 2).
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
# Timestamps are in microseconds, so a time bucket spans about 72 minutes.
_TIME_BUCKET_BITS = 32


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build ``(pattern, action, category, valid_from, valid_to)`` intervals that do not overlap within a pattern.

    ``entries`` is ``(pattern, action, category, listed_at, expires_at)``. A pattern is a domain with an optional path,
    and also matches subdomains and subpaths. The action is ``block``, ``allow`` or ``remove``. An entry is valid from
    ``listed_at`` until it expires or the pattern's next entry supersedes it (end exclusive); a null ``valid_to`` is
    open-ended. Entries missing a host, a known action or ``listed_at`` are ignored.
    """
    labels, segments = _split_url(F.col("pattern"))
    priority = F.array_position(F.lit(ACTIONS), F.col("action"))
    listed_at, expires_at = (
        F.col(name).cast("timestamp").alias(name)
        for name in ("listed_at", "expires_at")
    )
    never_expires = F.col("expires_at").isNull()
    entry = F.struct(
        priority.alias("strength"),
        never_expires.alias("lasting"),
        expires_at,
        "action",
        "category",
    )
    changes = (
        entries.filter(
            (F.size(labels) > 0) & (priority > 0) & F.col("listed_at").isNotNull()
        )
        .groupBy(_build_pattern(labels, segments).alias("pattern"), listed_at)
        .agg(F.max(entry).alias("entry"))
    )
    # Negate the timestamps so that the forward fill gives each entry the next entry's listed_at.
    reversed_changes = changes.withColumns(
        {"instant": -F.unix_micros("listed_at"), "value": F.col("listed_at")}
    )
    intervals = _forward_fill(materialize(reversed_changes)).select(
        "pattern",
        "entry.action",
        "entry.category",
        F.col("listed_at").alias("valid_from"),
        F.least("preceding", "entry.expires_at").alias("valid_to"),
    )
    return intervals.filter(
        "action != 'remove' AND (valid_to IS NULL OR valid_from < valid_to)"
    )


def apply_url_rules(
    captures: DataFrame,
    entries: DataFrame,
    url_col: str = "url",
    time_col: str = "fetched_at",
) -> DataFrame:
    """Add ``blocked`` and the applied ``rule`` (a :func:`build_validity_intervals` row, or null) to each capture.

    The most specific entry active at fetch time wins: the one with the most host labels, then the longest path.
    Host case, scheme, user, port, query and fragment are ignored; labels and path segments must match in full.
    A capture with no timestamp or no host matches no entry and is not blocked. An empty list blocks nothing.
    Duplicate rows are kept, and other columns pass through.
    """
    labels, segments = _split_url(F.col("pattern"))
    depths = {"n_labels": F.size(labels), "n_segments": F.size(segments)}
    max_depths = F.struct(
        *(F.coalesce(F.max(name), F.lit(0)).alias(name) for name in depths)
    )
    intervals, max_depths = materialize_with_metric(
        build_validity_intervals(entries).withColumns(depths), max_depths
    )

    fetch_key = F.struct(
        F.col(url_col).alias("url"),
        F.unix_micros(F.col(time_col).cast("timestamp")).alias("instant"),
    )
    fetches = captures.select(fetch_key.alias("fetch")).filter(
        "fetch.instant IS NOT NULL"
    )
    candidates = _expand_candidate_patterns(fetches, *max_depths)
    probes = materialize(
        skew_aware_join(
            candidates, intervals.select("pattern").distinct(), "pattern", "left_semi"
        )
    )
    active_rules = materialize(
        _join_as_of(probes.select("pattern", "instant").distinct(), intervals)
    )
    applied_rules = (
        probes.join(active_rules, ["pattern", "instant"])
        .groupBy("fetch")
        .agg(F.max("ranked").rule.alias("rule"))
    )
    with_rules = wrap_rows(captures, fetch=fetch_key).join(
        materialize(applied_rules), "fetch", "left"
    )
    return unwrap_rows(
        with_rules, blocked=F.col("rule.action").eqNullSafe("block"), rule=F.col("rule")
    )


def _split_url(url: Column) -> tuple[Column, Column]:
    """Split a URL into its host labels and path segments."""
    labels = F.split(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), r"\.")
    return F.array_remove(labels, ""), F.array_remove(
        F.split(F.regexp_extract(url, _URL_PATTERN, 2), "/"), ""
    )


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _expand_candidate_patterns(
    fetches: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Return ``(fetch, instant, pattern)`` for each host suffix and path prefix, up to the list's maximum depths."""
    labels, segments = _split_url(F.col("fetch.url"))
    n_labels = F.col("n_labels")
    n_segments = F.col("n_segments")
    pattern = _build_pattern(
        F.slice("labels", -n_labels, n_labels), F.slice("segments", 1, n_segments)
    )
    return (
        fetches.withColumns({"labels": labels, "segments": segments})
        .filter(F.size("labels") > 0)
        .withColumn(
            "n_labels",
            F.explode(
                F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(max_labels or 1)))
            ),
        )
        .withColumn(
            "n_segments",
            F.explode(
                F.sequence(F.lit(0), F.least(F.size("segments"), F.lit(max_segments)))
            ),
        )
        .select("fetch", "fetch.instant", pattern.alias("pattern"))
    )


def _join_as_of(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Inner-join ``(pattern, instant)`` rows to their active interval, as a ``ranked`` struct ordered by specificity."""
    rule = F.struct("pattern", "action", "category", "valid_from", "valid_to")
    ranked_rule = F.struct("n_labels", "n_segments", rule.alias("rule"))
    interval_starts = intervals.select(
        "pattern",
        F.unix_micros("valid_from").alias("instant"),
        ranked_rule.alias("value"),
    )
    is_active = F.coalesce(
        F.col("instant") < F.unix_micros("preceding.rule.valid_to"), F.lit(True)
    )
    return (
        _forward_fill(union_all([interval_starts, probes]))
        .filter(F.col("value").isNull() & F.col("preceding").isNotNull() & is_active)
        .select("pattern", "instant", F.col("preceding").alias("ranked"))
    )


def _forward_fill(df: DataFrame) -> DataFrame:
    """Add ``preceding``, the pattern's previous non-null ``value`` by ``instant``. Non-null values sort first on ties.

    Rows are bucketed by time. One window fills within each bucket, and another carries values across buckets using
    one row per bucket, so no task sorts all the rows of a hot pattern.
    """
    value = F.col("value")
    preceding_frame = (Window.unboundedPreceding, -1)
    bucketed = df.withColumn("slot", F.shiftright("instant", _TIME_BUCKET_BITS))
    last_value = F.max_by(value, F.when(value.isNotNull(), F.col("instant")))
    bucket_values = bucketed.groupBy("pattern", "slot").agg(last_value.alias("value"))
    bucket_window = (
        Window.partitionBy("pattern", "slot")
        .orderBy("instant", value.isNull())
        .rowsBetween(*preceding_frame)
    )
    pattern_window = (
        Window.partitionBy("pattern").orderBy("slot").rowsBetween(*preceding_frame)
    )
    carried_forward = bucket_values.select(
        "pattern",
        "slot",
        F.last(value, ignorenulls=True).over(pattern_window).alias("handed_on"),
    )
    return (
        bucketed.withColumn("near", F.last(value, ignorenulls=True).over(bucket_window))
        .join(carried_forward, ["pattern", "slot"])
        .select(*df.columns, F.coalesce("near", "handed_on").alias("preceding"))
    )
