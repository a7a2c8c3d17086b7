"""Burst analysis: rolling windows, episodes, per-flag evidence, threshold sweeps and flag history."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changestream.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    floor_div,
    millis_to_timestamp,
)
from changestream.functions.events import is_bot
from changestream.functions.numbers import explode_literals, total
from changestream.operators.counts import BURST_THRESHOLD, minute_counts
from changestream.operators.labels import with_labels
from changestream.operators.ordered import with_trailing_sums
from changestream.operators.reports import flag_history_aggregates
from changestream.operators.skew import estimate_salt_buckets, split_skewed_keys
from changestream.schemas import PAGE_KEY_COLUMNS


def rolling_bursts(
    events: DataFrame, window_millis: int = MINUTE, threshold: int = BURST_THRESHOLD
) -> DataFrame:
    """Find users above ``threshold`` in any rolling window, and whether tumbling windows ``missed`` them.

    Each user's events are processed in hourly buckets. Time bucketing cannot split duplicates of one
    event, so events of skewed users are pre-aggregated by timestamp.
    """
    unskewed, skewed = split_skewed_keys(events.select("user", "timestamp"), ["user"])
    event_counts = unskewed.withColumn("count", F.lit(1)).unionByName(
        skewed.groupBy("user", "timestamp").count()
    )
    rolling_counts = with_trailing_sums(
        event_counts,
        ["user"],
        "timestamp",
        max(HOUR, window_millis),
        {"rolling": (F.col("count"), window_millis)},
    )
    peak_sort_key = F.struct("rolling", (-F.col("timestamp")).alias("earliness"))
    windows = rolling_counts.groupBy("user", floor_div("timestamp", window_millis)).agg(
        F.sum("count").alias("fixed"), F.max(peak_sort_key).alias("peak")
    )
    user_peaks = windows.groupBy("user").agg(
        F.max("fixed").alias("fixed_peak"), F.max("peak").alias("peak")
    )
    return user_peaks.filter(F.col("peak.rolling") > threshold).select(
        "user",
        F.col("peak.rolling").alias("rolling_peak"),
        F.timestamp_millis(-F.col("peak.earliness")).alias("peak_at"),
        "fixed_peak",
        (F.col("fixed_peak") <= threshold).alias("missed"),
    )


def burst_episodes(flags: DataFrame, max_gap_seconds: int = 60) -> DataFrame:
    """Sessionize each user's flagged windows into episodes, with at most ``max_gap_seconds`` between starts.

    Windows are sessionized per day first, so the per-user stage only has to merge partial episodes.
    """
    windows = (
        _filter_anomalies(flags)
        .groupBy("user", "window_start")
        .agg(
            F.max("user_edit_count").alias("edits"),
            F.max("window_end").alias("window_end"),
        )
    )
    day = floor_div(F.unix_millis("window_start"), DAY)
    partial_episodes = (
        windows.withColumn("day", day)
        .groupBy(
            "user",
            "day",
            F.session_window("window_start", f"{max_gap_seconds} seconds"),
        )
        .agg(
            F.min("window_start").alias("piece_start"),
            F.max("window_start").alias("last_start"),
            F.max("window_end").alias("piece_end"),
            F.count("*").alias("windows"),
            F.sum("edits").alias("edits"),
            F.max("edits").alias("peak"),
        )
    )
    span_micros = F.unix_micros("last_start") - F.unix_micros("piece_start")
    gap_duration = F.make_interval(
        secs=span_micros.cast("decimal(18,0)") / 1_000_000 + max_gap_seconds
    )
    episodes = partial_episodes.drop("session_window").groupBy(
        "user", F.session_window("piece_start", gap_duration)
    )
    return episodes.agg(
        F.min("piece_start").alias("episode_start"),
        F.max("piece_end").alias("episode_end"),
        F.sum("windows").alias("flagged_windows"),
        F.sum("edits").alias("total_edits"),
        F.max("peak").alias("peak_edits_per_min"),
    ).drop("session_window")


def burst_evidence(
    events: DataFrame, labels: DataFrame, threshold: int = BURST_THRESHOLD
) -> DataFrame:
    """Return the bot edit count, distinct page count and most edited page for each burst."""
    has_page = F.col("title").isNotNull()
    page_sort_key = F.struct(
        (-F.col("change_count")).alias("fewer"),
        "title",
        F.col("namespace").isNull().alias("unplaced"),
        "namespace",
    )
    user_minutes = (
        minute_counts(events, "user", *PAGE_KEY_COLUMNS)
        .groupBy("minute", "user")
        .agg(
            F.sum("change_count").alias("user_edit_count"),
            F.sum("bot_edits").alias("bot_edits"),
            F.count_if(has_page).alias("distinct_pages"),
            F.min(F.when(has_page, page_sort_key)).alias("top"),
        )
    )
    bursts = user_minutes.filter(F.col("user_edit_count") > threshold).withColumn(
        "namespace", F.col("top.namespace")
    )
    return with_labels(bursts, labels).select(
        "user",
        F.timestamp_millis("minute").alias("window_start"),
        "user_edit_count",
        "bot_edits",
        "distinct_pages",
        F.col("namespace").alias("top_namespace"),
        F.col("top.title").alias("top_title"),
        (-F.col("top.fewer")).alias("top_page_edits"),
        F.col("namespace_label").alias("top_label"),
    )


def threshold_sweep(
    events: DataFrame,
    window_seconds: Sequence[int] = (30, 60, 300),
    thresholds: Sequence[int] = (3, 5, 10, 20, 50),
) -> DataFrame:
    """Count the windows, users and events flagged for each combination of window length and threshold."""
    windows = _find_windows_above_threshold(events, window_seconds, min(thresholds))
    flagged = windows.withColumn("threshold", explode_literals(thresholds)).filter(
        F.col("events") > F.col("threshold")
    )
    user_totals = flagged.groupBy("window_seconds", "threshold", "user").agg(
        F.count("*").alias("windows"),
        F.sum("events").alias("events"),
        F.count_if(~F.col("has_bot")).alias("human"),
    )
    param_grid = events.sparkSession.range(1, numPartitions=1).select(
        explode_literals(window_seconds).alias("window_seconds"),
        explode_literals(thresholds).alias("threshold"),
    )
    return (
        user_totals.unionByName(param_grid, allowMissingColumns=True)
        .groupBy("window_seconds", "threshold")
        .agg(
            total("windows").alias("flagged_windows"),
            F.count("windows").alias("flagged_users"),
            total("events").alias("flagged_events"),
            total("human").alias("human_windows"),
        )
    )


def _find_windows_above_threshold(
    events: DataFrame, window_seconds: Sequence[int], threshold: int
) -> DataFrame:
    """Return each user's windows of the given lengths with more than ``threshold`` events, with ``has_bot``.

    Every window length divides their least common multiple, so a single aggregation per user and
    time bucket of that size counts the windows of all lengths.
    """
    bucket_seconds = math.lcm(*window_seconds)
    enriched = events.withColumns(
        {
            "second": F.pmod(floor_div("timestamp", SECOND), F.lit(bucket_seconds)),
            "by_bot": is_bot(),
        }
    )

    def aggregate_window(start: int, length: int) -> Column:
        in_window = F.col("second").between(start, start + length - 1)
        return F.struct(
            F.lit(length).alias("window_seconds"),
            F.count_if(in_window).alias("events"),
            F.bool_or(in_window & F.col("by_bot")).alias("has_bot"),
        )

    windows = [
        aggregate_window(start, length)
        for length in window_seconds
        for start in range(0, bucket_seconds, length)
    ]
    buckets = enriched.groupBy(
        "user", floor_div("timestamp", bucket_seconds * SECOND)
    ).agg(F.count("*").alias("in_span"), F.array(*windows).alias("windows"))
    return (
        buckets.filter(F.col("in_span") > threshold)
        .select("user", F.inline("windows"))
        .filter(F.col("events") > threshold)
    )


def with_flag_history(events: DataFrame, flags: DataFrame) -> DataFrame:
    """Add ``event_time`` and the point-in-time ``prior_flags``, ``last_flag_end`` and ``last_flag_count``.

    This as-of join unions each user's events and flags and sorts them by time. A skewed user's events
    are salted, and their flags (at most one per minute) are replicated to every salt bucket.
    """
    num_buckets = estimate_salt_buckets(events, ["user"])
    salted_events = events.withColumns(
        {
            "event_time": millis_to_timestamp("timestamp"),
            "part": F.pmod(F.hash("arrival_id"), num_buckets),
        }
    )
    flag_ends = (
        _filter_anomalies(flags)
        .groupBy("user", F.col("window_end").alias("event_time"))
        .agg(F.max("user_edit_count").alias("flag_count"))
    )
    replicated_flags = flag_ends.withColumns(
        {
            "flag_end": F.col("event_time"),
            "part": F.explode(F.sequence(F.lit(0), num_buckets - 1)),
        }
    )

    timeline_window = Window.partitionBy("user", "part").orderBy(
        "event_time", F.asc_nulls_last("flag_end")
    )
    cumulative_window = timeline_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    history_columns = {
        "prior_flags": F.count("flag_end").over(cumulative_window),
        "last_flag_end": F.max("flag_end").over(cumulative_window),
        "last_flag_count": F.last("flag_count", ignorenulls=True).over(
            cumulative_window
        ),
    }
    timeline = salted_events.unionByName(
        replicated_flags, allowMissingColumns=True
    ).withColumns(history_columns)
    return timeline.filter(F.col("flag_end").isNull()).drop(
        "part", "flag_end", "flag_count"
    )


def offender_summary(flags: DataFrame) -> DataFrame:
    """Summarize each user's flag history, with a ``status`` of new, returning or past based on ``is_new``."""
    windows = flags.groupBy("user", "window_start").agg(
        F.max("user_edit_count").alias("user_edit_count"),
        F.bool_or("is_new").alias("any_new"),
        F.bool_and("is_new").alias("only_new"),
    )
    status = (
        F.when(F.bool_and("only_new"), "new")
        .when(F.bool_or("any_new"), "returning")
        .otherwise("past")
    )
    return windows.groupBy("user").agg(
        *flag_history_aggregates(), status.alias("status")
    )


def _filter_anomalies(flags: DataFrame) -> DataFrame:
    return flags.filter(F.col("anomaly") & F.col("user").isNotNull())
