"""Stateful streaming aggregations over timestamped events.

``lateness`` is the watermark delay. It bounds the state size, and events that arrive later than
that may be dropped.

Spark's watermark starts at the Unix epoch and treats all earlier events as late. Watermarked views therefore
shift event time forward by ``EVENT_TIME_SHIFT_MILLIS`` and shift the window bounds back on output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changestream.functions import clock
from changestream.functions.events import is_bot, page_sort_keys
from changestream.functions.sketches import distinct_estimate
from changestream.operators.counts import (
    BURST_THRESHOLD,
    SLIDE,
    WINDOW,
    burst_flags,
    namespace_counts,
)
from changestream.operators.labels import with_display_label
from changestream.operators.ranking import get_top_n_per_group
from changestream.schemas import PAGE_KEY_COLUMNS

DEFAULT_WATERMARK_DELAY = "1 minute"

# A whole number of days, in milliseconds, that shifts year 1 to just after the Unix epoch.
EVENT_TIME_SHIFT_MILLIS = clock.DAY - clock.MIN_CALENDAR_MILLIS


def with_shifted_watermark(
    events: DataFrame, lateness: str = DEFAULT_WATERMARK_DELAY
) -> DataFrame:
    """Shift ``event_time`` forward and apply a watermark with a delay of ``lateness``.

    Events returned by :func:`find_out_of_range_events` are filtered out.
    """
    shifted_time = F.timestamp_millis(F.col("timestamp") + EVENT_TIME_SHIFT_MILLIS)
    shifted_events = events.filter(clock.is_in_calendar_range("timestamp")).withColumn(
        "event_time", shifted_time
    )
    return shifted_events.withWatermark("event_time", lateness)


def find_out_of_range_events(events: DataFrame) -> DataFrame:
    """Return events with a timestamp outside the years 1 to 9999, adding a ``reason`` column.

    Left in the stream, a single microsecond timestamp would advance the watermark by 55,000 years.
    """
    reason = F.when(F.col("timestamp") < 0, "before_year_1").otherwise(
        "after_year_9999"
    )
    return (
        events.filter(~clock.is_in_calendar_range("timestamp"))
        .drop("event_time")
        .withColumn("reason", reason)
    )


def compute_final_counts(
    events: DataFrame,
    window: str = WINDOW,
    slide: str = SLIDE,
    lateness: str = DEFAULT_WATERMARK_DELAY,
) -> DataFrame:
    """Count events per sliding window and namespace, finalized once the watermark passes the window."""
    return _unshift_window_bounds(
        namespace_counts(
            with_shifted_watermark(events, lateness),
            window,
            slide,
            _window_offset(slide),
        )
    )


def compute_final_flags(
    events: DataFrame,
    window: str = WINDOW,
    threshold: int = BURST_THRESHOLD,
    lateness: str = DEFAULT_WATERMARK_DELAY,
) -> DataFrame:
    """Flag bursts per user and window, finalized once the watermark passes the window."""
    return _unshift_window_bounds(
        burst_flags(
            with_shifted_watermark(events, lateness),
            window,
            threshold,
            _window_offset(window),
        )
    )


def sessionize_events(
    events: DataFrame, gap: str = "30 minutes", lateness: str = DEFAULT_WATERMARK_DELAY
) -> DataFrame:
    """Group each user's events into sessions in which consecutive events are at most ``gap`` apart."""
    sessions = with_shifted_watermark(events, lateness).groupBy(
        "user", F.session_window("event_time", gap)
    )
    return sessions.agg(
        F.timestamp_millis(F.min("timestamp")).alias("session_start"),
        F.timestamp_millis(F.max("timestamp")).alias("last_event"),
        F.count("*").alias("change_count"),
        F.count_if(is_bot()).alias("bot_edits"),
    ).drop("session_window")


def bot_share(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Count bot and human edits per hour and labelled namespace. Update mode also emits partial hours.

    There is no watermark, so the state retains one row per hour and namespace.
    """
    hourly_counts = events.groupBy(F.window("event_time", "1 hour"), "namespace").agg(
        F.count_if(is_bot()).alias("bot_edits"),
        F.count_if(~is_bot()).alias("human_edits"),
    )
    share = F.col("bot_edits") / (F.col("bot_edits") + F.col("human_edits"))
    return with_display_label(hourly_counts, labels).select(
        F.col("window.start").alias("hour_start"),
        "namespace",
        "label",
        "bot_edits",
        "human_edits",
        share.alias("bot_share"),
    )


def hourly_peaks(
    events: DataFrame, lateness: str = DEFAULT_WATERMARK_DELAY
) -> DataFrame:
    """Roll up each namespace's minute counts to hours. Ties for the peak minute go to the earliest."""
    per_minute = (
        with_shifted_watermark(events, lateness)
        .groupBy(F.window("event_time", "1 minute"), "namespace")
        .count()
    )
    ranked = per_minute.withColumn(
        "rank", F.struct((-F.col("count")).alias("fewer"), F.col("window.start"))
    )
    per_hour = ranked.groupBy(
        F.window("window", "1 hour").alias("hour"), "namespace"
    ).agg(
        F.sum("count").alias("change_count"),
        F.count("*").alias("active_minutes"),
        F.max("count").alias("peak_count"),
        _unshift_time(F.min("rank")["start"]).alias("peak_minute"),
    )
    return per_hour.select(
        _unshift_time(F.col("hour.start")).alias("hour_start"), "*"
    ).drop("hour")


def page_state(events: DataFrame) -> DataFrame:
    """Track each page's totals and latest change. With no watermark, the state retains one row per page."""
    latest_change = F.max(
        F.struct("timestamp", "arrived_at", "arrival_id", "user", "type")
    )
    pages = events.groupBy("title", "namespace").agg(
        F.count("*").alias("change_count"),
        F.min("event_time").alias("first_changed"),
        latest_change.alias("latest"),
    )
    return pages.select(
        *PAGE_KEY_COLUMNS,
        "change_count",
        "first_changed",
        F.timestamp_millis("latest.timestamp").alias("last_changed"),
        F.col("latest.user").alias("last_user"),
        F.col("latest.type").alias("last_type"),
    )


def count_page_changes(
    events: DataFrame,
    window: str = "10 minutes",
    lateness: str = DEFAULT_WATERMARK_DELAY,
) -> DataFrame:
    """Compute ``change_count`` per tumbling window and page."""
    tumbling_window = F.window("event_time", window, window, _window_offset(window))
    counts = (
        with_shifted_watermark(events, lateness)
        .groupBy(tumbling_window, *PAGE_KEY_COLUMNS)
        .count()
    )
    return counts.select(
        _unshift_window_start(), *PAGE_KEY_COLUMNS, F.col("count").alias("change_count")
    )


def top_pages(counts: DataFrame, limit: int = 5) -> DataFrame:
    """Return each window's most changed pages from a :func:`count_page_changes` batch, which holds complete windows."""
    ranked_pages = get_top_n_per_group(
        counts, ["window_start"], [F.desc("change_count"), *page_sort_keys()], limit
    )
    return ranked_pages.select(
        "window_start", "position", *PAGE_KEY_COLUMNS, "change_count"
    )


def active_users(
    events: DataFrame,
    window: str = WINDOW,
    slide: str = SLIDE,
    lateness: str = DEFAULT_WATERMARK_DELAY,
) -> DataFrame:
    """Count events and approximate distinct users per sliding window and namespace."""
    sliding_window = F.window("event_time", window, slide, _window_offset(slide))
    counts = (
        with_shifted_watermark(events, lateness)
        .groupBy(sliding_window, "namespace")
        .agg(
            F.count("*").alias("change_count"),
            distinct_estimate(F.col("user")).alias("approx_users"),
        )
    )
    return counts.select(
        _unshift_window_start(), "namespace", "change_count", "approx_users"
    )


def _window_offset(slide: str) -> str:
    """Return the ``startTime`` offset that aligns windows in shifted time with the real epoch."""
    return f"{EVENT_TIME_SHIFT_MILLIS % clock.duration_millis(slide)} milliseconds"


def _unshift_time(shifted_time: Column) -> Column:
    return F.timestamp_millis(F.unix_millis(shifted_time) - EVENT_TIME_SHIFT_MILLIS)


def _unshift_window_start() -> Column:
    return _unshift_time(F.col("window.start")).alias("window_start")


def _unshift_window_bounds(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {bound: _unshift_time(F.col(bound)) for bound in ("window_start", "window_end")}
    )
