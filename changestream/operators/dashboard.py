"""Dashboard datasets built from the counts store and the raw store."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changestream.functions.clock import format_utc_time
from changestream.functions.events import author_kind, is_bot
from changestream.functions.numbers import total
from changestream.functions.text import parse_long
from changestream.operators.labels import with_display_label
from changestream.operators.ranking import get_top_n_per_group, get_top_n
from changestream.workspace import materialize

RECENT_EVENTS = 50
RATE_POINTS = 20
STAT_NAMES = ("total_edits", "total_events", "bot_edits", "human_edits")


def latest_counts(counts: DataFrame, ties_by: Sequence[str] = ()) -> DataFrame:
    """Return the latest window for each namespace. An idle namespace keeps its last window, regardless of age."""
    order_by = [F.desc_nulls_last("window_start"), *map(F.asc, ties_by)]
    latest = get_top_n_per_group(counts, ["namespace"], order_by, 1)
    return latest.select("namespace", "change_count", "window_start", "window_end")


def namespace_chart(latest: DataFrame, labels: DataFrame, bars: int = 8) -> DataFrame:
    """Return the top namespaces by latest count, with their labels and ``latest_total`` across all namespaces."""
    latest = materialize(latest.select("namespace", "change_count"))
    top_namespaces = get_top_n(
        latest, [F.desc("change_count"), F.asc_nulls_last("namespace")], bars
    )
    latest_total = latest.agg(total("change_count")).scalar()
    return with_display_label(top_namespaces, labels).select(
        "position",
        "namespace",
        "label",
        "change_count",
        latest_total.alias("latest_total"),
    )


def rate_line(counts: DataFrame, num_points: int = RATE_POINTS) -> DataFrame:
    """Return the latest window starts, oldest first, each with the ``total`` of forward-filled namespace counts.

    ``counts`` must have one row per window and namespace. Only the latest ``num_points + 1`` rows per
    namespace are needed.
    """
    latest_starts = (
        counts.select("window_start")
        .distinct()
        .orderBy(F.desc("window_start"))
        .limit(num_points)
    )
    start = F.col("window_start")
    next_start = F.col("until")
    intervals = counts.withColumns(
        {
            "until": F.lead(start).over(Window.partitionBy("namespace").orderBy(start)),
            "points": latest_starts.agg(F.collect_list(start)).scalar(),
        }
    )
    covered_points = F.filter(
        "points",
        lambda point: (point >= start) & (next_start.isNull() | (point < next_start)),
    )
    forward_filled = intervals.withColumn("window_start", F.explode(covered_points))
    totals = forward_filled.groupBy(start).agg(total("change_count").alias("total"))
    return get_top_n(totals, [start], num_points).withColumn(
        "clock", format_utc_time(F.unix_millis(start))
    )


def recent_events(records: DataFrame, limit: int = RECENT_EVENTS) -> DataFrame:
    """Return the latest records by numeric timestamp, with ``position``. Unparseable timestamps sort last."""
    return get_top_n(
        records, [_timestamp_millis().desc_nulls_last(), F.asc("row_key")], limit
    )


def first_by_key(records: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` rows of a key-ordered scan, typically the oldest rows of one namespace."""
    return records.orderBy("row_key").limit(limit)


def live_feed(records: DataFrame, labels: DataFrame, limit: int = 20) -> DataFrame:
    """Format the latest records for display, with UTC time, namespace label and author type (bot or human)."""
    latest = recent_events(records, limit).withColumn(
        "namespace", parse_long(F.col("namespace"))
    )
    return (
        with_display_label(latest, labels)
        .fillna("", ["title", "user", "type"])
        .select(
            "position",
            "row_key",
            format_utc_time(_timestamp_millis()).alias("clock"),
            "title",
            "user",
            F.col("label").alias("namespace_label"),
            "type",
            author_kind(is_bot()).alias("author"),
            _timestamp_millis().alias("millis"),
        )
    )


def event_totals(records: DataFrame) -> DataFrame:
    """Compute ``total_events`` and ``bot_edits`` from raw records."""
    return records.agg(
        F.count("*").alias("total_events"), F.count_if(is_bot()).alias("bot_edits")
    )


def stats(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Aggregate window counts and any number of :func:`event_totals` rows into one row of four metrics.

    ``total_edits`` sums overlapping windows, so it counts most changes twice.
    """
    combined = counts.select("change_count").unionByName(
        totals, allowMissingColumns=True
    )
    metrics = combined.agg(
        total("change_count").alias("total_edits"),
        total("total_events").alias("total_events"),
        total("bot_edits").alias("bot_edits"),
    )
    return metrics.withColumn("human_edits", F.col("total_events") - F.col("bot_edits"))


def stat_cards(metrics: DataFrame) -> DataFrame:
    """Unpivot the :func:`stats` row into four cards, formatting each value with thousands separators."""
    cards = metrics.unpivot([], list(STAT_NAMES), "metric", "value")
    return cards.withColumn("display", F.format_number("value", 0))


def _timestamp_millis() -> Column:
    return parse_long(F.col("timestamp"))
