"""Topic audits: offset gaps, partition skew and lag, and schema drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changestream.functions.clock import (
    HOUR,
    MINUTE,
    MIN_PLAUSIBLE_MILLIS,
    floor_div,
    floor_to_multiple,
)
from changestream.functions.events import arrival_day
from changestream.functions.numbers import total
from changestream.functions.text import decode_utf8
from changestream.operators import strict_json
from changestream.operators.messages import parse_events
from changestream.operators.ordered import with_lags
from changestream.schemas import EVENT_FIELDS

_OFFSETS_PER_SLICE = 1 << 18


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return each partition's missing offset ranges, with the arrival times of the messages on either side."""
    lagged = with_lags(
        messages.select("msg_partition", "msg_offset", "arrived_at"),
        ["msg_partition"],
        ["msg_offset"],
        floor_div("msg_offset", _OFFSETS_PER_SLICE),
        {"lower": ("msg_offset", 1), "before_at": ("arrived_at", 1)},
    )
    prev_offset = F.col("lower")
    offset = F.col("msg_offset")
    return lagged.filter(offset > prev_offset + 1).select(
        "msg_partition",
        (prev_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - prev_offset - 1).alias("missing_count"),
        "before_at",
        F.col("arrived_at").alias("after_at"),
    )


def compute_partition_load(
    messages: DataFrame, late_threshold_ms: int = MINUTE
) -> DataFrame:
    """Compute volume, share of hourly messages and ingestion lag per hour and partition.

    Lag is computed only for millisecond timestamps. ``late_events`` counts lags above ``late_threshold_ms``.
    """
    events = parse_events(messages.withColumn("size", F.length("value")))
    arrival_ms = F.unix_millis("arrived_at")
    event_ms = F.col("timestamp")
    lag = F.when(event_ms >= MIN_PLAUSIBLE_MILLIS, arrival_ms - event_ms)
    hourly_stats = events.groupBy(
        F.timestamp_millis(floor_to_multiple(arrival_ms, HOUR)).alias("hour_start"),
        "msg_partition",
    ).agg(
        F.count("*").alias("messages"),
        total("size").alias("total_bytes"),
        F.count_if(~F.col("parsed")).alias("unreadable"),
        F.count_if(lag > late_threshold_ms).alias("late_events"),
        F.max(lag).alias("max_lag_ms"),
    )
    return hourly_stats.withColumn(
        "hour_share",
        F.col("messages") / F.sum("messages").over(Window.partitionBy("hour_start")),
    )


def compute_schema_drift(messages: DataFrame) -> DataFrame:
    """Count messages by arrival day, top-level field and JSON type."""
    parsed = strict_json.with_json_map(
        messages, "members", _mark_strings(decode_utf8(F.col("value")))
    )
    with_reversed_keys = parsed.select(
        "arrived_at", "members", F.reverse(F.map_keys("members")).alias("last_first")
    )
    members = with_reversed_keys.select(
        "arrived_at",
        "last_first",
        F.posexplode_outer("members").alias("place", "name", "text"),
    )
    is_last_occurrence = F.array_position("last_first", F.col("name")) == F.size(
        "last_first"
    ) - F.col("place")
    grouped = members.filter(is_last_occurrence).groupBy(
        arrival_day(), "name", _marked_json_type(F.col("text")).alias("json_type")
    )
    field = _unmark_string(F.col("name"))
    return grouped.agg(
        F.count("*").alias("messages"),
        F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"),
    ).select(
        "arrival_day",
        field.alias("field"),
        "json_type",
        "messages",
        "first_seen",
        "last_seen",
        field.isin(*EVENT_FIELDS).alias("declared"),
    )


def _mark_strings(text: Column) -> Column:
    """Insert a space after every quote so ``"5"`` and ``5`` stay distinguishable when parsed as strings.

    JSON strings then start with a space, and the parser ignores whitespace outside strings.
    """
    return F.replace(text, F.lit('"'), F.lit('" '))


def _unmark_string(marked: Column) -> Column:
    return F.replace(F.substr(marked, F.lit(2)), F.lit('" '), F.lit('"'))


def _marked_json_type(text: Column) -> Column:
    return (
        F.when(text.isNull(), "null")
        .when(text.startswith(" "), "string")
        .when(text.startswith("{"), "object")
        .when(text.startswith("["), "array")
        .when(text.isin("true", "false"), "boolean")
        .otherwise("number")
    )
