"""Event-time window counts for both batch DataFrames and watermarked streams.

Windows are half-open and aligned to the epoch, or to an ``offset`` from it. All events are counted
regardless of type or author, and a null namespace or user forms its own group.
"""

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changestream.functions.clock import MINUTE, floor_to_multiple
from changestream.functions.events import is_bot

WINDOW = "1 minute"
SLIDE = "30 seconds"
SLIDE_MILLIS = 30_000

# A window is flagged as a burst when a user's event count exceeds this threshold.
BURST_THRESHOLD = 5


def namespace_counts(
    events: DataFrame,
    window: str = WINDOW,
    slide: str = SLIDE,
    offset: str | None = None,
) -> DataFrame:
    """Compute ``change_count`` per sliding window and namespace. By default each event falls in two windows."""
    grouped = events.groupBy(F.window("event_time", window, slide, offset), "namespace")
    return flatten_window(grouped.agg(F.count("*").alias("change_count")))


def user_counts(
    events: DataFrame,
    window: str = WINDOW,
    threshold: int = BURST_THRESHOLD,
    offset: str | None = None,
) -> DataFrame:
    """Compute ``user_edit_count`` per user and tumbling window, setting ``anomaly`` if it exceeds ``threshold``."""
    grouped = events.groupBy("user", F.window("event_time", window, window, offset))
    counts = flatten_window(grouped.agg(F.count("*").alias("user_edit_count")))
    return counts.withColumn("anomaly", F.col("user_edit_count") > threshold)


def burst_flags(
    events: DataFrame,
    window: str = WINDOW,
    threshold: int = BURST_THRESHOLD,
    offset: str | None = None,
) -> DataFrame:
    """Return the rows of :func:`user_counts` that are flagged as bursts."""
    return user_counts(events, window, threshold, offset).filter("anomaly")


def minute_counts(events: DataFrame, *keys: str) -> DataFrame:
    """Compute ``change_count`` and ``bot_edits`` per ``keys`` and ``minute`` (its start in epoch milliseconds)."""
    return events.groupBy(
        *keys, floor_to_multiple("timestamp", MINUTE).alias("minute")
    ).agg(F.count("*").alias("change_count"), F.count_if(is_bot()).alias("bot_edits"))


def find_window_structs(df: DataFrame) -> list[str]:
    """Return the names of the ``(start, end)`` struct columns."""
    struct_fields = (
        field for field in df.schema if isinstance(field.dataType, StructType)
    )
    return [
        field.name
        for field in struct_fields
        if field.dataType.names == ["start", "end"]
    ]


def flatten_window(df: DataFrame) -> DataFrame:
    """Replace ``(start, end)`` structs of any name with ``window_start`` and ``window_end``.

    Input that is already flat is unchanged. If the schema mixes layouts, the bounds are coalesced per row.
    """
    window_structs = find_window_structs(df)
    source_columns = defaultdict(list)
    for name in df.columns:
        if name in window_structs:
            for bound in ("start", "end"):
                source_columns[f"window_{bound}"].append(F.col(name)[bound])
        else:
            source_columns[name].append(F.col(name))
    return df.select(
        *(F.coalesce(*columns).alias(name) for name, columns in source_columns.items())
    )
