"""Windowed namespace counts that also track late events dropped by the watermark."""

from collections import deque

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changestream import schemas
from changestream.functions.clock import (
    MIN_CALENDAR_MILLIS,
    SECOND,
    is_in_calendar_range,
)
from changestream.functions.numbers import total
from changestream.operators import counts, live
from changestream.operators.messages import filter_timed_events
from changestream.sources import files
from changestream.streaming.group import StreamGroup
from changestream.streaming.tuning import Tuning
from changestream.workspace import cached

LEDGER_SCHEMA = f"{schemas.WINDOW_COUNT}, dropped_count BIGINT"

_QUERY_NAME = "ledger"
_WINDOW_KEY = ("window_start", "window_end", "namespace")


def count_with_ledger(
    streams: StreamGroup,
    events: DataFrame,
    folder: str,
    window: str = counts.WINDOW,
    slide: str = counts.SLIDE,
    lateness_seconds: int = 60,
) -> None:
    """Append each window's final count when it closes, then counts of any late events dropped from it.

    Spark does not report which late events it drops. A copy of the events therefore bypasses the aggregation,
    in the same query and thus the same micro-batches, and is compared with the watermark the aggregation used.
    """
    streams.record_unplaced(events)
    events = filter_timed_events(events.filter(is_in_calendar_range("timestamp")))
    final_counts = live.compute_final_counts(
        events, window, slide, f"{lateness_seconds} seconds"
    )
    windowed_events = counts.flatten_window(
        events.select(F.window("event_time", window, slide), "namespace", "timestamp")
    )
    tracker = _MaxEventTimeTracker(
        streams.spark, f"{streams.progress_folder(_QUERY_NAME)}/clock"
    )

    def write_ledger_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark filters late events with the previous batch's watermark, which was set by the batch before that.
        watermark_millis = tracker.after(batch_id - 2) - lateness_seconds * SECOND
        is_late = F.col("timestamp").isNotNull() & (
            F.unix_millis("window_end") <= watermark_millis
        )
        window_stats = batch_df.groupBy(*_WINDOW_KEY).agg(
            total("change_count").alias("change_count"),
            F.count_if(is_late).alias("dropped_count"),
            F.max("timestamp").alias("latest"),
        )
        with cached(window_stats):
            entries = window_stats.filter(
                F.col("change_count") + F.col("dropped_count") > 0
            ).drop("latest")
            files.append_once(
                entries, folder, streams.batch_name(_QUERY_NAME, batch_id)
            )
            tracker.advance(
                batch_id,
                window_stats.agg(
                    F.coalesce(F.max("latest"), F.lit(MIN_CALENDAR_MILLIS))
                ).first()[0],
            )

    counts_and_events = final_counts.unionByName(
        windowed_events, allowMissingColumns=True
    )
    streams.for_each_batch(
        _QUERY_NAME, counts_and_events, write_ledger_batch, tuning=Tuning.SMALL_STATE
    )


def summarize_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return the totals of counted and dropped events so far for each closed window and namespace."""
    return (
        files.read_folder(spark, folder, LEDGER_SCHEMA)
        .groupBy(*_WINDOW_KEY)
        .agg(
            F.sum("change_count").alias("change_count"),
            F.sum("dropped_count").alias("dropped_count"),
        )
    )


class _MaxEventTimeTracker:
    """Persists the max event time as of each batch, in epoch milliseconds, in the query's checkpoint.

    The watermark is read from two batches back, so each run deletes its own markers once they are older than that.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._own_notes: deque[files.ManagedFolder] = deque()

    def after(self, batch_id: int) -> int:
        return (
            int(files.read_marker(self._spark, f"{self._folder}/{batch_id}/latest"))
            if batch_id >= 0
            else MIN_CALENDAR_MILLIS
        )

    def advance(self, batch_id: int, max_event_time: int) -> None:
        if files.exists(self._spark, batch_path := f"{self._folder}/{batch_id}"):
            return
        marker_folder = files.ManagedFolder(self._spark, beside=batch_path)
        files.write_bytes(
            self._spark,
            f"{marker_folder.path}/latest",
            b"%d" % max(self.after(batch_id - 1), max_event_time),
        )
        marker_folder.move_to(batch_path)
        self._own_notes.append(marker_folder)
        if len(self._own_notes) > 3:
            self._own_notes.popleft().remove()
