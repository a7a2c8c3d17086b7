"""Streaming queries that maintain derived views of the events in a folder or a keyed table."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changestream.functions.clock import HOUR
from changestream.operators import live
from changestream.operators.messages import filter_timed_events
from changestream.schemas import EVENT_FIELDS
from changestream.sources import files
from changestream.sources.versioned import KeyedTable
from changestream.streaming.group import StreamOutput, StreamGroup
from changestream.streaming.tuning import Tuning

# Each hour until 2084 gets its own partition. Out-of-range timestamps wrap around, which caps the partition count.
_HOUR_FOLDERS = 1_000_000


def open_bot_share_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the keyed table maintained by :func:`track_bot_share`."""
    schema = (
        "hour_start TIMESTAMP, namespace BIGINT, label STRING, bot_edits BIGINT, human_edits BIGINT, "
        "bot_share DOUBLE"
    )
    return KeyedTable(spark, path, schema, ["hour_start", "namespace"])


def open_page_state_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the keyed table maintained by :func:`track_pages`."""
    schema = (
        "namespace BIGINT, title STRING, change_count BIGINT, first_changed TIMESTAMP, "
        "last_changed TIMESTAMP, last_user STRING, last_type STRING"
    )
    return KeyedTable(spark, path, schema, ["title", "namespace"])


def deduplicate(streams: StreamGroup, events: DataFrame, folder: str) -> StreamOutput:
    """Append each distinct event exactly once, regardless of redelivery or late arrival.

    The output serves as the deduplication state. Duplicates share a timestamp, so the output is partitioned by event
    hour and each batch is anti-joined only against the hours it contains. This also makes batch replays idempotent.
    """
    changes = events.select(*EVENT_FIELDS).dropna(subset="timestamp")
    streams.for_each_batch(
        "distinct", changes, lambda batch_df, _: _append_new_rows(batch_df, folder)
    )
    return StreamOutput(changes, folder)


def cut_sessions(
    streams: StreamGroup,
    events: DataFrame,
    folder: str,
    lateness: str = live.DEFAULT_WATERMARK_DELAY,
) -> StreamOutput:
    """Sessionize events by user and append each session once it closes."""
    streams.record_unplaced(events)
    sessions = live.sessionize_events(
        filter_timed_events(events, "user"), lateness=lateness
    )
    return streams.to_parquet(
        "sessions", sessions, folder, Tuning.LARGE_STATE | Tuning.EARLY_SESSION_MERGE
    )


def roll_up_hours(
    streams: StreamGroup,
    events: DataFrame,
    folder: str,
    lateness: str = live.DEFAULT_WATERMARK_DELAY,
) -> StreamOutput:
    """Append the event total and peak minute per namespace for each closed hourly window."""
    streams.record_unplaced(events)
    return streams.to_parquet(
        "hours",
        live.hourly_peaks(filter_timed_events(events), lateness),
        folder,
        Tuning.SMALL_STATE,
    )


def rank_pages(
    streams: StreamGroup,
    events: DataFrame,
    folder: str,
    lateness: str = live.DEFAULT_WATERMARK_DELAY,
) -> StreamOutput:
    """Append the top pages by change count for each closed ten-minute window."""
    streams.record_unplaced(events)
    counts = live.count_page_changes(
        filter_timed_events(events, "title"), lateness=lateness
    )
    return streams.append_batches(
        "top-pages", counts, folder, live.top_pages, Tuning.LARGE_STATE
    )


def count_active_users(
    streams: StreamGroup,
    events: DataFrame,
    folder: str,
    lateness: str = live.DEFAULT_WATERMARK_DELAY,
) -> StreamOutput:
    """Append the event count and approximate distinct user count per namespace for each closed window."""
    streams.record_unplaced(events)
    windows = live.active_users(filter_timed_events(events), lateness=lateness)
    return streams.to_parquet("active-users", windows, folder, Tuning.LARGE_STATE)


def track_bot_share(
    streams: StreamGroup, events: DataFrame, labels: DataFrame, table: KeyedTable
) -> None:
    """Upsert the hourly bot shares updated by each batch. Rows hold totals, not deltas, so replays are idempotent."""
    shares = live.bot_share(filter_timed_events(events), labels)
    tuning = Tuning.SMALL_STATE | Tuning.NO_IDLE_BATCHES
    streams.for_each_batch(
        "bot-share",
        shares,
        lambda batch_df, _: table.upsert(batch_df),
        "update",
        tuning,
    )


def track_pages(streams: StreamGroup, events: DataFrame, table: KeyedTable) -> None:
    """Upsert the pages updated by each batch. Rows hold totals, not deltas, so replays are idempotent."""
    pages = live.page_state(filter_timed_events(events, "title"))
    streams.for_each_batch(
        "pages",
        pages,
        lambda batch_df, _: table.upsert(batch_df),
        "update",
        Tuning.LARGE_STATE,
    )


def _append_new_rows(batch_df: DataFrame, folder: str) -> None:
    spark = batch_df.sparkSession
    hour_col = F.pmod(
        F.call_function("div", F.col("timestamp"), F.lit(HOUR)), F.lit(_HOUR_FOLDERS)
    )
    new_df = batch_df.distinct()
    if existing_partitions := {
        name for name in files.children(spark, folder) if name.startswith("hour=")
    }:
        affected_partitions = existing_partitions & {
            f"hour={hour}" for (hour,) in batch_df.select(hour_col).distinct().collect()
        }
        reader = spark.read.schema(batch_df.schema).option("recursiveFileLookup", True)
        existing_df = reader.parquet(
            *(f"{folder}/{name}" for name in affected_partitions)
        )
        new_df = new_df.join(
            existing_df,
            [new_df[name].eqNullSafe(existing_df[name]) for name in EVENT_FIELDS],
            "left_anti",
        )

    staging = files.ManagedFolder(spark, beside=f"{folder}/hours")
    write_id = uuid.uuid4().hex
    try:
        new_df.withColumn("hour", hour_col).hint("rebalance", "hour").write.partitionBy(
            "hour"
        ).parquet(staging.path)
        for name in files.children(spark, staging.path):
            if name.startswith("hour="):
                files.move(
                    spark, f"{staging.path}/{name}", f"{folder}/{name}/batch={write_id}"
                )
    finally:
        staging.remove()
