"""Named queries that run a stateful stream to the end of its input."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changestream import schemas
from changestream.jobs.counts_archive import seed_store
from changestream.plans.inputs import (
    archived_counts,
    read_event_stream,
    events,
    labels,
    open_recorded_topic,
)
from changestream.sources import files
from changestream.sources.stores import counts_store
from changestream.sources.topic import FolderTopic
from changestream.streaming import followups, late_data, processor, replay, views
from changestream.streaming.group import StreamOutput, StreamGroup
from changestream.workspace import new_scratch_path

_DAILY_MONITOR_SCHEMA = "dataset STRING, arrival_day INT, messages BIGINT, closed_until BIGINT, emitted_rows BIGINT, emitted_events BIGINT"


def stream_namespace_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the topic's changes per namespace in sliding windows, writing each window once it is final."""
    with _create_stream_group(spark) as streams:
        events_df = processor.stream_topic_events(
            streams, open_recorded_topic(data_dir)
        )
        output = processor.count_namespaces(
            streams, events_df, new_scratch_path(spark, "counts")
        )
    return output.read()


def stream_burst_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the topic's users with more than five changes in a minute, writing each flag once it is final."""
    with _create_stream_group(spark) as streams:
        events_df = processor.stream_topic_events(
            streams, open_recorded_topic(data_dir)
        )
        output = processor.flag_bursts(
            streams, events_df, new_scratch_path(spark, "flags")
        )
    return output.read()


def stream_processor_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic in daily batches into window counts and burst flags, restarting the job between days."""
    work_dir = new_scratch_path(spark, "processor")
    topic = FolderTopic(f"{work_dir}/topic")
    for _ in replay.replay_batches(
        open_recorded_topic(data_dir).read(spark), replay.daily(), topic.path
    ):
        with StreamGroup(spark, f"{work_dir}/progress") as streams:
            processor.process_topic(
                streams, topic, f"{work_dir}/counts", f"{work_dir}/flags"
            )
    counts_df = files.read_folder(
        spark, f"{work_dir}/counts", schemas.WINDOW_COUNT
    ).withColumn("dataset", F.lit("counts"))
    flags_df = files.read_folder(
        spark, f"{work_dir}/flags", schemas.BURST_FLAG
    ).withColumn("dataset", F.lit("anomalies"))
    event_count = F.coalesce("change_count", "user_edit_count").alias("event_count")
    combined_df = counts_df.unionByName(flags_df, allowMissingColumns=True)
    return combined_df.select(
        "dataset", "window_start", "window_end", "namespace", "user", event_count
    )


def stream_console_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic in daily batches to the console only, and report each stream's input and output metrics."""
    work_dir = new_scratch_path(spark, "monitor")
    topic = FolderTopic(f"{work_dir}/topic")
    metrics = []
    for day in replay.replay_batches(
        open_recorded_topic(data_dir).read(spark), replay.daily(), topic.path
    ):
        with StreamGroup(spark, f"{work_dir}/progress") as streams:
            outputs = processor.monitor_topic(streams, topic)
        metrics += [
            (
                dataset,
                day,
                output.rows_read(),
                output.closed_until(),
                output.emitted_rows,
                output.emitted_events,
            )
            for dataset, output in outputs.items()
        ]
    time_columns = {
        "arrival_day": F.date_from_unix_date("arrival_day"),
        "closed_until": F.timestamp_millis("closed_until"),
    }
    return spark.createDataFrame(metrics, _DAILY_MONITOR_SCHEMA).withColumns(
        time_columns
    )


def stream_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the counts store from the archive, then upsert each finalized window of the event stream."""
    store = counts_store(spark, new_scratch_path(spark, "counts-store"))
    seed_store(store, archived_counts(spark, data_dir))
    with _create_stream_group(spark) as streams:
        processor.upsert_counts(streams, read_event_stream(spark, data_dir), store)
    return store.read().select(
        "namespace", "window_start", "window_end", "change_count", "origin"
    )


def stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the events in daily batches, and report how many were counted or dropped as late per closed window."""
    work_dir = new_scratch_path(spark, "late-data")
    for stream_df in _replay_by_day(
        events(spark, data_dir).select("arrived_at", "namespace", "timestamp"), work_dir
    ):
        with StreamGroup(spark, f"{work_dir}/progress") as streams:
            late_data.count_with_ledger(streams, stream_df, f"{work_dir}/ledger")
    return late_data.summarize_ledger(spark, f"{work_dir}/ledger")


def stream_page_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the events in daily batches into a table of each page's latest change and totals."""
    work_dir = new_scratch_path(spark, "page-state")
    table = views.open_page_state_table(spark, f"{work_dir}/pages")
    for stream_df in _replay_by_day(
        events(spark, data_dir).drop("id", "bot"), work_dir
    ):
        with StreamGroup(spark, f"{work_dir}/progress") as streams:
            views.track_pages(streams, stream_df, table)
    return table.read()


def stream_bot_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a labelled table of bot and human changes per namespace and hour, including the open window."""
    table = views.open_bot_share_table(spark, new_scratch_path(spark, "bot-share"))
    with _create_stream_group(spark) as streams:
        views.track_bot_share(
            streams, read_event_stream(spark, data_dir), labels(spark, data_dir), table
        )
    return table.read()


def stream_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate alerts from the stream's burst flags, with a ten-minute cooldown per user."""
    flags_path = new_scratch_path(spark, "flags")
    with _create_stream_group(spark) as streams:
        processor.flag_bursts(
            streams,
            read_event_stream(spark, data_dir).dropna(subset="user"),
            flags_path,
        )
        output = processor.alert_on_bursts(
            streams, flags_path, new_scratch_path(spark, "alerts")
        )
    return output.read()


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered events in the stream, so that downstream counts are not inflated."""
    return _run_view_to_completion(spark, data_dir, views.deduplicate)


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's changes on inactivity gaps of over 30 minutes, writing only closed sessions."""
    return _run_view_to_completion(spark, data_dir, views.cut_sessions)


def stream_hourly_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up per-minute namespace counts into hourly windows, writing each as it closes."""
    return _run_view_to_completion(spark, data_dir, views.roll_up_hours)


def stream_new_page_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match page creations with other users' edits to the same page within ten minutes."""
    return _run_view_to_completion(spark, data_dir, followups.match_followups)


def stream_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top five pages by change count in each ten-minute window."""
    return _run_view_to_completion(spark, data_dir, views.rank_pages)


def stream_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users per namespace and window."""
    return _run_view_to_completion(spark, data_dir, views.count_active_users)


def _create_stream_group(spark: SparkSession) -> StreamGroup:
    return StreamGroup(spark, new_scratch_path(spark, "progress"))


def _run_view_to_completion(
    spark: SparkSession,
    data_dir: str,
    start_view: Callable[[StreamGroup, DataFrame, str], StreamOutput],
) -> DataFrame:
    with _create_stream_group(spark) as streams:
        output = start_view(
            streams, read_event_stream(spark, data_dir), new_scratch_path(spark, "view")
        )
    return output.read()


def _replay_by_day(df: DataFrame, work_dir: str) -> Iterator[DataFrame]:
    """Write one arrival day to the source directory per iteration, and yield a stream that reads the directory."""
    source_dir = f"{work_dir}/inbox"
    for _ in replay.replay_batches(df, replay.daily(), source_dir):
        yield files.stream_folder(df.sparkSession, source_dir, df.schema.toDDL())
