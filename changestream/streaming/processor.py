"""Core stream processor: namespace counts and burst flags, emitted once per finalized window."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changestream import schemas
from changestream.functions.clock import MIN_CALENDAR_MILLIS, MINUTE
from changestream.operators import alerts, counts, live
from changestream.operators.messages import MILLIS_PER_EPOCH_UNIT, parse_events
from changestream.sources import files
from changestream.sources.topic import Topic
from changestream.sources.versioned import KeyedTable
from changestream.streaming.console import ConsoleOutput
from changestream.streaming.group import StreamOutput, StreamGroup
from changestream.streaming.tuning import Tuning


@dataclass(frozen=True)
class Rules:
    """Settings for windowing, the watermark delay, the burst threshold and the unit of event timestamps."""

    window: str = counts.WINDOW
    slide: str = counts.SLIDE
    lateness: str = live.DEFAULT_WATERMARK_DELAY
    threshold: int = counts.BURST_THRESHOLD
    epoch_unit: str = "ms"

    def namespace_counts(self, events: DataFrame) -> DataFrame:
        """Return a stream of namespace counts for finalized windows."""
        return live.compute_final_counts(events, self.window, self.slide, self.lateness)

    def burst_flags(self, events: DataFrame) -> DataFrame:
        """Return a stream of burst flags for finalized windows."""
        return live.compute_final_flags(
            events, self.window, self.threshold, self.lateness
        )


DEFAULT_CONFIG = Rules()


def stream_topic_events(
    streams: StreamGroup, topic: Topic, config: Rules = DEFAULT_CONFIG
) -> DataFrame:
    """Subscribe to a topic, parse its messages into events, and record those with out-of-range timestamps."""
    messages = topic.stream(streams.spark, streams.checkpoint)
    # Out-of-range timestamps have many digits, so prefilter on digit count to avoid parsing every message twice.
    min_digits = len(
        str(-MIN_CALENDAR_MILLIS // MILLIS_PER_EPOCH_UNIT[config.epoch_unit])
    )
    out_of_range_candidates = messages.filter(
        F.col("value").cast("string").rlike(rf":\s*-?[0-9]{{{min_digits}}}")
    )
    streams.record_unplaced(parse_events(out_of_range_candidates, config.epoch_unit))
    return parse_events(messages, config.epoch_unit)


def count_namespaces(
    streams: StreamGroup, events: DataFrame, folder: str, config: Rules = DEFAULT_CONFIG
) -> StreamOutput:
    """Append each closed window's counts to a Parquet folder."""
    streams.record_unplaced(events)
    return streams.to_parquet(
        "counts", config.namespace_counts(events), folder, Tuning.SMALL_STATE
    )


def flag_bursts(
    streams: StreamGroup, events: DataFrame, folder: str, config: Rules = DEFAULT_CONFIG
) -> StreamOutput:
    """Append each closed window's burst flags to a Parquet folder."""
    streams.record_unplaced(events)
    return streams.to_parquet(
        "flags", config.burst_flags(events), folder, Tuning.LARGE_STATE
    )


def process_topic(
    streams: StreamGroup,
    topic: Topic,
    counts_folder: str | None,
    flags_folder: str | None,
    config: Rules = DEFAULT_CONFIG,
    console: bool = False,
) -> None:
    """Start the counts and flags queries from one parsed stream, skipping any without an output folder.

    ``console`` also prints the results by streaming those folders, which avoids rereading or reaggregating the topic.
    """
    events = stream_topic_events(streams, topic, config)
    console_outputs = []
    if counts_folder:
        console_outputs.append(
            (
                _create_counts_console(streams, "echo"),
                count_namespaces(streams, events, counts_folder, config),
            )
        )
    if flags_folder:
        console_outputs.append(
            (
                _create_flags_console(streams, "echo"),
                flag_bursts(streams, events, flags_folder, config),
            )
        )
    if console:
        streams.settle()
        for console_sink, output in console_outputs:
            console_sink.start(
                files.stream_folder(
                    streams.spark, output.folder, output.stream.schema.toDDL()
                )
            )


def monitor_topic(
    streams: StreamGroup, topic: Topic, config: Rules = DEFAULT_CONFIG
) -> dict[str, ConsoleOutput]:
    """Print the final ``counts`` and ``anomalies`` from one parsed stream without persisting them."""
    events = stream_topic_events(streams, topic, config)
    return {
        "counts": _create_counts_console(streams, "monitor").start(
            config.namespace_counts(events), Tuning.SMALL_STATE
        ),
        "anomalies": _create_flags_console(streams, "monitor").start(
            config.burst_flags(events), Tuning.LARGE_STATE
        ),
    }


def upsert_counts(
    streams: StreamGroup,
    events: DataFrame,
    store: KeyedTable,
    config: Rules = DEFAULT_CONFIG,
) -> None:
    """Upsert each closed window's counts into the counts store, replacing any existing count for that window."""
    streams.record_unplaced(events)
    final_counts = config.namespace_counts(events).withColumn("origin", F.lit("stream"))
    streams.for_each_batch(
        "counts-store",
        final_counts,
        lambda batch_df, _: store.upsert(batch_df),
        tuning=Tuning.SMALL_STATE,
    )


def alert_on_bursts(
    streams: StreamGroup,
    flags_folder: str,
    folder: str,
    cooldown_millis: int = 10 * MINUTE,
) -> StreamOutput:
    """Stream the output of :func:`flag_bursts` and append alerts to a Parquet folder, with a per-user cooldown."""
    streams.settle()
    flags = files.stream_folder(streams.spark, flags_folder, schemas.BURST_FLAG)
    return streams.to_parquet(
        "alerts",
        alerts.burst_alerts(flags, cooldown_millis),
        folder,
        Tuning.LARGE_STATE,
    )


def _create_counts_console(streams: StreamGroup, name_suffix: str) -> ConsoleOutput:
    return ConsoleOutput(streams, f"counts-{name_suffix}", "change_count")


def _create_flags_console(streams: StreamGroup, name_suffix: str) -> ConsoleOutput:
    return ConsoleOutput(
        streams, f"flags-{name_suffix}", "user_edit_count", truncate=True
    )
