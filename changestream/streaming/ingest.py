"""Streaming ingestion from the feed to the topic, and from the topic to storage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changestream.functions.text import decode_utf8
from changestream.jobs import raw_store
from changestream.operators import feed
from changestream.sources import files
from changestream.sources.stores import RawStore
from changestream.sources.topic import Topic
from changestream.streaming.group import StreamOutput, StreamGroup
from changestream.workspace import cached


def publish_feed(
    streams: StreamGroup, lines: DataFrame, topic: Topic, rejects_folder: str
) -> None:
    """Publish valid feed payloads unmodified, and write invalid ones to ``rejects_folder`` with a reason."""

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        if "line_id" not in batch_df.columns:
            batch_df = batch_df.withColumn("line_id", F.monotonically_increasing_id())
        batch_name = streams.batch_name("feed", batch_id)
        with cached(feed.validate_payloads(batch_df)) as validated:
            files.append_once(
                feed.rejected_payloads(validated), rejects_folder, batch_name
            )
            topic.publish(feed.accepted_messages(validated), batch_name)

    topic.create(streams.spark)
    streams.for_each_batch("feed", lines, publish_batch)


def tail_topic(streams: StreamGroup, topic: Topic, folder: str) -> StreamOutput:
    """Copy every message to a Parquet folder as text. Values that are not valid UTF-8 become null."""
    messages = topic.stream(streams.spark, streams.checkpoint)
    return streams.to_parquet(
        "tail",
        messages.withColumn("message", decode_utf8(F.col("value"))).drop("value"),
        folder,
    )


def archive_topic(
    streams: StreamGroup, topic: Topic, store: RawStore, rejects_folder: str
) -> None:
    """Upsert all events, including late ones, into the raw store and write malformed messages to ``rejects_folder``."""

    def archive_batch(batch_df: DataFrame, batch_id: int) -> None:
        raw_store.archive(
            store, batch_df, rejects_folder, streams.batch_name("archive", batch_id)
        )

    streams.for_each_batch(
        "archive", topic.stream(streams.spark, streams.checkpoint), archive_batch
    )
