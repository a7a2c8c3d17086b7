"""Named queries that ingest and parse the feed and the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changestream import schemas
from changestream.functions.clock import HOUR
from changestream.operators import feed, messages, records
from changestream.sources import files
from changestream.sources.labels import read_labels, write_labels
from changestream.sources.tables import read_table, stream_table
from changestream.sources.topic import FolderTopic
from changestream.streaming import ingest
from changestream.streaming.group import StreamGroup
from changestream.workspace import new_scratch_path


def feed_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the captured feed's full payloads, quarantine invalid ones, and return the topic's messages."""
    work_dir = new_scratch_path(spark, "feed")
    topic = FolderTopic(f"{work_dir}/topic")
    with StreamGroup(spark, f"{work_dir}/progress") as streams:
        ingest.publish_feed(
            streams,
            stream_table(spark, data_dir, "feed_lines"),
            topic,
            f"{work_dir}/rejects",
        )
    payload = F.col("value").cast("string")
    return topic.read(spark).select(
        F.col("msg_offset").alias("line_id"),
        F.col("arrived_at").alias("received_at"),
        payload.alias("value"),
        messages.extract_title(payload).alias("title"),
    )


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine feed payloads that are not a single JSON object, and return each with its rejection reason."""
    quarantine_path = new_scratch_path(spark, "quarantine")
    validated_df = feed.validate_payloads(read_table(spark, data_dir, "feed_lines"))
    feed.rejected_payloads(validated_df).write.parquet(quarantine_path)
    return files.read_folder(spark, quarantine_path, schemas.FEED_REJECT)


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every topic message into a typed event, flagging malformed messages."""
    return messages.parse_events(
        read_table(spark, data_dir, "topic_messages").drop("arrived_at")
    )


def topic_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed topic messages, and return each with its size and rejection reason."""
    quarantine_path = new_scratch_path(spark, "quarantine")
    validated_df = records.validate_messages(
        read_table(spark, data_dir, "topic_messages")
    )
    records.get_rejected_messages(validated_df).write.parquet(quarantine_path)
    rejected_df = files.read_folder(spark, quarantine_path, schemas.MESSAGE_REJECT)
    return rejected_df.withColumn("size_bytes", F.length("value")).drop("value")


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored events to a topic as JSON, then consume and parse them."""
    topic = FolderTopic(new_scratch_path(spark, "topic"))
    topic.publish(
        messages.encode_events(read_table(spark, data_dir, "change_events")),
        batch="replay",
    )
    consumed_df = messages.parse_events(
        topic.read(spark).withColumn("text", F.col("value").cast("string"))
    )
    return consumed_df.select(
        F.col("msg_offset").alias("arrival_id"),
        F.col("text").alias("value"),
        *schemas.EVENT_FIELDS,
    )


def topic_tail_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic to a consumer that starts from the latest offset at hour 6, stops at hour 24, then resumes."""
    work_dir = new_scratch_path(spark, "tail")
    topic = FolderTopic(f"{work_dir}/topic", from_latest=True)
    messages_df = read_table(spark, data_dir, "topic_messages")
    first_arrival_micros = (
        messages_df.agg(F.min(F.unix_micros("arrived_at"))).first()[0] or 0
    )
    elapsed_hours = (F.unix_micros("arrived_at") - first_arrival_micros) / (HOUR * 1000)
    topic.publish(messages_df.filter(elapsed_hours < 6), batch="before")
    with StreamGroup(spark, f"{work_dir}/progress", follow=True) as streams:
        ingest.tail_topic(streams, topic, f"{work_dir}/consumed")
        topic.publish(
            messages_df.filter((elapsed_hours >= 6) & (elapsed_hours < 24)),
            batch="running",
        )
        streams.catch_up_and_stop()
    topic.publish(messages_df.filter(elapsed_hours >= 24), batch="away")
    with StreamGroup(spark, f"{work_dir}/progress") as streams:
        output = ingest.tail_topic(streams, topic, f"{work_dir}/consumed")
    return output.read()


def labels_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the namespace lookup table through CSV, preserving its types and text."""
    path = new_scratch_path(spark, "labels")
    write_labels(read_table(spark, data_dir, "namespace_labels"), path)
    return read_labels(spark, path)
