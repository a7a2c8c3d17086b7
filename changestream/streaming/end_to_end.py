"""End-to-end pipeline from a feed to the ranked activity report."""

from pyspark.sql import DataFrame

from changestream.jobs import warehouse
from changestream.sources.catalog import Database
from changestream.sources.topic import FolderTopic, Topic
from changestream.streaming import ingest, processor
from changestream.streaming.group import StreamGroup


def run_report_pipeline(
    lines: DataFrame,
    labels: DataFrame,
    folder: str,
    database: Database,
    config: processor.Rules = processor.DEFAULT_CONFIG,
    topic: Topic | None = None,
) -> DataFrame:
    """Publish new feed lines, count events per namespace, then overwrite and return the activity report.

    Each stage reads the previous stage's output under ``folder``. Rerunning without new lines is
    idempotent.
    """
    topic = topic or FolderTopic(f"{folder}/topic")
    counts_folder = f"{folder}/counts"
    with StreamGroup(database.spark, f"{folder}/progress") as streams:
        ingest.publish_feed(streams, lines, topic, f"{folder}/rejects")
        streams.settle()
        processor.count_namespaces(
            streams,
            processor.stream_topic_events(streams, topic, config),
            counts_folder,
            config,
        )
    return warehouse.save_activity_report(
        database, warehouse.register_counts_table(database, counts_folder), labels
    )
