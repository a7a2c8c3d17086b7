"""Inputs and scratch outputs shared by the named queries."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from changestream.operators.counts import flatten_window
from changestream.operators.messages import filter_timed_events
from changestream.sources.catalog import Database
from changestream.sources.tables import read_table, stream_table, table_path
from changestream.sources.topic import FolderTopic
from changestream.workspace import new_scratch_path


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all delivered events."""
    return read_table(spark, data_dir, "change_events")


def timed_events(
    spark: SparkSession, data_dir: str, *required_columns: str
) -> DataFrame:
    """Read the events that have an event time and a value in all ``required_columns``."""
    return filter_timed_events(events(spark, data_dir), *required_columns)


def read_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all delivered events as a streaming backlog."""
    return stream_table(spark, data_dir, "change_events")


def open_recorded_topic(data_dir: str) -> FolderTopic:
    """Open the recorded topic at its earliest offset."""
    return FolderTopic(table_path(data_dir, "topic_messages"))


def archived_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived window counts with the window struct flattened."""
    return flatten_window(read_table(spark, data_dir, "archived_counts"))


def read_archived_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived burst flags."""
    return read_table(spark, data_dir, "archived_anomalies")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the namespace lookup table."""
    return read_table(spark, data_dir, "namespace_labels")


def create_scratch_database(spark: SparkSession) -> Database:
    """Create a unique database in the shared scratch directory, so a query cannot overwrite existing tables."""
    return Database(
        spark,
        f"changestream_{uuid.uuid4().hex[:12]}",
        new_scratch_path(spark, "warehouse"),
    )
