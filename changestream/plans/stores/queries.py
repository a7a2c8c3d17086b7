"""Named queries that load, read and apply retention to the raw store."""

from pyspark.sql import DataFrame, SparkSession

from changestream.jobs import raw_store
from changestream.operators import cells, records
from changestream.operators.records import RECORD_COLUMNS
from changestream.plans.inputs import events, open_recorded_topic
from changestream.sources.stores import RawStore
from changestream.sources.tables import read_table
from changestream.streaming.group import StreamGroup
from changestream.streaming.ingest import archive_topic
from changestream.workspace import new_scratch_path

# Row key range for namespace 0 on 4 March 2025, UTC.
KEY_RANGE = ("NS0_1741046400000", "NS0_1741132800000")


def raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the raw store from the stored events, and return its records with the write count per key."""
    store = _create_raw_store(spark)
    raw_store.bulk_load(store, events(spark, data_dir))
    return store.read().select(*RECORD_COLUMNS, "writes")


def stream_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic's events into the raw store, filling in defaults and keeping the latest arrival per row key."""
    store = _create_raw_store(spark)
    work_dir = new_scratch_path(spark, "archive")
    with StreamGroup(spark, f"{work_dir}/progress") as streams:
        archive_topic(
            streams, open_recorded_topic(data_dir), store, f"{work_dir}/rejects"
        )
    return store.read().select(*RECORD_COLUMNS)


def raw_key_range_scan(
    spark: SparkSession, data_dir: str, key_range: tuple[str, str] = KEY_RANGE
) -> DataFrame:
    """Load the raw store and fetch one namespace's events for one day with a key range scan."""
    store = _create_raw_store(spark)
    store.upsert(records.to_store_records(events(spark, data_dir)))
    return store.read_range(*key_range).select(*RECORD_COLUMNS)


def raw_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the raw store from its scan, merge in the topic's messages, and report each row's merge outcome."""
    store = _create_raw_store(spark)
    raw_store.restore_from_scan(store, read_table(spark, data_dir, "raw_store_scans"))
    messages_df = open_recorded_topic(data_dir).read(spark)
    return raw_store.catch_up(
        store, messages_df, new_scratch_path(spark, "rejects"), batch="catch-up"
    )


def raw_store_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge superseded rows and rows older than 48 hours from the raw store, and report per namespace."""
    store = _create_raw_store(spark)
    store.upsert(records.to_store_records(events(spark, data_dir)))
    return raw_store.apply_retention(store).report


def event_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the events as base64-encoded cells, one row per field."""
    return cells.to_cells(
        records.to_event_records(events(spark, data_dir)), keep=["arrival_id"]
    )


def store_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the events as newline-delimited JSON documents for a wide-column store."""
    return raw_store.export_documents(
        events(spark, data_dir), new_scratch_path(spark, "documents")
    )


def cells_to_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the cell documents from a full scan of the raw store into wide records."""
    return cells.decode_scan_rows(read_table(spark, data_dir, "raw_store_scans"))


def _create_raw_store(spark: SparkSession) -> RawStore:
    return RawStore(spark, new_scratch_path(spark, "raw-store"))
