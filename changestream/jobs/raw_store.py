"""Raw store jobs: bulk load, export, restore, catch-up and retention."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changestream.functions.clock import HOUR, millis_to_timestamp
from changestream.functions.numbers import total
from changestream.operators import cells, records
from changestream.sources import files
from changestream.sources.stores import RawStore
from changestream.sources.versioned import Segment
from changestream.workspace import materialize_as_table, cached

RETENTION_MILLIS = 48 * HOUR


class CleanupResult(NamedTuple):
    """Per-namespace cleanup statistics, and orphaned directories from earlier runs that were not deleted."""

    report: DataFrame
    left_behind: list[str]


def bulk_load(store: RawStore, events: DataFrame) -> None:
    """Overwrite the store with the latest record per key, recording each key's write count in ``writes``."""
    store.load(
        records.to_store_records(events).withColumn("writes", F.lit(1)),
        summed=["writes"],
    )


def export_documents(events: DataFrame, output_dir: str) -> DataFrame:
    """Write events to a new directory as wide-column row documents, one per line, and return the documents."""
    documents = records.to_event_records(events).select(
        "arrival_id", "row_key", cells.build_row_document().alias("document")
    )
    documents.select("document").write.text(output_dir)
    return documents


def restore_from_scan(store: RawStore, scan_responses: DataFrame) -> None:
    """Upsert rows from scan responses. Rows ingested from the topic are never overwritten."""
    store.upsert(cells.decode_scan_rows(scan_responses))


def archive(
    store: RawStore, messages: DataFrame, rejects_dir: str, batch: str
) -> Segment:
    """Upsert a named batch of messages and write malformed ones to ``rejects_dir``.

    Key conflicts are resolved by arrival order, so replaying a batch is idempotent.
    """
    with cached(records.validate_messages(messages)) as validated:
        files.append_once(records.get_rejected_messages(validated), rejects_dir, batch)
        return store.upsert(records.get_valid_records(validated))


def catch_up(
    store: RawStore, messages: DataFrame, rejects_dir: str, batch: str
) -> DataFrame:
    """Archive messages and return every row in the store with its merge ``outcome``."""
    existing_rows = store.stored_rows()
    new_segment = archive(store, messages, rejects_dir, batch)
    return records.classify_merge_outcomes(
        existing_rows, store.stored_rows([new_segment])
    )


def apply_retention(
    store: RawStore, retention_millis: int = RETENTION_MILLIS
) -> CleanupResult:
    """Drop overwritten rows, and keys timestamped more than ``retention_millis`` before the latest arrival.

    Statistics come from a single scan of the keys. Full rows are read only from periods with unexpired keys.
    Retained rows are fully written before anything is deleted, so an interrupted run loses no data.
    """
    namespace = records.extract_key_namespace().alias("namespace")
    key_millis = records.extract_key_millis()
    key_stats = (
        store.stored_rows()
        .groupBy("period", "row_key")
        .agg(F.count("*").alias("writes"), F.max("arrived_at").alias("arrived_at"))
    )
    with cached(key_stats):
        last_arrival = key_stats.agg(F.unix_millis(F.max("arrived_at"))).first()[0]
        is_expired = F.coalesce(
            key_millis < F.lit(last_arrival).cast("long") - retention_millis,
            F.lit(False),
        )
        retained_periods = (
            key_stats.filter(~is_expired).agg(F.collect_set("period")).first()[0]
        )
        initial_stats = materialize_as_table(
            key_stats.groupBy(namespace).agg(
                F.sum("writes").alias("writes"), F.count_if(is_expired).alias("expired")
            )
        )

    store.compact(F.col("period").isin(retained_periods) & ~is_expired)
    orphaned_dirs = store.vacuum(grace_seconds=0)

    retained_stats = (
        store.read()
        .groupBy(namespace)
        .agg(F.count("*").alias("kept"), F.min(key_millis).alias("oldest"))
    )
    report = (
        initial_stats.unionByName(retained_stats, allowMissingColumns=True)
        .groupBy("namespace")
        .agg(
            total("writes").alias("writes"),
            (total("writes") - total("expired") - total("kept")).alias("overwritten"),
            total("expired").alias("expired"),
            total("kept").alias("kept"),
            millis_to_timestamp(F.min("oldest")).alias("oldest_kept"),
        )
    )
    return CleanupResult(report, orphaned_dirs)
