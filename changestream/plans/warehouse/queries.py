"""Named queries on the archived counts and flags."""

from pyspark.sql import DataFrame, SparkSession

from changestream.jobs import counts_archive, warehouse
from changestream.operators import history, reports
from changestream.plans.ingest.queries import labels_csv_load
from changestream.plans.inputs import (
    archived_counts,
    events,
    labels,
    create_scratch_database,
)
from changestream.sources import files
from changestream.sources.tables import stream_table, table_path
from changestream.streaming.end_to_end import run_report_pipeline
from changestream.workspace import new_scratch_path


def warehouse_top_namespaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the archived counts as an external table and report the ten most active namespaces."""
    archive_path = table_path(data_dir, "archived_counts")
    counts_df = warehouse.register_counts_table(
        create_scratch_database(spark),
        archive_path,
        flat_copy=new_scratch_path(spark, "counts"),
    )
    return reports.top_namespaces(counts_df)


def warehouse_recent_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the archived burst flags as an external table and list the twenty most recent."""
    archive_path = table_path(data_dir, "archived_anomalies")
    # A table location must be a directory, so only a single-file archive needs to be copied.
    copy_path = (
        new_scratch_path(spark, "flags") if files.is_file(spark, archive_path) else None
    )
    return reports.recent_anomalies(
        warehouse.register_flags_table(
            create_scratch_database(spark), archive_path, flat_copy=copy_path
        )
    )


def enriched_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the archived counts with CSV lookup labels, rank them per window, and save the report as a table."""
    counts_df = warehouse.read_aggregate(spark, table_path(data_dir, "archived_counts"))
    labels_df = labels_csv_load(spark, data_dir)
    return warehouse.save_activity_report(
        create_scratch_database(spark), counts_df, labels_df, preview=30
    )


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the archived burst flags per user and save the top twenty offenders as a table."""
    flags_df = warehouse.read_aggregate(
        spark, table_path(data_dir, "archived_anomalies")
    )
    return warehouse.save_offender_report(
        create_scratch_database(spark), flags_df, preview=20
    )


def feed_to_ranked_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end: feed, topic, window counts, warehouse table and ranked activity report."""
    lines_df = stream_table(spark, data_dir, "feed_lines")
    return run_report_pipeline(
        lines_df,
        labels(spark, data_dir),
        new_scratch_path(spark, "flow"),
        create_scratch_database(spark),
    )


def counts_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the counts archive from the stored events, including late ones, overwriting only the days they cover."""
    table = counts_archive.DailyCountsTable(
        spark, new_scratch_path(spark, "daily-counts")
    )
    table.create(archived_counts(spark, data_dir))
    table.backfill(events(spark, data_dir))
    return table.read().drop("day")


def counts_archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the counts archive, deduplicating replayed rows and flagging windows with conflicting duplicates."""
    return counts_archive.compact(
        archived_counts(spark, data_dir), new_scratch_path(spark, "compacted-counts")
    )


def archive_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods for which the counts archive has no windows, to plan backfills."""
    return history.find_coverage_gaps(archived_counts(spark, data_dir))


def namespace_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each namespace's rank and share between consecutive archived windows."""
    return history.compute_rank_changes(archived_counts(spark, data_dir))
