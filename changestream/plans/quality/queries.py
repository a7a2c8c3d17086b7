"""Named queries that audit data quality at each pipeline stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changestream.operators import feed_audit, quality, store_audit, topic_audit
from changestream.plans.inputs import archived_counts, events, timed_events
from changestream.sources.tables import read_table


def feed_connection_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each feed connection for idle gaps, invalid payloads and redelivered events."""
    return feed_audit.connection_audit(read_table(spark, data_dir, "feed_lines"))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing offset ranges in each topic partition, to show where messages were lost."""
    return topic_audit.find_offset_gaps(read_table(spark, data_dir, "topic_messages"))


def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly throughput and lag per partition, to detect hot or lagging partitions."""
    return topic_audit.compute_partition_load(
        read_table(spark, data_dir, "topic_messages")
    )


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by listing the fields and JSON types observed in the topic each day, declared or not."""
    return topic_audit.compute_schema_drift(
        read_table(spark, data_dir, "topic_messages")
    )


def event_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each day's events against eight data quality rules that the counting and archiving jobs rely on."""
    return quality.build_quality_report(events(spark, data_dir))


def epoch_unit_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize event times that mix epoch seconds and milliseconds, and fill in missing ones."""
    repaired_df = quality.repair_epochs(events(spark, data_dir))
    return repaired_df.select("arrival_id", "time_source", "event_time", "lag_ms")


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the worst-case loss of events and burst flags for each watermark delay."""
    return quality.estimate_watermark_losses(timed_events(spark, data_dir))


def store_scan_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed responses, empty rows and duplicate rows in the raw and counts store scans."""
    raw_health_df, counts_health_df = (
        store_audit.summarize_scan_health(read_table(spark, data_dir, table)).select(
            F.lit(store).alias("store"), "*"
        )
        for store, table in (
            ("raw", "raw_store_scans"),
            ("counts", "counts_store_scans"),
        )
    )
    return raw_health_df.unionByName(counts_health_df)


def counts_store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the counts store with the archive by day, to explain why the dashboard and reports differ."""
    responses_df = read_table(spark, data_dir, "counts_store_scans")
    return store_audit.reconcile_counts(archived_counts(spark, data_dir), responses_df)
