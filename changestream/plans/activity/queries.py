"""Named queries that aggregate the stored events."""

from pyspark.sql import DataFrame, SparkSession

from changestream.operators import counts, growth, rates, reports
from changestream.plans.inputs import labels, open_recorded_topic, timed_events
from changestream.workspace import materialize


def namespace_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes per namespace in one-minute windows that slide every 30 seconds."""
    return counts.namespace_counts(timed_events(spark, data_dir))


def user_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes per user and minute, and flag minutes with more than five changes."""
    return counts.user_counts(timed_events(spark, data_dir))


def busiest_namespaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the busiest namespaces in each window, labelled, ranked and sorted in report order."""
    window_counts = materialize(counts.namespace_counts(timed_events(spark, data_dir)))
    return reports.busiest_namespaces(window_counts, labels(spark, data_dir)).orderBy(
        "report_position"
    )


def namespace_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag minutes in which a namespace's activity spikes above its trailing one-hour baseline."""
    return rates.detect_spikes(timed_events(spark, data_dir))


def namespace_rate_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each namespace's gap-filled per-minute rate, 15-minute moving average and daily running total."""
    return rates.compute_smoothed_rate(timed_events(spark, data_dir))


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact totals and distinct users by day, hour and namespace type, with subtotals."""
    return rates.activity_rollup(timed_events(spark, data_dir), labels(spark, data_dir))


def site_content_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes added and removed by bots and humans per site and hour."""
    return growth.compute_hourly_growth(
        growth.sized_changes(open_recorded_topic(data_dir).read(spark))
    )
