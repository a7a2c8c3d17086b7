"""Named queries that serve the dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changestream.functions.text import parse_long
from changestream.operators import cells, dashboard, history
from changestream.plans.inputs import archived_counts, labels, open_recorded_topic
from changestream.schemas import EVENT_FIELDS
from changestream.sources.tables import read_table
from changestream.sources.versioned import VersionedTable
from changestream.streaming.dashboard import Dashboard
from changestream.streaming.group import StreamGroup
from changestream.workspace import new_scratch_path

# Row limit for the quick stats.
QUICK_STATS_ROWS = 100


def stream_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into both stores, keep the datasets refreshed, and return the four stat cards."""
    return dashboard.stat_cards(
        _run_dashboard_to_completion(spark, data_dir).stats.read()
    )


def stream_dashboard_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the namespace chart, rate line and live feed from the topic stream, and return their items."""
    pipeline = _run_dashboard_to_completion(spark, data_dir, labels(spark, data_dir))

    def read_panel(
        panel: str, table: VersionedTable, item_col: str, value_col: str
    ) -> DataFrame:
        return (
            table.read()
            .select(F.lit(panel), "position", item_col, value_col)
            .toDF("panel", "position", "item", "value")
        )

    bars = read_panel("chart", pipeline.chart, "label", "change_count")
    points = read_panel("rate", pipeline.rate_line, "clock", "total")
    return bars.union(points).union(
        read_panel("feed", pipeline.feed, "row_key", "millis")
    )


def dashboard_latest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest stored window count for each namespace."""
    return _publish_and_read(
        dashboard.latest_counts(_read_count_rows(spark, data_dir), ties_by=["row_key"])
    )


def dashboard_recent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fifty most recent events from a full scan of the raw store."""
    return _publish_and_read(
        dashboard.recent_events(_read_raw_rows(spark, data_dir)).drop("position")
    )


def dashboard_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the totals and the bot/human breakdown from full scans of both stores."""
    totals = dashboard.event_totals(_read_raw_rows(spark, data_dir, "bot"))
    return _publish_and_read(
        dashboard.stats(_read_count_rows(spark, data_dir, "change_count"), totals)
    )


def dashboard_namespace_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top eight namespaces by latest count, with the total across all namespaces."""
    counts = _read_count_rows(spark, data_dir).withColumn(
        "namespace", parse_long(F.col("namespace"))
    )
    return dashboard.namespace_chart(
        dashboard.latest_counts(counts, ties_by=["row_key"]), labels(spark, data_dir)
    )


def dashboard_rate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the full edit-rate time series by summing the latest counts as of each window."""
    return history.compute_rate_series(archived_counts(spark, data_dir))


def dashboard_live_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most recent stored events with time of day, namespace label and author badge."""
    return dashboard.live_feed(
        _read_raw_rows(spark, data_dir), labels(spark, data_dir)
    ).drop("millis")


def capped_scan_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quick recent-events list: the first fifty stored rows in key order, sorted by time."""
    return dashboard.recent_events(
        dashboard.first_by_key(_read_raw_rows(spark, data_dir), dashboard.RECENT_EVENTS)
    )


def capped_scan_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quick stats over all stored counts, with the bot/human breakdown limited to the first 100 keys."""
    first_rows = dashboard.first_by_key(
        _read_raw_rows(spark, data_dir, "bot"), QUICK_STATS_ROWS
    )
    return dashboard.stats(
        _read_count_rows(spark, data_dir, "change_count"),
        dashboard.event_totals(first_rows),
    )


def _run_dashboard_to_completion(
    spark: SparkSession, data_dir: str, namespace_labels: DataFrame | None = None
) -> Dashboard:
    work_dir = new_scratch_path(spark, "dashboard")
    pipeline = Dashboard(spark, work_dir, namespace_labels)
    with StreamGroup(spark, f"{work_dir}/progress") as streams:
        pipeline.run(streams, open_recorded_topic(data_dir))
    return pipeline


def _read_raw_rows(spark: SparkSession, data_dir: str, *qualifiers: str) -> DataFrame:
    return cells.decode_scan_rows(
        read_table(spark, data_dir, "raw_store_scans"), qualifiers or EVENT_FIELDS
    )


def _read_count_rows(spark: SparkSession, data_dir: str, *qualifiers: str) -> DataFrame:
    return cells.decode_scan_counts(
        read_table(spark, data_dir, "counts_store_scans"),
        qualifiers or cells.COUNT_QUALIFIERS,
    )


def _publish_and_read(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    dataset = VersionedTable(
        spark, new_scratch_path(spark, "dataset"), df.schema.toNullable().toDDL()
    )
    dataset.replace(df)
    return dataset.read()
