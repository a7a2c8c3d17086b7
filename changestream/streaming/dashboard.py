"""Stream the topic into the raw and counts stores and incrementally refresh the dashboard datasets."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changestream import schemas
from changestream.functions.numbers import total
from changestream.operators import dashboard
from changestream.operators.ranking import get_latest_per_key, get_top_n_per_group
from changestream.sources import files
from changestream.sources.changes import ChangeSet, read_changes_since
from changestream.sources.stores import RawStore, counts_store
from changestream.sources.topic import Topic
from changestream.sources.versioned import KeyedTable, VersionedTable
from changestream.streaming import ingest, processor
from changestream.streaming.group import StreamGroup
from changestream.workspace import Steps

REFRESH_SECONDS = 8.0

_LATEST_COUNT_SCHEMA = "namespace BIGINT, change_count BIGINT, window_start TIMESTAMP, window_end TIMESTAMP"
_RECENT_EVENT_SCHEMA = (
    f"row_key STRING, {schemas.EVENT_AS_TEXT}, {schemas.MESSAGE_POSITION}"
)
_STATS_SCHEMA = ", ".join(f"{name} BIGINT" for name in dashboard.STAT_NAMES)
_BAR_SCHEMA = "position INT, namespace BIGINT, label STRING, change_count BIGINT, latest_total BIGINT"
_RATE_POINT_SCHEMA = "position INT, window_start TIMESTAMP, clock STRING, total BIGINT"
_FEED_LINE_SCHEMA = (
    "position INT, row_key STRING, clock STRING, title STRING, user STRING, namespace_label STRING, type STRING, "
    "author STRING, millis BIGINT"
)


class Dashboard:
    """The raw store, counts store and derived datasets under one folder. ``labels`` is the namespace lookup table.

    Refreshes are incremental, so their cost scales with the volume of new writes rather than
    the stored history. Each store's totals are tagged with the store version they reflect and committed
    after its other datasets, so an interrupted refresh is safe to retry.
    """

    def __init__(
        self, spark: SparkSession, folder: str, labels: DataFrame | None = None
    ) -> None:
        self.raw = RawStore(spark, f"{folder}/raw_store")
        self.counts = counts_store(spark, f"{folder}/counts_store")
        self.rejects_folder = f"{folder}/rejects"
        self.latest_counts = VersionedTable(
            spark, f"{folder}/latest_counts", _LATEST_COUNT_SCHEMA
        )
        self.recent_events = VersionedTable(
            spark, f"{folder}/recent_events", _RECENT_EVENT_SCHEMA
        )
        self.stats = VersionedTable(spark, f"{folder}/stats", _STATS_SCHEMA)
        self.chart = VersionedTable(spark, f"{folder}/chart", _BAR_SCHEMA)
        self.rate_line = VersionedTable(
            spark, f"{folder}/rate_line", _RATE_POINT_SCHEMA
        )
        self.feed = VersionedTable(spark, f"{folder}/feed", _FEED_LINE_SCHEMA)
        self._newest_counts = VersionedTable(
            spark, f"{folder}/newest_counts", schemas.WINDOW_COUNT
        )
        self._event_totals = VersionedTable(
            spark, f"{folder}/event_totals", "total_events BIGINT, bot_edits BIGINT"
        )
        self._count_totals = VersionedTable(
            spark, f"{folder}/count_totals", "change_count BIGINT"
        )
        self._labels = (
            files.create_empty_df(spark, schemas.LABEL) if labels is None else labels
        )
        self._shown: tuple[int, int] | None = None

    def run(
        self,
        streams: StreamGroup,
        topic: Topic,
        config: processor.Rules = processor.DEFAULT_CONFIG,
        refresh_seconds: float = REFRESH_SECONDS,
    ) -> None:
        """Stream ``topic`` into both stores, refreshing periodically and once more when the queries terminate."""
        ingest.archive_topic(streams, topic, self.raw, self.rejects_folder)
        processor.upsert_counts(
            streams,
            processor.stream_topic_events(streams, topic, config),
            self.counts,
            config,
        )
        while not streams.wait(refresh_seconds):
            self.refresh()
        self.refresh()

    def refresh(self) -> None:
        """Update the datasets if either store has a new version since the last refresh."""
        versions = (self.raw.version(), self.counts.version())
        if versions == self._shown:
            return
        with ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(
                    _apply_store_changes,
                    self.raw,
                    RawStore.near,
                    self._event_totals,
                    self._redraw_events,
                ),
                pool.submit(
                    _apply_store_changes,
                    self.counts,
                    _window_range_filter,
                    self._count_totals,
                    self._redraw_counts,
                ),
            ]
        for future in futures:
            future.result()
        self.stats.replace(
            dashboard.stats(self._count_totals.read(), self._event_totals.read())
        )
        self._shown = versions

    def _redraw_events(self, changes: ChangeSet) -> dict[str, Column]:
        recent_changes = dashboard.recent_events(changes.rows.select("after.*"))
        self.recent_events.replace(
            dashboard.recent_events(
                _merge_changed_rows(
                    self.recent_events, recent_changes, self.raw, changes
                )
            )
        )
        self.feed.replace(dashboard.live_feed(self.recent_events.read(), self._labels))
        was_bot, is_bot = (
            F.col(f"{image}.bot").eqNullSafe("true").cast("long")
            for image in ("before", "after")
        )
        return {
            "total_events": F.col("before").isNull().cast("long"),
            "bot_edits": is_bot - was_bot,
        }

    def _redraw_counts(self, changes: ChangeSet) -> dict[str, Column]:
        merged_counts = _merge_changed_rows(
            self._newest_counts, changes.rows.select("after.*"), self.counts, changes
        )
        self._newest_counts.replace(
            get_top_n_per_group(
                merged_counts,
                ["namespace"],
                [F.desc("window_start")],
                dashboard.RATE_POINTS + 1,
            )
        )
        recent_counts = self._newest_counts.read()
        self.latest_counts.replace(dashboard.latest_counts(recent_counts))
        self.chart.replace(
            dashboard.namespace_chart(self.latest_counts.read(), self._labels)
        )
        self.rate_line.replace(dashboard.rate_line(recent_counts))
        return {
            "change_count": F.col("after.change_count")
            - F.coalesce("before.change_count", F.lit(0))
        }


def _apply_store_changes(
    store: KeyedTable,
    build_key_filter: Callable[[DataFrame], Column],
    totals: VersionedTable,
    update_datasets: Callable[[ChangeSet], dict[str, Column]],
) -> None:
    """Pass a store's new changes to ``update_datasets`` and add the per-row deltas it returns to ``totals``."""
    if store.version() == totals.version():
        return
    changes = read_changes_since(store, totals.version(), build_key_filter)
    with Steps(store.spark) as steps:
        changes = changes._replace(rows=steps.save(changes.rows))
        deltas = changes.rows.withColumns(update_datasets(changes)).select(
            *totals.columns
        )
        combined = deltas.union(totals.read().filter(F.lit(changes.incremental)))
        totals.replace(
            combined.agg(*(total(name).alias(name) for name in totals.columns)),
            version=changes.version,
        )


def _merge_changed_rows(
    target: VersionedTable, updates: DataFrame, store: KeyedTable, changes: ChangeSet
) -> DataFrame:
    """Return ``target``'s rows with ``updates`` upserted, or only ``updates`` if the changes are not incremental."""
    existing = (
        target.read()
        .filter(F.lit(changes.incremental))
        .withColumn("fresh", F.lit(False))
    )
    return get_latest_per_key(
        existing.union(updates.select(*target.columns, F.lit(True))),
        store.keys,
        ["fresh"],
    )


def _window_range_filter(counts: DataFrame) -> Column:
    start_micros = F.unix_micros("window_start")
    min_start, max_start = (
        F.timestamp_micros(F.lit(micros or 0))
        for micros in counts.agg(F.min(start_micros), F.max(start_micros)).first()
    )
    return F.col("window_start").between(min_start, max_start)
