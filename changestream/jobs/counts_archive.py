"""Maintenance jobs for stored window counts: store seeding, daily backfills and archive compaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changestream import schemas
from changestream.operators import history
from changestream.operators.messages import filter_timed_events
from changestream.operators.ranking import get_latest_per_key
from changestream.sources.versioned import KeyedTable, VersionedTable

COMPACTED_COUNT_SCHEMA = f"{schemas.WINDOW_COUNT}, copies BIGINT, conflicting BOOLEAN"


class RowCountMismatchError(RuntimeError):
    """Raised when a rewritten table's row counts do not reconcile with its source."""


class DailyCountsTable:
    """A Parquet table of window counts, partitioned by window start date."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def create(self, counts: DataFrame) -> None:
        """Create the table from archived counts if it does not exist."""
        self._write(
            counts.withColumns(
                {"recounted": F.lit(False), "day": history.window_start_date()}
            ),
            "ignore",
        )

    def backfill(self, events: DataFrame) -> None:
        """Recompute and overwrite the partition of each day that has events. Other partitions are untouched."""
        self._write(
            history.recompute_daily_counts(filter_timed_events(events)).withColumn(
                "recounted", F.lit(True)
            ),
            "overwrite",
        )

    def read(self) -> DataFrame:
        """Read all rows, including the ``recounted`` and ``day`` columns."""
        return self.spark.read.schema(
            f"{schemas.WINDOW_COUNT}, recounted BOOLEAN, day DATE"
        ).parquet(self.path)

    def _write(self, df: DataFrame, mode: str) -> None:
        writer = df.hint("rebalance", "day").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("day").mode(mode).parquet(self.path)


def seed_store(store: KeyedTable, counts: DataFrame) -> None:
    """Seed a new counts store with the maximum archived count per key. An initialized store is left unchanged."""
    if store.version() == 0:
        max_counts = get_latest_per_key(
            counts, store.keys, ["change_count", "window_end"]
        )
        store.replace(max_counts.withColumn("origin", F.lit("archive")))


def compact(counts: DataFrame, path: str) -> DataFrame:
    """Deduplicate the archive by window and namespace, and publish it to ``path`` in evenly sized files.

    The new version is committed only after its row counts reconcile with the archive.
    """

    def validate_row_counts(compacted: DataFrame) -> None:
        key_cols = ["window_start", "window_end", "namespace"]
        deltas = compacted.select(*key_cols, "copies").unionByName(
            counts.select(*key_cols, F.lit(-1).alias("copies"))
        )
        mismatches = (
            deltas.groupBy(*key_cols)
            .agg(F.sum("copies").alias("balance"))
            .filter(F.col("balance") != 0)
        )
        if not mismatches.isEmpty():
            raise RowCountMismatchError(
                f"The compacted counts differ from the archive; {path} was not changed"
            )

    table = VersionedTable(counts.sparkSession, path, COMPACTED_COUNT_SCHEMA)
    table.replace(
        history.collapse_copies(counts).hint("rebalance"), validate_row_counts
    )
    return table.read()
