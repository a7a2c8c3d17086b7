"""Versioned Parquet tables that support overwrites and upserts with concurrent readers.

Every write adds one immutable folder, ``segment=<first>-<last>``, named for the version range it
covers. A segment contained in another's range is superseded and no longer read, so a partially
failed write leaves the table unchanged. Each table supports only one writer at a time.
"""

import re
import time
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from changestream.operators.ranking import get_latest_per_key
from changestream.sources import files

# How long a superseded segment is retained for readers that opened the table before it was superseded.
READER_GRACE_SECONDS = 3600

# Number of segments in one size tier that are merged into a single segment of the next tier.
MERGE_FAN_IN = 16

_SEGMENT_NAME_PATTERN = re.compile(r"segment=(\d+)-(\d+)")


class Segment(NamedTuple):
    """The table versions ``first`` to ``last``, inclusive. A segment that starts at 0 is a full snapshot."""

    first: int
    last: int


def get_active_segments(segments: Iterable[Segment]) -> list[Segment]:
    """Return the segments not superseded by any other in ``segments``, oldest first."""
    active: list[Segment] = []
    for segment in sorted(segments, key=lambda s: (s.first, -s.last)):
        if not active or segment.last > active[-1].last:
            active.append(segment)
    return active


class VersionedTable:
    """A table with snapshot isolation: readers always see one complete version."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.partition_by = tuple(partition_by)
        self._written: dict[Segment, files.ManagedFolder] = {}
        self._superseded_at: dict[Segment, float] = {}

    def segments(self) -> list[Segment]:
        """Return the active segments, oldest first."""
        return get_active_segments(self.all_segments())

    def all_segments(self) -> list[Segment]:
        """Return all segments in storage, including superseded ones."""
        matches = map(
            _SEGMENT_NAME_PATTERN.fullmatch, files.children(self.spark, self.path)
        )
        return [Segment(int(match[1]), int(match[2])) for match in matches if match]

    def version(self) -> int:
        """Return the latest version number, or 0 if nothing has been written."""
        return max((segment.last for segment in self.all_segments()), default=0)

    def folder(self, segment: Segment) -> str:
        """Return the path to a segment's Parquet files."""
        return f"{self.path}/segment={segment.first:010d}-{segment.last:010d}"

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self.stored_rows().select(*self.columns)

    def stored_rows(self, segments: Sequence[Segment] | None = None) -> DataFrame:
        """Read all rows in the given or active segments, with a ``segment`` column that sorts in write order."""
        folders = [
            self.folder(segment)
            for segment in (self.segments() if segments is None else segments)
        ]
        schema = f"{self.schema}, segment STRING"
        if not folders:
            return files.create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )

    def replace(
        self,
        rows: DataFrame,
        validate: Callable[[DataFrame], None] | None = None,
        version: int | None = None,
    ) -> Segment:
        """Overwrite the table with ``rows``, aborting if ``validate`` raises on the written data."""
        return self._write(rows, Segment(0, version or self.version() + 1), validate)

    def vacuum(self, grace_seconds: float = READER_GRACE_SECONDS) -> list[str]:
        """Delete this instance's superseded segments past the grace period and return the remaining superseded paths.

        Segments from earlier runs are never deleted here. Once superseded, they can safely be cleaned up externally.
        """
        superseded = set(self.all_segments()) - set(self.segments())
        now = time.monotonic()
        for segment in superseded & self._written.keys():
            if now - self._superseded_at.setdefault(segment, now) >= grace_seconds:
                self._written.pop(segment).remove()
                del self._superseded_at[segment]
                superseded.remove(segment)
        return [self.folder(segment) for segment in sorted(superseded)]

    def _write(
        self,
        rows: DataFrame,
        segment: Segment,
        validate: Callable[[DataFrame], None] | None = None,
    ) -> Segment:
        self._written[segment] = files.write_atomically(
            rows.select(*self.columns),
            self.folder(segment),
            self.partition_by,
            validate,
        )
        if segment.first < segment.last:
            self.vacuum()
        return segment


class KeyedTable(VersionedTable):
    """A merge-on-read table that keeps the latest row per key by ``newest_by``, with ties going to the last write.

    An upsert only appends its own rows, without a shuffle, so its cost does not grow with the table.
    Reads deduplicate by key. Tiered compaction keeps the segment count logarithmic in the number of writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, schema, partition_by)
        self.keys = tuple(keys)
        self.newest_by = tuple(newest_by)
        self.precedence = (*newest_by, "segment")

    def read(self, key_filter: Column | None = None) -> DataFrame:
        """Read the latest row per key. ``key_filter`` is pushed down and must reference only key columns."""
        segments = self.segments()
        rows = self._matching(segments, key_filter)
        if any(segment.first > 0 for segment in segments):
            rows = get_latest_per_key(rows, self.keys, self.precedence)
        return rows.select(*self.columns)

    def upsert(self, rows: DataFrame) -> Segment:
        """Insert or update rows by key. Retrying the last upsert is idempotent."""
        version = self.version() + 1
        sorted_rows = rows.sortWithinPartitions(*self.partition_by, *self.keys)
        segment = self._write(sorted_rows, Segment(version, version))
        self._merge_recent(version)
        return segment

    def load(self, rows: DataFrame, summed: Sequence[str] = ()) -> Segment:
        """Overwrite the table with the latest row per key in ``rows``, summing the ``summed`` columns per key."""
        return self.replace(self._settled(rows, self.newest_by, summed))

    def compact(self, key_filter: Column | None = None) -> Segment:
        """Rewrite the table, dropping superseded rows and keys that do not match ``key_filter``."""
        return self.replace(
            self._settled(self._matching(self.segments(), key_filter), self.precedence)
        )

    def _matching(
        self, segments: Sequence[Segment], key_filter: Column | None
    ) -> DataFrame:
        rows = self.stored_rows(segments)
        return rows if key_filter is None else rows.filter(key_filter)

    def _settled(
        self, rows: DataFrame, newest_by: Sequence[str], summed: Sequence[str] = ()
    ) -> DataFrame:
        """Deduplicate by key, then range-partition and sort by the partition and key columns.

        ``rows`` is scanned once with map-side aggregation. Range boundaries are sampled from the shuffle output.
        """
        key_columns = [*self.partition_by, *self.keys]
        return (
            get_latest_per_key(rows, key_columns, newest_by, summed)
            .repartitionByRange(*key_columns)
            .sortWithinPartitions(*key_columns)
        )

    def _merge_recent(self, version: int) -> None:
        span = 1
        while version % (span * MERGE_FAN_IN) == 0:
            span *= MERGE_FAN_IN
        if span == 1:
            return
        recent_segments = [
            segment for segment in self.segments() if segment.first > version - span
        ]
        if len(recent_segments) > 1:
            self._write(
                self._settled(self.stored_rows(recent_segments), self.precedence),
                Segment(recent_segments[0].first, version),
            )
