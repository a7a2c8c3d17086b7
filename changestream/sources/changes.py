"""Change data capture for keyed tables: read the changes since a version without scanning the full history."""

from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changestream.sources.versioned import KeyedTable, get_active_segments


class ChangeSet(NamedTuple):
    """The ``before`` (null for inserts) and ``after`` row images of each key written up to ``version``.

    If ``incremental`` is false, the changes are relative to an empty table and so include every key.
    """

    rows: DataFrame
    version: int
    incremental: bool


def read_changes_since(
    table: KeyedTable, version: int, build_key_filter: Callable[[DataFrame], Column]
) -> ChangeSet:
    """Return the changes after ``version``, or a full snapshot if the table was replaced or that version is gone.

    ``build_key_filter`` takes the written rows and returns a predicate on their keys to push down to older files.
    """
    segments = table.all_segments()
    latest_version = max((segment.last for segment in segments), default=0)
    old_segments = get_active_segments(
        segment for segment in segments if segment.last <= version
    )
    new_segments = get_active_segments(
        segment for segment in segments if segment.first > version
    )
    chain = old_segments + new_segments
    contiguous = all(
        previous.last + 1 == current.first for previous, current in pairwise(chain)
    )
    incremental = (
        bool(old_segments)
        and contiguous
        and chain[0].first <= 1
        and chain[-1].last == latest_version
    )

    updates_df = table.stored_rows(
        new_segments if incremental else get_active_segments(segments)
    )
    key = F.struct(*table.keys).alias("key")
    row = F.struct(*table.precedence, F.struct(*table.columns).alias("row"))
    versions_df = updates_df.select(
        key, row.alias("version"), F.lit(False).alias("is_older")
    )
    if incremental:
        previous_df = (
            table.stored_rows(old_segments)
            .filter(build_key_filter(updates_df))
            .select(key, row, F.lit(True))
        )
        versions_df = versions_df.union(
            previous_df.join(updates_df.select(key), "key", "left_semi")
        )
    changes_df = versions_df.groupBy(F.hash("key"), "key").agg(
        F.max(F.when(F.col("is_older"), F.col("version")))["row"].alias("before"),
        F.max("version")["row"].alias("after"),
    )
    return ChangeSet(changes_df.select("before", "after"), latest_version, incremental)
