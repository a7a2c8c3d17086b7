"""The two keyed stores that serve the dashboard: raw events and window counts."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changestream import schemas
from changestream.sources import files
from changestream.sources.versioned import KeyedTable, Segment

# The first five digits of an epoch timestamp, in seconds or milliseconds, identify a period of about 28 hours.
_PERIOD_DIGITS = 5
_OTHER_PERIOD = "other"

# Maximum number of key range predicates to push down into one scan.
_MAX_RANGES = 128


class RawStore(KeyedTable):
    """Events with string-typed fields, keeping the latest arrival per ``row_key``.

    Files are partitioned by ``period``, the leading digits of the key's timestamp. Restored rows have no
    arrival metadata, so any row that has it takes precedence. ``writes`` is set only by a bulk load.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"row_key STRING, {schemas.EVENT_AS_TEXT}, {schemas.MESSAGE_POSITION}, writes BIGINT, period STRING"
        super().__init__(
            spark,
            path,
            schema,
            ["row_key"],
            schemas.ARRIVAL_ORDER,
            partition_by=["period"],
        )

    def upsert(self, df: DataFrame) -> Segment:
        """Insert or replace records."""
        return super().upsert(self._complete(df))

    def load(self, df: DataFrame, summed: Sequence[str] = ()) -> Segment:
        """Overwrite the store with the latest record for each key."""
        return super().load(self._complete(df), summed)

    def read_range(self, start: str, stop: str) -> DataFrame:
        """Return the rows with ``start <= row_key < stop``, compared lexicographically.

        Files outside the range are skipped using Parquet statistics. If both bounds are in the same namespace,
        partition pruning also skips the other periods.
        """
        predicate = (F.col("row_key") >= start) & (F.col("row_key") < stop)
        *start_namespace, start_time = start.partition("_")
        *stop_namespace, stop_time = stop.partition("_")
        if start_namespace == stop_namespace:
            in_period_range = F.col("period").between(
                start_time[:_PERIOD_DIGITS], stop_time[:_PERIOD_DIGITS]
            )
            predicate &= in_period_range | (F.col("period") == _OTHER_PERIOD)
        return self.read(predicate)

    @staticmethod
    def near(df: DataFrame) -> Column:
        """Build a pushdown predicate covering the key ranges of the stored rows in ``df``.

        Keys are grouped by a prefix spanning one namespace and 100 seconds. If that yields too many ranges,
        shorter prefixes are tried before falling back to whole ``period`` partitions.
        """
        for digits in range(_PERIOD_DIGITS + 3, _PERIOD_DIGITS, -1):
            key_prefix = F.regexp_extract("row_key", rf"\A[^_]*_.{{0,{digits}}}", 0)
            bounds = (
                df.groupBy("period", key_prefix)
                .agg(F.min("row_key"), F.max("row_key"))
                .take(_MAX_RANGES + 1)
            )
            if len(bounds) <= _MAX_RANGES:
                predicates = (
                    F.col("row_key").between(min_key, max_key)
                    for *_, min_key, max_key in bounds
                )
                return F.col("period").isin([row.period for row in bounds]) & reduce(
                    or_, predicates, F.lit(False)
                )
        return F.col("period").isin(df.agg(F.collect_set("period")).first()[0])

    def _complete(self, df: DataFrame) -> DataFrame:
        with_period_df = df.withColumn("period", _extract_period(F.col("row_key")))
        return files.create_empty_df(df.sparkSession, self.schema).unionByName(
            with_period_df, allowMissingColumns=True
        )


def _extract_period(row_key: Column) -> Column:
    digits = F.regexp_extract(row_key, rf"\A[^_]*_([0-9]{{{_PERIOD_DIGITS}}})", 1)
    return F.coalesce(F.nullif(digits, F.lit("")), F.lit(_OTHER_PERIOD))


def counts_store(spark: SparkSession, path: str) -> KeyedTable:
    """Open the counts store, keyed by window start and namespace. ``origin`` marks rows as streamed or archived."""
    return KeyedTable(
        spark,
        path,
        f"{schemas.WINDOW_COUNT}, origin STRING",
        ["window_start", "namespace"],
    )
