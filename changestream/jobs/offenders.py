"""Persistent history of burst flags by user and window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changestream.operators.bursts import offender_summary
from changestream.sources.versioned import KeyedTable

_FLAG_SCHEMA = (
    "user STRING, window_start TIMESTAMP, is_new BOOLEAN, user_edit_count BIGINT"
)


class OffenderHistory:
    """Burst flags stored per user and window rather than as totals, so merges are idempotent."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(
            spark,
            path,
            _FLAG_SCHEMA,
            ["user", "window_start", "is_new"],
            ["user_edit_count"],
        )

    def add_past(self, flags: DataFrame) -> None:
        """Merge flags from the archive."""
        self._merge(flags, is_new=False)

    def add_new(self, flags: DataFrame) -> None:
        """Merge newly detected flags."""
        self._merge(flags, is_new=True)

    def summary(self) -> DataFrame:
        """Return one row per user, classified as a ``past``, ``new`` or ``returning`` offender."""
        return offender_summary(self._table.stored_rows())

    def _merge(self, flags: DataFrame, is_new: bool) -> None:
        anomalies = flags.filter(F.col("anomaly") & F.col("user").isNotNull())
        self._table.upsert(anomalies.withColumn("is_new", F.lit(is_new)))
