"""Per-query Spark configuration overrides for streaming queries."""

import enum
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from changestream.session import changed_settings, filter_unset_settings


class Tuning(enum.Flag):
    """Tuning profiles for a streaming query. Combine members with ``|``."""

    NONE = 0
    # State per window and namespace. Uses few shuffle partitions, since each commits a file in every batch.
    SMALL_STATE = enum.auto()
    # State per user, page or event. Uses RocksDB with bounded memory and changelog checkpointing.
    LARGE_STATE = enum.auto()
    # Disables no-data micro-batches for queries that emit nothing without new input.
    NO_IDLE_BATCHES = enum.auto()
    # Merges session windows before the shuffle to avoid sending every event of the busiest user to one task.
    EARLY_SESSION_MERGE = enum.auto()


_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_MIN_PARTITIONS = 8
_CORES_PER_SMALL_PARTITION = 8

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

_SETTINGS_BY_TUNING = {
    Tuning.LARGE_STATE: {
        "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    },
    Tuning.NO_IDLE_BATCHES: {"spark.sql.streaming.noDataMicroBatches.enabled": "false"},
    Tuning.EARLY_SESSION_MERGE: {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    },
}

# Opt-in settings that reduce micro-batch latency on a single machine. They disable safeguards, so they are
# never applied automatically.
SINGLE_MACHINE_SETTINGS = {
    # Each query runs in a cloned session. An isolated class loader would force it to recompile its generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # On a local disk the default manager spawns a shell process for every rename, although local renames are
    # already atomic. Hadoop also already stores a checksum alongside each file.
    "spark.sql.streaming.checkpointFileManagerClass": f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

# Serializes query startup so queries on different threads do not inherit each other's settings.
_QUERY_START_LOCK = threading.Lock()


@contextmanager
def tuned(spark: SparkSession, tuning: Tuning) -> Iterator[None]:
    """Temporarily override the session configuration so a query started in this context inherits it.

    Values set explicitly on the session take precedence, except for the number of shuffle partitions.
    """
    with _QUERY_START_LOCK, changed_settings(spark, _get_conf_overrides(spark, tuning)):
        yield


def _get_conf_overrides(spark: SparkSession, tuning: Tuning) -> dict[str, str]:
    overrides = {}
    for flag, settings in _SETTINGS_BY_TUNING.items():
        if flag in tuning:
            overrides |= filter_unset_settings(spark, settings)
    if Tuning.SMALL_STATE in tuning:
        max_partitions = max(
            spark.sparkContext.defaultParallelism // _CORES_PER_SMALL_PARTITION,
            _MIN_PARTITIONS,
        )
        overrides[_SHUFFLE_PARTITIONS_SETTING] = str(
            min(int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)), max_partitions)
        )
    return overrides
