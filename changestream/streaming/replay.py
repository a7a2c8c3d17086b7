"""Replay stored rows to a stream in their original arrival order."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changestream.functions.clock import DAY, floor_div
from changestream.sources import files

_DELIVERY_COLUMN = "delivery"


def daily() -> Column:
    """Return a batch ID expression that groups rows by the UTC day of ``arrived_at``."""
    return floor_div(F.unix_millis("arrived_at"), DAY)


def replay_batches(
    df: DataFrame, batch_id_expr: Column, target_folder: str
) -> Iterator[int]:
    """Move rows into ``target_folder`` one batch at a time in ``batch_id_expr`` order, yielding the ID after each.

    The data is read and written once up front, so replaying a batch only takes a directory rename.
    """
    spark = df.sparkSession
    staging = files.ManagedFolder(spark, beside=target_folder)
    df.withColumn(_DELIVERY_COLUMN, batch_id_expr).write.partitionBy(
        _DELIVERY_COLUMN
    ).parquet(staging.path)
    partition_names = [
        name
        for name in files.children(spark, staging.path)
        if name.startswith(f"{_DELIVERY_COLUMN}=")
    ]
    for batch_id in sorted(int(name.partition("=")[2]) for name in partition_names):
        files.move(
            spark,
            f"{staging.path}/{_DELIVERY_COLUMN}={batch_id}",
            f"{target_folder}/{_DELIVERY_COLUMN}={batch_id}",
        )
        yield batch_id
