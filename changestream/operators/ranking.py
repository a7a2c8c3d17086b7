"""Top-N and latest-row selection. Each operator reduces its input before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_top_n(df: DataFrame, order: Sequence[Column], limit: int) -> DataFrame:
    """Return the top ``limit`` rows with a 1-based ``position``. Only those rows go to a single partition."""
    position = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(limit).select(position.alias("position"), "*")


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group with a 1-based ``position``.

    Spark truncates each group to ``limit`` rows on the map side, so a hot key does not cause task skew.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= limit)


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the row with the greatest ``order_cols`` for each key; nulls sort lowest.

    Columns in ``sum_cols`` are instead summed over all rows of the key.
    """
    other_cols = [
        name for name in df.columns if name not in (*keys, *order_cols, *sum_cols)
    ]
    # This is a sort-based aggregation. Grouping by a hash first speeds up comparing keys with a long common prefix.
    latest = df.groupBy(F.hash(*keys), *keys).agg(
        F.max(F.struct(*order_cols, *other_cols)).alias("_newest"),
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    return latest.select(*keys, "_newest.*", *sum_cols).select(*df.columns)
