"""Enrich DataFrames with the namespace lookup table.

The joins have no broadcast hint. Spark broadcasts the lookup automatically because its files are small,
and falls back to a shuffle join if it exceeds ``spark.sql.autoBroadcastJoinThreshold``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``namespace_label``, ``description`` and ``namespace_type``, all null for an unknown namespace."""
    lookup = labels.select(
        "namespace",
        F.col("label").alias("namespace_label"),
        "description",
        F.col("type").alias("namespace_type"),
    )
    return df.join(lookup, "namespace", "left")


def with_display_label(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a ``label`` that falls back to ``NS:<number>``, or to ``NS:unknown`` for a null namespace."""
    fallback = F.concat(
        F.lit("NS:"), F.coalesce(F.col("namespace").cast("string"), F.lit("unknown"))
    )
    joined = df.join(labels.select("namespace", "label"), "namespace", "left")
    return joined.withColumn("label", F.coalesce("label", fallback))
