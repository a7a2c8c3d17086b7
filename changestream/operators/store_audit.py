"""Data quality audits for the stores that back the dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changestream.functions.numbers import total
from changestream.functions.text import parse_long
from changestream.operators.cells import listed_rows, decode_scan_counts
from changestream.operators.history import window_start_date

_STORED_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"


def summarize_scan_health(responses: DataFrame) -> DataFrame:
    """Return a one-row summary of the data that scan decoding silently drops.

    ``useless_replies`` counts malformed or empty responses; ``repeated_rows`` counts superseded rows per key.
    """
    key_stats = (
        listed_rows(responses)
        .groupBy("row_key")
        .agg(
            F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("replies"),
            F.count_if(F.col("place").isNull()).alias("useless_replies"),
            F.count("row_key").alias("listed_rows"),
            F.count_if(F.col("row_key").isNotNull() & F.get("cells", 0).isNull()).alias(
                "rows_without_cells"
            ),
        )
    )
    sums = [total(name).alias(name) for name in key_stats.drop("row_key").columns]
    return key_stats.agg(
        *sums, (total("listed_rows") - F.count("row_key")).alias("repeated_rows")
    )


def reconcile_counts(archive: DataFrame, responses: DataFrame) -> DataFrame:
    """Reconcile the archive with a counts store scan, reporting matching, differing and missing counts per day.

    The maximum count per window and namespace is used on each side. Stored rows without a parseable
    window start are reported under a null day.
    """
    stored = decode_scan_counts(
        responses, ["namespace", "window_start", "change_count"]
    ).select(
        F.try_to_timestamp("window_start", F.lit(_STORED_TIME_FORMAT)).alias(
            "window_start"
        ),
        parse_long(F.col("namespace")).alias("namespace"),
        F.col("change_count").alias("stored"),
    )
    archived = archive.select(
        "window_start", "namespace", F.col("change_count").alias("archived")
    )
    combined = (
        archived.unionByName(stored, allowMissingColumns=True)
        .groupBy("window_start", "namespace")
        .agg(F.max("archived").alias("archived"), F.max("stored").alias("stored"))
    )
    difference = F.abs(F.col("archived") - F.col("stored"))
    return combined.groupBy(window_start_date().alias("window_day")).agg(
        F.count_if(difference == 0).alias("agreeing"),
        F.count_if(difference > 0).alias("differing"),
        F.count_if(F.col("stored").isNull()).alias("archive_only"),
        F.count_if(F.col("archived").isNull()).alias("store_only"),
        F.max(difference).alias("largest_difference"),
    )
