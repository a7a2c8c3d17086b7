"""Audit feed connections for idle gaps, invalid payloads and redelivered events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changestream.functions.clock import MINUTE, floor_div
from changestream.operators.feed import DATA_PREFIX, validate_payloads
from changestream.operators.ordered import with_lags
from changestream.workspace import materialize


def connection_audit(lines: DataFrame) -> DataFrame:
    """Summarize each connection: its time range, valid, invalid and resent payload counts, and longest idle gap.

    A valid payload counts as resent if the same text was received earlier on any connection.
    """
    valid_count = F.coalesce("good_payloads", F.lit(0))
    return (
        _connection_timing(lines)
        .join(_count_connection_payloads(lines), "connection_id", "left")
        .select(
            "connection_id",
            "opened_at",
            "closed_at",
            "line_count",
            valid_count.alias("good_payloads"),
            (F.col("data_lines") - valid_count).alias("bad_payloads"),
            (valid_count - F.coalesce("first_sightings", F.lit(0))).alias(
                "resent_payloads"
            ),
            "longest_silence_ms",
        )
    )


def _connection_timing(lines: DataFrame) -> DataFrame:
    line_counts = lines.groupBy(
        "connection_id", F.unix_micros("received_at").alias("micros")
    ).agg(
        F.count("*").alias("line_count"),
        F.count_if(F.col("value").startswith(DATA_PREFIX)).alias("data_lines"),
    )
    minute = floor_div("micros", MINUTE * 1000)
    lagged = with_lags(
        line_counts, ["connection_id"], ["micros"], minute, {"before": ("micros", 1)}
    )
    max_gap_micros = F.coalesce(F.max(F.col("micros") - F.col("before")), F.lit(0))
    return lagged.groupBy("connection_id").agg(
        F.timestamp_micros(F.min("micros")).alias("opened_at"),
        F.timestamp_micros(F.max("micros")).alias("closed_at"),
        F.sum("line_count").alias("line_count"),
        F.sum("data_lines").alias("data_lines"),
        floor_div(max_gap_micros, 1000).alias("longest_silence_ms"),
    )


def _count_connection_payloads(lines: DataFrame) -> DataFrame:
    """Count each connection's valid payloads and how many of them were first seen on that connection."""
    valid_payloads = validate_payloads(lines).filter(F.col("reason").isNull())
    # Payloads can be tens of kilobytes, so shuffle their SHA-256 digests instead.
    digest = F.unhex(F.sha2("payload", 256)).alias("digest")
    occurrences = materialize(
        valid_payloads.select(digest, "received_at", "line_id", "connection_id")
    )
    first_connection = F.min(F.struct("received_at", "line_id", "connection_id"))[
        "connection_id"
    ].alias("connection_id")
    first_occurrences = (
        occurrences.groupBy("digest")
        .agg(first_connection)
        .select("connection_id", F.lit(True).alias("is_first"))
    )
    tagged = first_occurrences.unionByName(
        occurrences.select("connection_id", F.lit(False).alias("is_first"))
    )
    return tagged.groupBy("connection_id").agg(
        F.count_if(~F.col("is_first")).alias("good_payloads"),
        F.count_if("is_first").alias("first_sightings"),
    )
