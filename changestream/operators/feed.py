"""Parse the lines of a server-sent events (SSE) feed into topic messages and rejected payloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changestream.functions.text import strip, decode_utf8
from changestream.operators import strict_json

DATA_PREFIX = "data:"


def validate_payloads(lines: DataFrame) -> DataFrame:
    """Return one row per data line, with its ``payload`` and a rejection ``reason`` (null if valid).

    Non-data lines are dropped, and multi-line payloads are not reassembled.
    """
    raw_payload = F.substr(F.col("value"), F.lit(len(DATA_PREFIX) + 1))
    data_lines = (
        lines.filter(F.col("value").startswith(DATA_PREFIX))
        .withColumn("payload", strip(raw_payload))
        .drop("value")
    )
    text = decode_utf8(F.col("payload"))
    reason = F.when(F.col("event").isNull(), strict_json.rejection_reason(text))
    return (
        strict_json.with_json_struct(data_lines, "event", text)
        .withColumn("reason", reason)
        .drop("event")
    )


def accepted_messages(validated: DataFrame) -> DataFrame:
    """Wrap valid payloads, unmodified, as messages, using the connection ID as partition and the line ID as offset."""
    return validated.filter(F.col("reason").isNull()).select(
        F.col("connection_id").alias("msg_partition"),
        F.col("line_id").alias("msg_offset"),
        F.col("received_at").alias("arrived_at"),
        F.col("payload").cast("binary").alias("value"),
    )


def rejected_payloads(validated: DataFrame) -> DataFrame:
    """Return the payloads that failed validation, with their rejection reasons."""
    rejected = validated.filter(F.col("reason").isNotNull())
    return rejected.select(
        "line_id", "connection_id", "received_at", "payload", "reason"
    )
