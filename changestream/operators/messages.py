"""Conversion between topic messages and change events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changestream.functions.clock import (
    SECOND,
    is_in_timestamp_range,
    millis_to_timestamp,
)
from changestream.functions.text import decode_utf8
from changestream.operators import strict_json
from changestream.schemas import EVENT_FIELDS, INTEGER_FIELDS

MILLIS_PER_EPOCH_UNIT = {"ms": 1, "s": SECOND}


def parse_events(messages: DataFrame, epoch_unit: str = "ms") -> DataFrame:
    """Replace each message's ``value`` with a ``parsed`` flag, the seven event fields and ``event_time``.

    If the value is not a single UTF-8 JSON object, ``parsed`` is false and all fields are null. A type
    mismatch in an integer field nulls only that field, while text fields keep non-string values as JSON
    text. ``timestamp`` is converted from the producer's ``epoch_unit`` to milliseconds.
    """
    parsed = strict_json.with_exact_fields(
        messages, "event", decode_utf8(F.col("value")), EVENT_FIELDS
    )
    event = F.col("event")
    fields = {
        name: (
            strict_json.as_integer if name in INTEGER_FIELDS else strict_json.as_text
        )(event[name])
        for name in EVENT_FIELDS
    }
    fields["timestamp"] = F.try_multiply(
        fields["timestamp"], F.lit(MILLIS_PER_EPOCH_UNIT[epoch_unit])
    )
    events = parsed.withColumns({"parsed": event.isNotNull(), **fields}).drop(
        "value", "event"
    )
    return events.withColumn("event_time", millis_to_timestamp("timestamp"))


def encode_events(events: DataFrame, num_partitions: int = 3) -> DataFrame:
    """Serialize delivered events as JSON messages with explicit nulls, using ``arrival_id`` as the offset."""
    payload = F.to_json(F.struct(*EVENT_FIELDS), {"ignoreNullFields": "false"})
    return events.select(
        F.pmod(F.xxhash64("arrival_id"), F.lit(num_partitions)).alias("msg_partition"),
        F.col("arrival_id").alias("msg_offset"),
        "arrived_at",
        payload.cast("binary").alias("value"),
    )


def extract_title(message_text: Column) -> Column:
    """Extract the top-level title of a valid message, if it is a JSON string."""
    return strict_json.json_string(F.from_json(message_text, "title VARIANT")["title"])


def filter_timed_events(events: DataFrame, *required_fields: str) -> DataFrame:
    """Keep events with a valid timestamp and non-null ``required_fields``, and add ``event_time``."""
    is_valid = is_in_timestamp_range("timestamp")
    for name in required_fields:
        is_valid &= F.col(name).isNotNull()
    return events.filter(is_valid).withColumn(
        "event_time", millis_to_timestamp("timestamp")
    )
