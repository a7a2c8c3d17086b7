"""Raw records: events stored as a row key and seven string fields, with defaults for missing values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changestream.functions.text import decode_utf8
from changestream.operators import strict_json
from changestream.schemas import ARRIVAL_ORDER, EVENT_FIELDS

RECORD_COLUMNS = ("row_key", *EVENT_FIELDS)

# Defaults for missing or null fields. A missing timestamp defaults to the arrival time, so that a
# replayed message gets the same row key.
FIELD_DEFAULTS = {
    "id": "",
    "type": "",
    "title": "",
    "user": "",
    "bot": "false",
    "namespace": "0",
}

KEY_PREFIX = "NS"


def to_event_records(events: DataFrame) -> DataFrame:
    """One record per delivered event, keyed ``NS{namespace}_{timestamp}_{id}``. Other columns stay."""
    defaults = {name: F.lit(value) for name, value in FIELD_DEFAULTS.items()}
    defaults["timestamp"] = F.unix_millis("arrived_at").cast("string")
    fields = {
        name: F.coalesce(F.col(name).cast("string"), defaults[name])
        for name in EVENT_FIELDS
    }
    row_key = F.concat(
        F.lit(KEY_PREFIX), F.concat_ws("_", "namespace", "timestamp", "id")
    )
    return events.withColumns(fields).withColumn("row_key", row_key)


def to_store_records(events: DataFrame) -> DataFrame:
    """Convert delivered events to records, assigning arrival order as if they came from a single partition."""
    events_with_offsets = events.withColumns(
        {"msg_partition": F.lit(0).cast("long"), "msg_offset": F.col("arrival_id")}
    )
    return to_event_records(events_with_offsets).select(*RECORD_COLUMNS, *ARRIVAL_ORDER)


def validate_messages(messages: DataFrame) -> DataFrame:
    """Parse each message's fields as strings, regardless of their JSON type.

    Invalid messages get a rejection ``reason`` instead, and only they retain the raw ``value``.
    """
    value, event = F.col("value"), F.col("event")
    text = decode_utf8(value)
    reason = (
        F.when(value.isNull(), "no_value")
        .when(text.isNull(), "not_utf8")
        .otherwise(strict_json.rejection_reason(text))
    )
    return strict_json.with_exact_fields(messages, "event", text, EVENT_FIELDS).select(
        *ARRIVAL_ORDER,
        *(strict_json.as_text(event[name]).alias(name) for name in EVENT_FIELDS),
        F.when(event.isNull(), value).alias("value"),
        F.when(event.isNull(), reason).alias("reason"),
    )


def get_valid_records(validated: DataFrame) -> DataFrame:
    """Return records for the valid messages, including their arrival order columns."""
    return to_event_records(validated.filter(F.col("reason").isNull())).select(
        *RECORD_COLUMNS, *ARRIVAL_ORDER
    )


def get_rejected_messages(validated: DataFrame) -> DataFrame:
    """Return the invalid messages with their original bytes and rejection reason."""
    rejected = validated.filter(F.col("reason").isNotNull())
    return rejected.select(
        "msg_partition", "msg_offset", "arrived_at", "value", "reason"
    )


def extract_key_namespace() -> Column:
    """Extract the namespace from ``row_key``, or null if it is not an integer."""
    return F.regexp_extract("row_key", rf"\A{KEY_PREFIX}(-?[0-9]+)_", 1).try_cast(
        "long"
    )


def extract_key_millis() -> Column:
    """Extract the timestamp from ``row_key``, or null if it is not an integer."""
    return F.regexp_extract("row_key", r"\A[^_]*_(-?[0-9]+)_", 1).try_cast("long")


def classify_merge_outcomes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return each key's final record and the outcome of upserting ``incoming`` into ``existing``.

    ``outcome`` is ``kept`` if the key has no incoming row, ``inserted`` if it has no existing row, and
    otherwise ``unchanged`` or ``updated``. Both inputs use the raw store's segment schema.
    """
    version = F.struct(
        *ARRIVAL_ORDER, "segment", F.struct(*EVENT_FIELDS).alias("fields")
    )
    all_versions = existing.select("row_key", version.alias("old")).unionByName(
        incoming.select("row_key", version.alias("new")), allowMissingColumns=True
    )
    latest = all_versions.groupBy(F.hash("row_key"), "row_key").agg(
        F.max("old").alias("old"), F.max("new").alias("new")
    )
    final_fields = F.greatest("old", "new")["fields"]
    outcome = (
        F.when(F.col("new").isNull(), "kept")
        .when(F.col("old").isNull(), "inserted")
        .when(final_fields == F.col("old.fields"), "unchanged")
        .otherwise("updated")
    )
    return latest.select(
        "row_key",
        *(final_fields[name].alias(name) for name in EVENT_FIELDS),
        outcome.alias("outcome"),
    )
