"""Content growth metrics (bytes added and removed), from message fields outside the event schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changestream.functions.clock import HOUR, floor_to_multiple, is_in_timestamp_range
from changestream.functions.events import author_kind, is_bot
from changestream.functions.numbers import total
from changestream.functions.text import decode_utf8
from changestream.operators import strict_json


def sized_changes(messages: DataFrame) -> DataFrame:
    """Extract ``timestamp``, ``bot``, ``site`` and ``growth`` from each event message with a valid timestamp.

    ``site`` is ``meta.site`` if that is a string. ``growth`` is ``length.new`` minus ``length.old``. A missing
    old length defaults to 0, as for a new page. Otherwise ``growth`` is null unless both lengths are integers.
    """
    text = decode_utf8(F.col("value"))
    event = F.col("event")
    events = strict_json.with_exact_fields(
        messages, "event", text, ["timestamp", "bot", "meta", "length"]
    ).select(
        strict_json.as_integer(event["timestamp"]).alias("timestamp"),
        event["bot"].alias("bot"),
        F.when(
            event["meta"].startswith("{"),
            F.from_json(text, "meta STRUCT<site: VARIANT>").meta.site,
        ).alias("site"),
        strict_json.extract_members(event["length"], ["old", "new"]).alias("length"),
    )
    old_length = F.when(F.col("length.old").isNull(), 0).otherwise(
        strict_json.as_integer(F.col("length.old"))
    )
    growth = (
        strict_json.as_integer(F.col("length.new")).cast("decimal(20)") - old_length
    )
    site = strict_json.json_string(F.col("site"))
    return events.filter(is_in_timestamp_range("timestamp")).select(
        "timestamp", "bot", site.alias("site"), growth.alias("growth")
    )


def compute_hourly_growth(changes: DataFrame) -> DataFrame:
    """Sum the bytes added and removed per UTC hour, site and author type. Sums that overflow 64 bits are null."""
    growth = F.col("growth")
    hour_start = F.timestamp_millis(floor_to_multiple("timestamp", HOUR)).alias(
        "hour_start"
    )
    return changes.groupBy(
        hour_start, "site", author_kind(is_bot()).alias("author")
    ).agg(
        F.count("*").alias("change_count"),
        F.count(growth).alias("sized_changes"),
        total(F.when(growth > 0, growth)).try_cast("long").alias("bytes_added"),
        total(F.when(growth < 0, -growth)).try_cast("long").alias("bytes_removed"),
        total(growth).try_cast("long").alias("net_bytes"),
    )
