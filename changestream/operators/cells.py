"""Encode and decode the wire format of a wide-column store.

A document is ``{"Row":[{"key":K,"Cell":[{"column":C,"$":V}]}]}``, where every leaf value is
base64-encoded UTF-8 text and a column is ``family:qualifier``.
"""

import base64
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changestream.functions.text import parse_long, from_base64, to_base64
from changestream.operators import strict_json
from changestream.operators.ranking import get_latest_per_key
from changestream.schemas import EVENT_FIELDS

EVENT_FAMILY = "event"
COUNT_FAMILY = "stats"
COUNT_QUALIFIERS = ("namespace", "change_count", "window_start", "window_end")

_DOCUMENT_SCHEMA = (
    "Row ARRAY<STRUCT<key: STRING, Cell: ARRAY<STRUCT<column: STRING, `$`: STRING>>>>"
)


def to_cells(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot records to one row per field: the ``keep`` columns, ``qualifier`` and base64 key, column and value."""
    cells = [
        F.struct(
            F.lit(name).alias("qualifier"),
            "key_b64",
            F.lit(_encode_column(name)).alias("column_b64"),
            to_base64(F.col(name)).alias("value_b64"),
        )
        for name in EVENT_FIELDS
    ]
    return records.withColumn("key_b64", to_base64(F.col("row_key"))).select(
        *keep, F.inline(F.array(*cells))
    )


def build_row_document() -> Column:
    """Build the JSON document for writing one record. Concatenation is safe because base64 needs no escaping."""
    fragments = [F.lit('{"Row":[{"key":"'), to_base64(F.col("row_key"))]
    for name in EVENT_FIELDS:
        separator = '","Cell":[' if name == EVENT_FIELDS[0] else '"},'
        fragments += [
            F.lit(f'{separator}{{"column":"{_encode_column(name)}","$":"'),
            to_base64(F.col(name)),
        ]
    return F.concat(*fragments, F.lit('"}]}]}'))


def listed_rows(responses: DataFrame) -> DataFrame:
    """Explode scan responses into rows of ``reply_id``, ``place`` (array index), ``row_key`` and encoded ``cells``.

    An empty or malformed response yields a single row with a null ``place``.
    """
    documents = strict_json.with_json_struct(
        responses, "document", F.col("body"), _DOCUMENT_SCHEMA
    )
    rows = documents.select(
        "reply_id", F.posexplode_outer("document.Row").alias("place", "stored")
    )
    return rows.select(
        "reply_id",
        "place",
        from_base64(F.col("stored.key")).alias("row_key"),
        F.col("stored.Cell").alias("cells"),
    )


def decode_scan_rows(
    responses: DataFrame, qualifiers: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Decode scan responses into one row per ``row_key``, with a string column for each of ``qualifiers``.

    Malformed bodies are skipped. Duplicate qualifiers within a row resolve to the last cell, and
    duplicate keys resolve to the last row, without merging. Cells are selected before deduplication,
    so only the requested ones are shuffled.
    """
    reversed_cells = (
        listed_rows(responses)
        .filter(F.col("row_key").isNotNull())
        .withColumns(
            {
                "names": F.reverse(F.transform("cells.column", _decode_qualifier)),
                "values": F.reverse(F.col("cells")["$"]),
            }
        )
    )
    values = [
        from_base64(F.get("values", F.array_position("names", name).cast("int") - 1))
        for name in qualifiers
    ]
    wide = reversed_cells.select(
        "row_key",
        "reply_id",
        "place",
        *(value.alias(name) for value, name in zip(values, qualifiers)),
    )
    return get_latest_per_key(wide, ["row_key"], ["reply_id", "place"]).drop(
        "reply_id", "place"
    )


def decode_scan_counts(
    responses: DataFrame, qualifiers: Sequence[str] = COUNT_QUALIFIERS
) -> DataFrame:
    """Decode a scan of the counts store. A missing or non-integer ``change_count`` defaults to 0."""
    change_count = F.coalesce(parse_long(F.col("change_count")), F.lit(0))
    return decode_scan_rows(responses, qualifiers).withColumn(
        "change_count", change_count
    )


def _encode_column(qualifier: str, family: str = EVENT_FAMILY) -> str:
    return base64.b64encode(f"{family}:{qualifier}".encode()).decode()


def _decode_qualifier(column: Column) -> Column:
    """Extract the qualifier from an encoded column. Known columns use a lookup, which is cheaper than decoding."""
    known_qualifiers = {_encode_column(name): name for name in EVENT_FIELDS}
    known_qualifiers |= {
        _encode_column(name, COUNT_FAMILY): name for name in COUNT_QUALIFIERS
    }
    lookup = F.map_from_arrays(
        F.lit(list(known_qualifiers)), F.lit(list(known_qualifiers.values()))
    )
    return F.coalesce(
        lookup[column], F.split_part(from_base64(column), F.lit(":"), F.lit(2))
    )
