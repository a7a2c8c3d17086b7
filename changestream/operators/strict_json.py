"""Strict parsing of text that must be exactly one standard JSON object.

Spark's JSON functions stop after the first value and ignore trailing content. To detect it, the text is
wrapped in an envelope and followed by a sentinel. The sentinel is parsed at the expected position only if
the text is one complete value. Its name is randomly generated, so the input cannot spoof it.

The parser also loses whether a value was quoted and converts decimals through a double. Where that matters,
each number is first wrapped in a sentinel-tagged string to preserve its original text.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SENTINEL = f"seal{uuid.uuid4().hex[:12]}"
_CORRUPT_RECORD_COLUMN = f"{_SENTINEL}_error"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# Java matches a greedy character class in a tight loop. The enclosing possessive groups keep matching linear.
_STRING_PATTERN = r'"[^"\\]*(?:\\.[^"\\]*)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"

# From the end of the previous match, capture the text before the next unquoted number, then the number itself.
_NEXT_NUMBER_PATTERN = rf'\G((?:[^"0-9-]+|{_STRING_PATTERN})*+)({_NUMBER_PATTERN})'
_NUMBER_WRAPPER_PREFIX = f'["{_SENTINEL}'


def with_json_struct(
    df: DataFrame, output_col: str, text: Column, fields_ddl: str = ""
) -> DataFrame:
    """Parse ``text`` into the struct column ``output_col`` with the top-level fields in ``fields_ddl``.

    The struct is null unless ``text`` is one JSON object matching the field types. ``STRING`` accepts any value.
    """
    struct_fields = ", ".join(filter(None, [fields_ddl, f"{_SENTINEL} STRING"]))
    return _with_parsed_value(df, output_col, text, f"STRUCT<{struct_fields}>")


def with_exact_fields(
    df: DataFrame, output_col: str, text: Column, field_names: Sequence[str]
) -> DataFrame:
    """Like :func:`with_json_struct`, for fields of any type. Read them with :func:`as_text` or :func:`as_integer`."""
    return with_json_struct(
        df,
        output_col,
        F.regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1{_NUMBER_WRAPPER_PREFIX}$2"]'),
        _build_string_schema(field_names),
    )


def with_json_map(df: DataFrame, output_col: str, text: Column) -> DataFrame:
    """Parse all top-level fields into the string map ``output_col``, null unless ``text`` is one JSON object.

    Duplicate keys produce one entry per occurrence.
    """
    return _with_parsed_value(df, output_col, text, "MAP<STRING, STRING>")


def rejection_reason(text: Column) -> Column:
    """Classify text that is not a JSON object: ``'not_object'`` if it is valid JSON, otherwise ``'malformed'``."""
    envelope = _parse_envelope(text, "STRING")
    has_sentinel = F.get(envelope[_SENTINEL], 1).contains(_SENTINEL)
    return F.when(_is_valid_envelope(envelope) & has_sentinel, "not_object").otherwise(
        "malformed"
    )


def as_text(field: Column) -> Column:
    """Return strings unescaped and other values as compact JSON, preserving the original number formatting."""
    unwrapped = F.regexp_replace(field, rf'\{_NUMBER_WRAPPER_PREFIX}([^"]*)"\]', "$1")
    return F.when(field.contains(_NUMBER_WRAPPER_PREFIX), unwrapped).otherwise(field)


def as_integer(field: Column) -> Column:
    """Parse a 64-bit JSON integer. Return null for quoted numbers, decimals and all other values."""
    digits = F.substr(
        field,
        F.lit(len(_NUMBER_WRAPPER_PREFIX) + 1),
        F.length(field) - len(_NUMBER_WRAPPER_PREFIX) - 2,
    )
    return F.when(field.startswith(_NUMBER_WRAPPER_PREFIX), digits.try_cast("long"))


def extract_members(field: Column, field_names: Sequence[str]) -> Column:
    """Extract the named fields of a nested object. They can be read the same way as top-level fields."""
    return F.from_json(field, _build_string_schema(field_names))


def json_string(value: Column) -> Column:
    """Return a ``VARIANT`` value as a string if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def _build_string_schema(field_names: Sequence[str]) -> str:
    return ", ".join(f"`{name}` STRING" for name in field_names)


def _parse_envelope(text: Column, value_type: str) -> Column:
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f',{{"{_SENTINEL}":""}}]}}')
    )
    return F.from_json(
        wrapped,
        f"{_SENTINEL} ARRAY<{value_type}>, {_CORRUPT_RECORD_COLUMN} STRING",
        _STRICT_JSON_OPTIONS,
    )


def _is_valid_envelope(envelope: Column) -> Column:
    return envelope[_CORRUPT_RECORD_COLUMN].isNull() & (
        F.size(envelope[_SENTINEL]) == 2
    )


def _with_parsed_value(
    df: DataFrame, output_col: str, text: Column, value_type: str
) -> DataFrame:
    # Use a generator so the text is parsed once. Otherwise Catalyst inlines the parse into every downstream filter.
    parsed = df.withColumn(
        output_col, F.explode_outer(F.array(_parse_envelope(text, value_type)))
    )
    envelope = F.col(output_col)
    has_sentinel = F.get(envelope[_SENTINEL], 1)[_SENTINEL].isNotNull()
    return parsed.withColumn(
        output_col,
        F.when(
            _is_valid_envelope(envelope) & has_sentinel, F.get(envelope[_SENTINEL], 0)
        ),
    )
