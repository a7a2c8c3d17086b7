"""String, binary and numeric conversions that return null for invalid input instead of failing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode whitespace characters. None lie outside the Basic Multilingual Plane.
_WHITESPACE = "".join(filter(str.isspace, map(chr, range(1 << 16))))


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(_WHITESPACE))


def decode_utf8(data: Column) -> Column:
    """Decode bytes to a string, or null if they are not valid UTF-8."""
    return F.try_validate_utf8(data.cast("string"))


def parse_long(text: Column) -> Column:
    """Parse an optionally signed digit string as a 64-bit integer, returning null for any other input."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("long"))


def to_base64(text: Column) -> Column:
    """Encode UTF-8 text as padded base64, removing the line breaks Spark inserts into long output."""
    return F.replace(F.base64(text.cast("binary")), F.lit("\r\n"), F.lit(""))


def from_base64(encoded: Column) -> Column:
    """Decode base64 to a string, or null if the input is not valid base64-encoded UTF-8."""
    return decode_utf8(F.try_to_binary(encoded, F.lit("base64")))
