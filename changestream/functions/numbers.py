"""Small numeric helpers."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def explode_literals(values: Iterable[int | str]) -> Column:
    """Explode a small list of literals, repeating each input row once per value."""
    return F.explode(F.array(*map(F.lit, values)))
