"""Approximate distinct counts using theta sketches.

A sketch uses at most 64 KB. It is exact up to 8,192 distinct values, with a standard error of about 1% above that.
The estimate depends only on the set of values, so input order and duplicates do not affect it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOG2_ENTRIES = 13


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values into a sketch. Values are hashed first because sketches ignore empty strings."""
    return F.theta_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _LOG2_ENTRIES
    )


def distinct_estimate(value: Column) -> Column:
    """Estimate the number of distinct non-null values."""
    return F.theta_sketch_estimate(distinct_sketch(value))


def merged_estimate(sketch: Column | str) -> Column:
    """Union the sketches and estimate their combined distinct count."""
    return F.theta_sketch_estimate(F.theta_union_agg(sketch, _LOG2_ENTRIES))
