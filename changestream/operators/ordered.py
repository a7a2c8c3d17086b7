"""Window functions for skewed keys that are too large for one task.

A plain ``Window.partitionBy(key)`` sends all rows of a key to one task. These functions split each key
into ordered slices, such as hours, and process the slices independently. Only a few rows per slice
cross slice boundaries, and the results match those of the plain window.

``slice_by`` must be non-decreasing along ``order``, and the ``order`` columns must not be null.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from changestream.functions.clock import floor_div

# An aggregate function (``F.sum``, ``F.min`` or ``F.max``) and its input expression.
RunningAggregate = tuple[Callable[[str], Column], Column]

# Maps each output column to its source column and lag offset in rows.
Lags = Mapping[str, tuple[str, int]]


def build_lag_columns(lags: Lags, window: WindowSpec) -> dict[str, Column]:
    """Build a lag expression over ``window`` for each entry in ``lags``."""
    return {
        name: F.lag(column, offset).over(window)
        for name, (column, offset) in lags.items()
    }


def with_lags(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_by: Column,
    lags: Lags,
) -> DataFrame:
    """Add the ``lags`` columns per key. ``order`` must be unique within each key."""
    max_offset = max(offset for _, offset in lags.values())
    window_by_slice = Window.partitionBy(*keys, "_slice").orderBy(*order)
    window_by_key = Window.partitionBy(*keys).orderBy(*order)
    flagged = df.withColumn("_slice", slice_by).withColumns(
        {
            **build_lag_columns(lags, window_by_slice),
            "_opens": F.lag(order[0], max_offset).over(window_by_slice).isNull(),
            "_closes": F.lead(order[0], max_offset).over(window_by_slice).isNull(),
        }
    )
    boundary_rows = flagged.filter(F.col("_opens") | F.col("_closes"))
    leading_rows = boundary_rows.withColumns(
        build_lag_columns(lags, window_by_key)
    ).filter("_opens")
    return (
        flagged.filter(~F.col("_opens"))
        .unionByName(leading_rows)
        .drop("_slice", "_opens", "_closes")
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    slice_by: Column,
    aggregates: Mapping[str, RunningAggregate],
    include_current: bool = True,
) -> DataFrame:
    """Add running aggregates per key, or over the whole table if ``keys`` is empty.

    ``slice_by`` may be null for all rows of a key that is small enough not to need slicing. ``df`` is read
    twice, so materialize it if it is expensive to compute.
    """
    sliced = df.withColumns(
        {"_slice": slice_by, **{name: value for name, (_, value) in aggregates.items()}}
    )

    def build_running_columns(window: WindowSpec, frame_end: int) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return {
            name: agg_func(name).over(frame)
            for name, (agg_func, _) in aggregates.items()
        }

    slice_aggregates = (
        sliced.filter(F.col("_slice").isNotNull())
        .groupBy(*keys, "_slice")
        .agg(
            *(agg_func(name).alias(name) for name, (agg_func, _) in aggregates.items())
        )
    )
    prefix_aggregates = slice_aggregates.withColumns(
        build_running_columns(Window.partitionBy(*keys).orderBy("_slice"), -1)
    )
    seeded = sliced.withColumn("_carried", F.lit(False)).unionByName(
        prefix_aggregates.withColumn("_carried", F.lit(True)), allowMissingColumns=True
    )
    window_by_slice = Window.partitionBy(*keys, "_slice").orderBy(
        F.desc("_carried"), *order
    )
    result = seeded.withColumns(
        build_running_columns(
            window_by_slice, Window.currentRow if include_current else -1
        )
    )
    return result.filter(~F.col("_carried")).drop("_slice", "_carried")


def with_trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    slice_length: int,
    sums: Mapping[str, tuple[Column, int]],
) -> DataFrame:
    """Add a rolling sum of ``value`` over ``(time_col - length, time_col]`` for each ``name: (value, length)``.

    Rows near the end of a slice are replicated into the next one, so slices can be processed independently.
    Each sum is the difference of two cumulative sums, because Spark recomputes a sliding frame for
    every row. Values must therefore have an exact numeric type.
    """
    max_lookback = max(length for _, length in sums.values())
    source_slice = floor_div(time_col, slice_length)
    target_slices = F.sequence(
        source_slice, floor_div(F.col(time_col) + max_lookback - 1, slice_length)
    )
    window_by_slice = Window.partitionBy(*keys, "_slice").orderBy(time_col)

    def sum_until(value: Column, offset: int) -> Column:
        return F.coalesce(
            F.sum(value).over(
                window_by_slice.rangeBetween(Window.unboundedPreceding, offset)
            ),
            F.lit(0),
        )

    trailing_sums = {
        name: sum_until(value, 0) - sum_until(value, -length)
        for name, (value, length) in sums.items()
    }
    replicated = df.withColumn("_slice", F.explode(target_slices))
    return (
        replicated.withColumns(trailing_sums)
        .filter(F.col("_slice") == source_slice)
        .drop("_slice")
    )
