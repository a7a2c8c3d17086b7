"""Query and deduplicate the archive of window counts, which contains duplicate windows from replays.

A replay can only undercount, so the maximum count for a window is the correct one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changestream.functions.clock import DAY, floor_div, utc_date
from changestream.operators.counts import SLIDE, SLIDE_MILLIS, WINDOW, flatten_window
from changestream.operators.ordered import with_lags, with_running_aggregates
from changestream.workspace import materialize


def collapse_copies(counts: DataFrame) -> DataFrame:
    """Deduplicate by window and namespace, adding the number of ``copies`` and whether they are ``conflicting``."""
    return counts.groupBy("window_start", "window_end", "namespace").agg(
        F.max("change_count").alias("change_count"),
        F.count("*").alias("copies"),
        (F.min("change_count") < F.max("change_count")).alias("conflicting"),
    )


def recompute_daily_counts(
    events: DataFrame, window: str = WINDOW, slide: str = SLIDE
) -> DataFrame:
    """Recompute counts for all windows that start on a UTC day with events, adding that date as ``day``.

    Windows that overlap such a day but start on a day without events are excluded.
    """
    windows = events.groupBy(F.window("event_time", window, slide), "namespace").agg(
        F.count("*").alias("change_count"), F.min("timestamp").alias("earliest")
    )
    counts = materialize(flatten_window(windows).withColumn("day", window_start_date()))
    event_days = (
        counts.filter(F.col("day") == utc_date("earliest")).select("day").distinct()
    )
    return counts.join(event_days, "day", "left_semi").drop("earliest")


def window_start_date() -> Column:
    """Return the UTC date of ``window_start``."""
    return utc_date(F.unix_millis("window_start"))


def compute_rate_series(counts: DataFrame, chart_points: int = 20) -> DataFrame:
    """Compute ``window_total`` and the ``total`` of every namespace's latest count as of each window start.

    The total is a running sum of per-namespace count deltas, which avoids forward-filling counts into
    windows where a namespace is absent. ``chart_position`` numbers the latest ``chart_points`` points.
    """
    lagged = with_lags(
        _settled(counts),
        ["namespace"],
        ["window_start"],
        _epoch_day(),
        {"before": ("change_count", 1)},
    )
    points = materialize(
        lagged.groupBy("window_start").agg(
            F.sum("change_count").alias("window_total"),
            F.sum(F.col("change_count") - F.coalesce("before", F.lit(0))).alias(
                "change"
            ),
        )
    )
    running_aggs = {"total": (F.sum, F.col("change")), "number": (F.sum, F.lit(1))}
    chart_offset = points.agg(
        F.greatest(F.count("*") - chart_points, F.lit(0))
    ).scalar()
    position = F.col("number") - chart_offset
    return with_running_aggregates(
        points, [], ["window_start"], _epoch_day(), running_aggs
    ).select(
        "window_start",
        "total",
        "window_total",
        F.when(position > 0, position).cast("int").alias("chart_position"),
    )


def find_coverage_gaps(
    counts: DataFrame, slide_millis: int = SLIDE_MILLIS
) -> DataFrame:
    """Find gaps in the window sequence, each with the number of consecutive windows preceding it."""
    starts = materialize(counts.select("window_start").distinct())
    preceding_aggs = {
        "last_before": (F.max, F.col("window_start")),
        "starts_before": (F.sum, F.lit(1)),
    }
    lagged = with_running_aggregates(
        starts,
        [],
        ["window_start"],
        _epoch_day(),
        preceding_aggs,
        include_current=False,
    )

    gap_micros = F.unix_micros("window_start") - F.unix_micros("last_before")
    gaps = lagged.withColumn(
        "missing_windows", floor_div(gap_micros - 1, slide_millis * 1000)
    )
    gaps = materialize(gaps.filter(F.col("missing_windows") > 0))

    prior_run_aggs = {"in_earlier_runs": (F.max, F.col("starts_before"))}
    return with_running_aggregates(
        gaps, [], ["window_start"], _epoch_day(), prior_run_aggs, include_current=False
    ).select(
        "last_before",
        F.col("window_start").alias("first_after"),
        "missing_windows",
        (F.col("starts_before") - F.coalesce("in_earlier_runs", F.lit(0))).alias(
            "run_windows"
        ),
    )


def compute_rank_changes(
    counts: DataFrame, slide_millis: int = SLIDE_MILLIS
) -> DataFrame:
    """Compute each namespace's rank and share per window, and its rank gain since the window one slide earlier."""
    window_spec = Window.partitionBy("window_start")
    ranked = _settled(counts).withColumns(
        {
            "activity_rank": F.rank().over(window_spec.orderBy(F.desc("change_count"))),
            "window_share": F.try_divide(
                "change_count", F.sum("change_count").over(window_spec)
            ),
        }
    )
    previous_ranks = ranked.select(
        (F.unix_micros("window_start") + slide_millis * 1000).alias("next_start"),
        F.col("namespace").alias("same_namespace"),
        F.col("activity_rank").alias("previous_rank"),
    )
    is_next_window = F.unix_micros("window_start") == F.col("next_start")
    joined = ranked.join(
        previous_ranks,
        is_next_window & F.col("namespace").eqNullSafe(F.col("same_namespace")),
        "left",
    )
    return joined.select(
        *ranked.columns,
        "previous_rank",
        (F.col("previous_rank") - F.col("activity_rank")).alias("rank_gain")
    )


def _settled(counts: DataFrame) -> DataFrame:
    return counts.groupBy("window_start", "namespace").agg(
        F.max("change_count").alias("change_count")
    )


def _epoch_day() -> Column:
    return floor_div(F.unix_millis("window_start"), DAY)
