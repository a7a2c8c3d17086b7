"""Namespace activity over time: moving averages, spike detection and rollups."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from changestream.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    floor_to_multiple,
    utc_date,
    utc_hour,
)
from changestream.functions.events import is_bot
from changestream.operators.counts import BURST_THRESHOLD, minute_counts
from changestream.operators.labels import with_labels
from changestream.operators.ordered import with_trailing_sums
from changestream.workspace import materialize

ROLLUP_LEVELS = {
    "hour_type": ("event_day", "event_hour", "namespace_type"),
    "day_type": ("event_day", "namespace_type"),
    "day": ("event_day",),
    "type": ("namespace_type",),
    "all": (),
}


def get_active_days(counts: DataFrame) -> DataFrame:
    """Return the distinct ``namespace`` and ``day`` (epoch milliseconds) pairs in per-minute counts."""
    return counts.select(
        "namespace", floor_to_multiple("minute", DAY).alias("day")
    ).distinct()


def fill_missing_minutes(counts: DataFrame, days: DataFrame, lead_in: int) -> DataFrame:
    """Return ``change_count`` for every ``minute`` of the given namespace ``days``, filling gaps with zero.

    Each day also gets its own copy of the preceding ``lead_in`` minutes, so that frames over
    :func:`namespace_day_window` can look back across midnight.
    """
    day = F.col("day")
    minute_range = F.sequence(day - lead_in * MINUTE, day + DAY - MINUTE, F.lit(MINUTE))
    time_spine = days.withColumn("minute", F.explode(minute_range))
    renamed_counts = counts.withColumnsRenamed(
        {"namespace": "counted_in", "minute": "counted_at"}
    )
    join_condition = F.col("namespace").eqNullSafe(F.col("counted_in")) & (
        F.col("minute") == F.col("counted_at")
    )
    return (
        time_spine.join(renamed_counts, join_condition, "left")
        .select(*time_spine.columns, "change_count")
        .fillna(0, "change_count")
    )


def namespace_day_window() -> WindowSpec:
    """Return a window per namespace and day, ordered by minute, for the output of :func:`fill_missing_minutes`."""
    return Window.partitionBy("namespace", "day").orderBy("minute")


def compute_smoothed_rate(events: DataFrame, window_minutes: int = 15) -> DataFrame:
    """Compute gap-filled minute counts for each namespace's active days, with a moving average and running daily total."""
    counts = materialize(minute_counts(events, "namespace").drop("bot_edits"))
    filled_counts = fill_missing_minutes(
        counts, get_active_days(counts), lead_in=window_minutes - 1
    )
    is_in_day = F.col("minute") >= F.col("day")
    rolling_sum = F.sum("change_count").over(
        namespace_day_window().rowsBetween(1 - window_minutes, 0)
    )
    running_total = F.sum(F.when(is_in_day, F.col("change_count"))).over(
        namespace_day_window().rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        filled_counts.withColumns(
            {"moving_average": rolling_sum / window_minutes, "day_total": running_total}
        )
        .filter(is_in_day)
        .select(
            "namespace",
            F.timestamp_millis("minute").alias("minute_start"),
            "change_count",
            "moving_average",
            "day_total",
        )
    )


def detect_spikes(
    events: DataFrame,
    baseline_minutes: int = 60,
    z_threshold: int = 3,
    threshold: int = BURST_THRESHOLD,
) -> DataFrame:
    """Find minutes with a count above ``threshold`` and a rolling z-score above ``z_threshold``, per namespace.

    The comparison uses integers scaled by the baseline length, so it is exact.
    """
    count = F.col("change_count").cast("decimal(14,0)")
    lookback_millis = (baseline_minutes + 1) * MINUTE
    sums = {
        "sum_to_now": (count, lookback_millis),
        "squares_to_now": (count * count, lookback_millis),
    }
    minute_stats = with_trailing_sums(
        minute_counts(events, "namespace"), ["namespace"], "minute", DAY, sums
    )

    baseline_sum = F.col("sum_to_now") - count
    scaled_deviation = count * baseline_minutes - baseline_sum
    scaled_variance = (
        F.col("squares_to_now") - count * count
    ) * baseline_minutes - baseline_sum * baseline_sum
    return minute_stats.filter(
        (count > threshold)
        & (scaled_deviation > 0)
        & (scaled_deviation * scaled_deviation > scaled_variance * z_threshold**2)
    ).select(
        "namespace",
        F.timestamp_millis("minute").alias("window_start"),
        "change_count",
        (baseline_sum.cast("double") / baseline_minutes).alias("baseline_mean"),
        (F.sqrt(scaled_variance) / baseline_minutes).alias("baseline_stddev"),
    )


def activity_rollup(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Count events, bot edits, human edits and exact distinct users at each of the ``ROLLUP_LEVELS``."""
    namespace_type = F.coalesce("namespace_type", F.lit("unknown")).alias(
        "namespace_type"
    )
    user_hours = (
        with_labels(events, labels)
        .groupBy(
            floor_to_multiple("timestamp", HOUR).alias("hour"), namespace_type, "user"
        )
        .agg(F.count("*").alias("events"), F.count_if(is_bot()).alias("by_bots"))
    )
    dated_counts = user_hours.withColumns(
        {"event_day": utc_date("hour"), "event_hour": utc_hour("hour")}
    )

    dimensions = ROLLUP_LEVELS["hour_type"]
    rollup = dated_counts.groupingSets(
        [list(level) for level in ROLLUP_LEVELS.values()], *dimensions
    ).agg(
        F.sum("events").alias("total_events"),
        F.sum("by_bots").alias("bot_edits"),
        (F.sum("events") - F.sum("by_bots")).alias("human_edits"),
        F.count_distinct("user").alias("distinct_users"),
    )
    grouping_mask = F.array(*(F.col(name).isNotNull() for name in dimensions))
    level = F.coalesce(
        *(
            F.when(
                grouping_mask == F.lit([name in grouping_cols for name in dimensions]),
                label,
            )
            for label, grouping_cols in ROLLUP_LEVELS.items()
        )
    )
    return rollup.select(level.alias("level"), "*")
