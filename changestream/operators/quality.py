"""Data quality checks on parsed events: missing fields, duplicates, invalid timestamps and late arrivals."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changestream.functions import clock
from changestream.functions.clock import (
    DAY,
    MINUTE,
    SECOND,
    floor_div,
    floor_to_multiple,
)
from changestream.functions.events import arrival_day
from changestream.functions.numbers import explode_literals, total
from changestream.operators.counts import BURST_THRESHOLD
from changestream.operators.ordered import with_running_aggregates
from changestream.schemas import EVENT_FIELDS
from changestream.workspace import materialize_as_table, materialize

LATENESS_CANDIDATES_SECONDS = (0, 10, 60, 300, 3600, 86400)


def build_quality_report(events: DataFrame) -> DataFrame:
    """Count failures per arrival day and rule. The rules check the counting and archiving jobs' assumptions."""
    rules = {
        "missing_id": F.col("id").isNull(),
        "missing_namespace": F.col("namespace").isNull(),
        "missing_timestamp": F.col("timestamp").isNull(),
        "missing_user": F.col("user").isNull() | (F.col("user") == ""),
        "missing_title": F.col("title").isNull() | (F.col("title") == ""),
        "odd_bot": F.col("bot").isNull() | ~F.col("bot").isin("true", "false"),
        "not_milliseconds": F.col("timestamp") < clock.MIN_PLAUSIBLE_MILLIS,
    }
    dated_events = events.select(arrival_day(), *EVENT_FIELDS)
    failure_counts = dated_events.groupBy("arrival_day").agg(
        F.count("*").alias("checked_rows"),
        *(F.count_if(condition).alias(rule) for rule, condition in rules.items()),
    )
    deduplicated = dated_events.groupBy(*EVENT_FIELDS).agg(
        F.min("arrival_day").alias("arrival_day")
    )
    first_seen_counts = deduplicated.groupBy("arrival_day").agg(
        F.count("*").alias("originals")
    )
    daily_counts = failure_counts.join(
        first_seen_counts, "arrival_day", "left"
    ).withColumn("repeat", F.col("checked_rows") - F.coalesce("originals", F.lit(0)))
    report = daily_counts.unpivot(
        ["arrival_day", "checked_rows"], [*rules, "repeat"], "rule", "failed_rows"
    )
    failure_rate = F.col("failed_rows") / F.col("checked_rows")
    return report.select(
        "arrival_day",
        "rule",
        "checked_rows",
        "failed_rows",
        failure_rate.alias("failed_share"),
    )


def repair_epochs(events: DataFrame) -> DataFrame:
    """Add a normalized ``event_time``, its ``time_source`` and the arrival delay ``lag_ms`` to every event."""
    raw_ts = F.col("timestamp")
    arrival_millis = F.unix_millis("arrived_at")
    is_invalid = raw_ts.isNull() | ~raw_ts.between(0, clock.MAX_CALENDAR_MILLIS)
    is_seconds = raw_ts < clock.MIN_PLAUSIBLE_MILLIS
    event_millis = (
        F.when(is_invalid, arrival_millis)
        .when(is_seconds, raw_ts * SECOND)
        .otherwise(raw_ts)
    )
    return events.withColumns(
        {
            "time_source": F.when(is_invalid, "arrival")
            .when(is_seconds, "seconds")
            .otherwise("milliseconds"),
            "event_time": F.timestamp_millis(event_millis),
            "lag_ms": arrival_millis - event_millis,
        }
    )


def estimate_watermark_losses(
    events: DataFrame,
    delays: Sequence[int] = LATENESS_CANDIDATES_SECONDS,
    threshold: int = BURST_THRESHOLD,
) -> DataFrame:
    """Estimate the worst-case number of dropped events and lost burst flags for each watermark delay in seconds.

    The worst case is a watermark that advances after every event. To avoid sorting the events, each
    is compared with the first arrival that closed its one-minute window.
    """
    arrivals = events.select(
        "user", "timestamp", F.struct("arrived_at", "arrival_id").alias("arrival")
    )
    closing_arrivals = materialize_as_table(
        _find_window_closing_arrivals(arrivals, delays)
    )
    joined = arrivals.join(
        closing_arrivals,
        floor_to_multiple("timestamp", MINUTE) == F.col("minute"),
        "left",
    )
    user_minutes = joined.groupBy("user", floor_div("timestamp", MINUTE)).agg(
        F.count("*").alias("events"),
        *(
            F.count_if(F.col("arrival") > F.col(f"closed_{delay}")).alias(
                f"dropped_{delay}"
            )
            for delay in delays
        ),
    )

    def aggregate_losses(delay: int) -> Column:
        event_count = F.col("events")
        dropped_count = F.col(f"dropped_{delay}")
        return F.struct(
            F.lit(delay).alias("delay_seconds"),
            total(event_count).alias("timed_events"),
            total(dropped_count).alias("dropped_events"),
            F.count_if(
                (event_count > threshold) & (event_count - dropped_count <= threshold)
            ).alias("lost_flags"),
        )

    return user_minutes.agg(
        F.array(*map(aggregate_losses, delays)).alias("losses")
    ).select(F.inline("losses"))


def _find_window_closing_arrivals(
    arrivals: DataFrame, delays: Sequence[int]
) -> DataFrame:
    """For each non-empty minute and delay, find the first arrival timestamped at or after window end plus delay.

    All these deadlines are multiples of one bucket size, so only the first arrival per time bucket matters.
    """
    bucket_millis = math.gcd(MINUTE, *(delay * SECOND for delay in delays))
    first_arrivals = materialize(
        arrivals.groupBy(
            floor_to_multiple("timestamp", bucket_millis).alias("time")
        ).agg(F.min("arrival").alias("arrival"))
    )
    minutes = first_arrivals.select(
        floor_to_multiple("time", MINUTE).alias("minute")
    ).distinct()
    deadlines = minutes.withColumn("delay", explode_literals(delays)).withColumn(
        "time", F.col("minute") + MINUTE + F.col("delay").cast("long") * SECOND
    )
    timeline = with_running_aggregates(
        first_arrivals.unionByName(deadlines, allowMissingColumns=True),
        keys=[],
        order=[F.desc("time"), F.col("arrival").isNull()],
        slice_by=-floor_div("time", DAY),
        aggregates={"closed_by": (F.min, F.col("arrival"))},
    )
    return (
        timeline.filter(F.col("delay").isNotNull())
        .groupBy("minute")
        .agg(
            *(
                F.min(F.when(F.col("delay") == delay, F.col("closed_by"))).alias(
                    f"closed_{delay}"
                )
                for delay in delays
            )
        )
    )
