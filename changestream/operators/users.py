"""User activity metrics: top users, profiles and retention.

Events are pre-aggregated by user and either time or page, which spreads the most active accounts
across many tasks to avoid skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changestream.functions.clock import HOUR, MINUTE, floor_div, utc_date
from changestream.functions.events import author_kind, is_bot
from changestream.operators.counts import BURST_THRESHOLD
from changestream.operators.ordered import with_lags
from changestream.operators.ranking import get_top_n_per_group
from changestream.operators.skew import split_skewed_keys
from changestream.schemas import PAGE_KEY_COLUMNS


def top_users_per_namespace(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most active users per day and namespace, with their cumulative share of events."""
    day = utc_date("timestamp")
    user_counts = events.groupBy(day.alias("event_day"), "namespace", "user").agg(
        F.count("*").alias("change_count"), F.count_if(is_bot()).alias("bot_edits")
    )
    totals = events.groupBy(
        day.alias("total_day"), F.col("namespace").alias("total_namespace")
    ).count()
    top_users = get_top_n_per_group(
        user_counts,
        ["event_day", "namespace"],
        [F.desc("change_count"), F.asc("user")],
        limit,
    )
    cumulative_window = Window.partitionBy("event_day", "namespace").orderBy("position")
    join_condition = (F.col("event_day") == F.col("total_day")) & F.col(
        "namespace"
    ).eqNullSafe(F.col("total_namespace"))
    return (
        top_users.withColumn("so_far", F.sum("change_count").over(cumulative_window))
        .join(totals, join_condition)
        .select(
            "event_day",
            "namespace",
            "position",
            "user",
            "change_count",
            "bot_edits",
            (F.col("so_far") / F.col("count")).alias("cumulative_share"),
        )
    )


def active_minutes(events: DataFrame) -> DataFrame:
    """Compute the event count, bot event count and earliest and latest timestamps per user and clock minute."""
    return events.groupBy("user", floor_div("timestamp", MINUTE).alias("minute")).agg(
        F.count("*").alias("events"),
        F.count_if(is_bot()).alias("by_bot"),
        F.min("timestamp").alias("earliest"),
        F.max("timestamp").alias("latest"),
    )


def compute_activity_stats(
    events: DataFrame, threshold: int = BURST_THRESHOLD
) -> DataFrame:
    """Compute each user's event totals, first and last seen times, peak per-minute rate and flagged window count."""
    return (
        active_minutes(events)
        .groupBy("user")
        .agg(
            F.sum("events").alias("total_events"),
            F.sum("by_bot").alias("bot_edits"),
            F.timestamp_millis(F.min("earliest")).alias("first_seen"),
            F.timestamp_millis(F.max("latest")).alias("last_seen"),
            F.max("events").alias("peak_edits_per_min"),
            F.count_if(F.col("events") > threshold).alias("flagged_windows"),
        )
    )


def reach(events: DataFrame) -> DataFrame:
    """Compute each user's distinct page and namespace counts, and most active namespace with its event count."""
    page_counts = events.groupBy("user", *PAGE_KEY_COLUMNS).count()
    namespace_counts = page_counts.groupBy("user", "namespace").agg(
        F.sum("count").alias("events"), F.count("title").alias("pages")
    )
    sort_key = F.when(
        F.col("namespace").isNotNull(),
        F.struct((-F.col("events")).alias("fewer"), "namespace"),
    )
    return namespace_counts.groupBy("user").agg(
        F.sum("pages").alias("distinct_pages"),
        F.count("*").alias("namespaces"),
        F.min(sort_key)["namespace"].alias("main_namespace"),
        F.max("events").alias("main_namespace_events"),
    )


def compute_median_gaps(events: DataFrame) -> DataFrame:
    """Compute each user's exact median gap between consecutive events in milliseconds; ties give gaps of 0."""
    non_skewed, skewed = split_skewed_keys(events, ["user"])
    gap = F.col("timestamp") - F.lag("timestamp").over(
        Window.partitionBy("user").orderBy("timestamp")
    )
    non_skewed_medians = (
        non_skewed.withColumn("gap_ms", gap).groupBy("user").agg(F.median("gap_ms"))
    )
    skewed_medians = (
        _build_gap_histogram(skewed)
        .groupBy("user")
        .agg(F.percentile("gap_ms", 0.5, F.col("gaps")))
    )
    return non_skewed_medians.union(skewed_medians).toDF("user", "median_gap_ms")


def _build_gap_histogram(events: DataFrame) -> DataFrame:
    """Count the gaps between consecutive events by user and gap length (``gap_ms``).

    A user's distinct gap lengths sum to at most the time range covered, so cardinality stays low: under
    a million for ten years of data, regardless of event count.
    """
    timestamp_counts = events.groupBy("user", "timestamp").count()
    lagged = with_lags(
        timestamp_counts,
        ["user"],
        ["timestamp"],
        floor_div("timestamp", HOUR),
        {"before": ("timestamp", 1)},
    )
    gap_from_previous = F.struct(
        (F.col("timestamp") - F.col("before")).alias("gap_ms"), F.lit(1).alias("gaps")
    )
    zero_gaps = F.struct(F.lit(0).alias("gap_ms"), (F.col("count") - 1).alias("gaps"))
    gaps = lagged.select("user", F.inline(F.array(gap_from_previous, zero_gaps)))
    valid_gaps = gaps.filter(F.col("gap_ms").isNotNull() & (F.col("gaps") > 0))
    return valid_gaps.groupBy("user", "gap_ms").agg(F.sum("gaps").alias("gaps"))


def build_user_profiles(
    events: DataFrame, threshold: int = BURST_THRESHOLD
) -> DataFrame:
    """Build one row per user with event and page counts, burst history and the exact median time between events."""
    return (
        compute_activity_stats(events, threshold)
        .join(reach(events), "user")
        .join(compute_median_gaps(events), "user", "left")
        .select(
            "user",
            "total_events",
            "bot_edits",
            "first_seen",
            "last_seen",
            "distinct_pages",
            "main_namespace",
            "peak_edits_per_min",
            "flagged_windows",
            "median_gap_ms",
        )
    )


def retention(events: DataFrame) -> DataFrame:
    """Compute daily retention for each first-seen-day cohort, separately for bots and humans."""
    user_days = events.groupBy("user", utc_date("timestamp").alias("day")).agg(
        F.max(is_bot()).alias("as_bot")
    )
    user_window = Window.partitionBy("user")
    cohort_day = F.min("day").over(user_window)
    cohort_activity = user_days.select(
        cohort_day.alias("cohort_day"),
        author_kind(F.max("as_bot").over(user_window)).alias("author"),
        F.datediff("day", cohort_day).alias("day_offset"),
    )
    active_counts = cohort_activity.groupBy("cohort_day", "author", "day_offset").agg(
        F.count("*").alias("active_users")
    )
    # Every user is active on day 0, so the maximum daily count equals the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_day", "author"))
    return active_counts.withColumns(
        {"cohort_size": cohort_size, "retention": F.col("active_users") / cohort_size}
    )
