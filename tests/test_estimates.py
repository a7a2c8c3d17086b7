"""Test that approximate aggregations match exact results within their error bounds."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from changestream.operators import estimates
from changestream.plans.estimates import queries
from changestream.plans.inputs import events
from changestream.plans.live.queries import stream_active_users
from tests.builders import (
    DAY,
    HOUR,
    T0_MILLIS,
    assert_rows,
    collect_rows,
    read_stored_events,
)


def get_window_start(event, window_seconds):
    return (event["timestamp"] - T0_MILLIS) // (window_seconds * 1000) * window_seconds


def distinct_users(group):
    return len({event["user"] for event in group} - {None})


def test_distinct_counts_are_exact_at_low_cardinality(spark, data_dir):
    events_by_period = defaultdict(list)
    for event in read_stored_events(data_dir, "timestamp"):
        for period in [
            ("hour", get_window_start(event, HOUR)),
            ("day", get_window_start(event, DAY)),
            ("all", None),
        ]:
            events_by_period[period].append(event)

    def count_distinct_pages(group):
        return len(
            {
                (event["namespace"], event["title"])
                for event in group
                if event["title"] is not None
            }
        )

    expected = [
        (*period, len(group), distinct_users(group), count_distinct_pages(group))
        for period, group in events_by_period.items()
    ]
    assert_rows(queries.approx_distinct_activity(spark, str(data_dir)), expected)


def test_merged_sketches_count_returning_users_once(spark):
    row_id = F.col("id")
    events_df = spark.range(400_000).select(
        (row_id * 100).alias("timestamp"),
        (row_id % 100_000).cast("string").alias("user"),
        F.lit(None).cast("long").alias("namespace"),
        (row_id % 50_000).cast("string").alias("title"),
    )
    overall = (
        estimates.distinct_activity(estimates.hourly_summaries(events_df))
        .filter("level = 'all'")
        .first()
    )
    assert overall.total_events == 400_000
    assert (overall.approx_users, overall.approx_pages) == pytest.approx(
        (100_000, 50_000), rel=0.04
    )


def test_streaming_user_estimates_match_exact_counts_for_closed_windows(
    spark, data_dir
):
    timed_events = read_stored_events(data_dir, "timestamp")
    max_event_time = (
        max(event["timestamp"] for event in timed_events) - T0_MILLIS
    ) / 1000
    events_by_window = defaultdict(list)
    for event in timed_events:
        for start in (get_window_start(event, 30), get_window_start(event, 30) - 30):
            if start + 120 <= max_event_time:
                events_by_window[start, event["namespace"]].append(event)
    expected = [
        (*window, len(group), distinct_users(group))
        for window, group in events_by_window.items()
    ]
    assert_rows(stream_active_users(spark, str(data_dir)), expected)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    bot_flags_by_user_minute = defaultdict(list)
    for event in read_stored_events(data_dir, "timestamp", "user"):
        bot_flags_by_user_minute[event["user"], get_window_start(event, 60)].append(
            event["bot"]
        )
    rates_by_author = defaultdict(list)
    for bot_flags in sorted(bot_flags_by_user_minute.values(), key=len):
        for author in ("Bot" if "true" in bot_flags else "Human", "All"):
            rates_by_author[author].append(len(bot_flags))

    rows = collect_rows(queries.approx_rate_quantiles(spark, str(data_dir)))
    assert len(rows) == 15
    for author, percentile, observations, value in rows:
        assert observations == len(rates_by_author[author])
        target_rank, tolerance = (
            observations * percentile / 100,
            0.002 * observations + 1,
        )
        assert value in [
            rate
            for rank, rate in enumerate(rates_by_author[author], 1)
            if abs(rank - target_rank) <= tolerance
        ]


def assert_heavy_hitters(rows, dimension, exact_counts):
    total = exact_counts.total()
    approx_counts = {
        item: count
        for row_dimension, item, count, row_total in rows
        if row_dimension == dimension and row_total == total
    }
    assert {
        item for item, count in exact_counts.items() if count >= 0.002 * total
    } <= approx_counts.keys()
    for item, count in approx_counts.items():
        assert (
            exact_counts[item] >= 0.001 * total
            and abs(count - exact_counts[item]) <= 0.001 * total
        )


def test_finds_all_heavy_hitters(spark, data_dir):
    rows = collect_rows(queries.approx_heavy_hitters(spark, str(data_dir)))
    for column in ("user", "title"):
        assert_heavy_hitters(
            rows,
            column,
            Counter(event[column] for event in read_stored_events(data_dir, column)),
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    user = (
        F.when(row_id % 500 == 1, "barely")
        .when(row_id % 3 == 0, "")
        .otherwise(row_id.cast("string"))
    )
    events_df = spark.range(300_000).select(user.alias("user"))
    exact_counts = Counter(name for (name,) in collect_rows(events_df))
    assert_heavy_hitters(
        collect_rows(estimates.heavy_hitters(events_df, ["user"])), "user", exact_counts
    )


def test_sample_is_unbiased_and_independent_of_partitioning(spark, data_dir):
    exact_counts = Counter(
        "Bot" if event["bot"] == "true" else "Human"
        for event in read_stored_events(data_dir)
    )
    rows = collect_rows(queries.sampled_activity_stats(spark, str(data_dir)))
    assert [author for author, _, _ in rows] == ["Bot", "Human"]
    for author, sampled_count, estimated_count in rows:
        assert estimated_count == 10 * sampled_count
        assert abs(estimated_count - exact_counts[author]) <= 12 * math.sqrt(
            exact_counts[author]
        )
    assert_rows(
        estimates.sampled_authors(events(spark, str(data_dir)).repartition(5)), rows
    )
