"""Test windowed counts and their reports against hand-calculated results."""

import pytest

from changestream.operators import counts, dashboard, history, reports
from tests.builders import (
    assert_rows,
    make_burst,
    change,
    collect_rows,
    make_timed_event_df,
)

CHANGES = [
    *(change(seconds) for seconds in (0, 5, 10)),
    *(change(seconds, namespace=1) for seconds in (29.999, 30)),
    change(59.999, namespace=1, type="log"),
    change(60, namespace=14),
    *make_burst(61, 5, user="ben"),
    *make_burst(120, 8, user="bot", bot="true", namespace=828),
    *make_burst(180, 7, namespace=10),
    change(40, user=None, bot=None, namespace=None),
    change(timestamp=None),
    change(timestamp=2**62),
]


@pytest.fixture
def events(spark):
    return make_timed_event_df(spark, CHANGES)


@pytest.fixture
def windows(events):
    return counts.namespace_counts(events)


def test_window_start_is_inclusive_and_end_is_exclusive(windows):
    first_minute = [row[1:] for row in collect_rows(windows) if row[0] == 0]
    assert set(first_minute) == {(60, 0, 3), (60, 1, 3), (60, None, 1)}


def test_sliding_windows_count_each_change_twice(windows):
    assert collect_rows(reports.top_namespaces(windows)) == [
        (0, 16),
        (828, 16),
        (10, 14),
        (1, 6),
        (14, 2),
        (None, 2),
    ]


def test_tumbling_windows_count_each_change_once(events):
    tumbling_df = counts.namespace_counts(events, window="1 minute", slide="1 minute")
    assert collect_rows(reports.top_namespaces(tumbling_df, limit=3)) == [
        (0, 8),
        (828, 8),
        (10, 7),
    ]


def test_burst_requires_at_least_six_changes_of_any_type(events):
    assert_rows(
        counts.user_counts(events),
        [
            ("ann", 0, 60, 6, True),
            (None, 0, 60, 1, False),
            ("ann", 60, 120, 1, False),
            ("ben", 60, 120, 5, False),
            ("bot", 120, 180, 8, True),
            ("ann", 180, 240, 7, True),
        ],
    )


def test_offenders_are_ordered_by_peak_count(events):
    assert collect_rows(reports.get_top_offenders(counts.burst_flags(events))) == [
        ("bot", 8, 1, 120, 120),
        ("ann", 7, 2, 0, 180),
    ]


def test_recent_anomalies_returns_latest_flagged_windows(events):
    anomalies_df = reports.recent_anomalies(counts.user_counts(events), limit=3)
    assert collect_rows(anomalies_df, "user", "window_start") == [
        ("ann", 180),
        ("bot", 120),
        ("ann", 0),
    ]


@pytest.mark.parametrize(
    "report", [reports.enriched_activity, reports.busiest_namespaces]
)
def test_ties_share_rank_and_unmatched_namespaces_are_retained(windows, labels, report):
    ranked_rows = collect_rows(
        report(windows, labels), "window_start", "namespace_label", "activity_rank"
    )
    assert {row[1:] for row in ranked_rows if row[0] == 0} == {
        ("Main", 1),
        ("Talk", 1),
        (None, 3),
    }


def test_idle_namespace_retains_latest_count(windows):
    latest_df = dashboard.latest_counts(windows).select(
        "namespace", "window_start", "change_count"
    )
    assert_rows(
        latest_df,
        [
            (0, 60, 5),
            (1, 30, 2),
            (10, 180, 7),
            (14, 60, 1),
            (828, 120, 8),
            (None, 30, 1),
        ],
    )


def test_chart_total_includes_namespaces_outside_top_n(windows, labels):
    chart_df = dashboard.namespace_chart(
        dashboard.latest_counts(windows), labels, bars=3
    )
    assert_rows(
        chart_df,
        [(1, 828, "NS:828", 8, 24), (2, 10, "NS:10", 7, 24), (3, 0, "Main", 5, 24)],
    )


def test_rate_series_forward_fills_stale_counts(windows):
    assert_rows(
        history.compute_rate_series(windows, chart_points=2),
        [
            (-30, 4, 4, None),
            (0, 7, 7, None),
            (30, 9, 9, None),
            (60, 9, 6, None),
            (90, 17, 8, None),
            (120, 17, 8, None),
            (150, 24, 7, 1),
            (180, 24, 7, 2),
        ],
    )


def test_stats_count_bot_and_non_bot_events_separately(events, windows):
    assert collect_rows(dashboard.stats(windows, dashboard.event_totals(events))) == [
        (56, 28, 8, 20)
    ]


def test_stat_cards_use_thousands_separators(spark):
    stats_df = spark.createDataFrame(
        [(1234567, 1000, 999, 1)], list(dashboard.STAT_NAMES)
    )
    assert [
        display for _, _, display in collect_rows(dashboard.stat_cards(stats_df))
    ] == ["1,234,567", "1,000", "999", "1"]
