"""Test named queries on small inputs against hand-calculated results. Malformed input here is synthetic."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from changestream import schemas
from changestream.plans.index import discover_queries
from tests.builders import (
    DAY,
    HOUR,
    add_file,
    assert_rows,
    at,
    make_burst,
    change,
    make_deliveries,
    millis,
    make_messages,
    collect_rows,
    make_scan_body,
)
from tests.odd_tables import LABELS

TUESDAY = date(2025, 3, 4)
WEDNESDAY = date(2025, 3, 5)


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a named query on the given tables, default labels and optional change events."""

    def run_query(query_name, changes=(), **tables):
        for table, rows in {
            "namespace_labels": LABELS,
            "change_events": make_deliveries(changes),
            **tables,
        }.items():
            add_file(
                tmp_path / query_name / f"{table}.parquet", schemas.TABLES[table], rows
            )
        return discover_queries()[query_name](spark, str(tmp_path / query_name))

    return run_query


def build_scan_response(family="event", **rows):
    """Build a single scan response from a mapping of row keys to cells."""
    scan_rows = (
        (key, [(f"{family}:{name}", cell) for name, cell in cells.items()])
        for key, cells in rows.items()
    )
    return [(0, make_scan_body(*scan_rows))]


def archived(*counts):
    return [
        (namespace, {"start": at(start), "end": at(start + 60)}, count)
        for start, namespace, count in counts
    ]


def test_recent_events_sort_timestamps_numerically(ask):
    rows = {f"k{ts}": {"timestamp": str(ts)} for ts in range(60, 111)} | {
        "a": {"timestamp": "n/a"},
        "b": {},
    }
    recent_df = ask(
        "dashboard_recent_events", raw_store_scans=build_scan_response(**rows)
    )
    assert_rows(recent_df.select("timestamp"), [(str(ts),) for ts in range(61, 111)])


def test_capped_scans_read_namespace_10_before_namespace_1(ask):
    ns10_rows = {
        f"NS10_{ts}_": {"timestamp": str(ts), "bot": "true"} for ts in range(100, 199)
    }
    raw_scans = build_scan_response(
        NS1_998_={}, NS1_999_={"timestamp": "999", "bot": "true"}, **ns10_rows
    )
    recent_df = ask("capped_scan_recent", raw_store_scans=raw_scans)
    assert_rows(
        recent_df.select("position", "row_key"),
        [(150 - ts, f"NS10_{ts}_") for ts in range(100, 150)],
    )
    counts = build_scan_response(
        "stats",
        a={"change_count": "7"},
        b={"change_count": "many"},
        c={"change_count": "5"},
    )
    assert collect_rows(
        ask("capped_scan_stats", raw_store_scans=raw_scans, counts_store_scans=counts)
    ) == [(12, 100, 99, 1)]


def test_live_feed_uses_defaults_for_missing_cells(ask):
    full_row = {
        "timestamp": str(millis(3723)),
        "title": "T",
        "user": "u",
        "type": "new",
        "namespace": "1",
        "bot": "true",
    }
    raw_scans = build_scan_response(
        a={},
        b={"timestamp": "999", "namespace": "42", "bot": "True"},
        c=full_row,
        d={"namespace": "x"},
    )
    assert_rows(
        ask("dashboard_live_feed", raw_store_scans=raw_scans),
        [
            (1, "c", "01:02:03", "T", "u", "Talk", "new", "Bot"),
            (2, "b", "00:00:00", "", "", "NS:42", "", "Human"),
            (3, "a", None, "", "", "NS:unknown", "", "Human"),
            (4, "d", None, "", "", "NS:unknown", "", "Human"),
        ],
    )


def test_batch_counts_include_pre_epoch_and_microsecond_timestamps(ask):
    changes = [
        change(timestamp=ts)
        for ts in (millis(0), -1, millis(0) * 1000, -millis(0) * 1000, None)
    ]
    assert collect_rows(
        ask("namespace_window_counts", changes).agg(F.sum("change_count"))
    ) == [(8,)]
    assert collect_rows(
        ask("user_window_counts", changes).agg(F.sum("user_edit_count"))
    ) == [(4,)]
    assert (
        collect_rows(
            ask("activity_rollup", changes)
            .groupBy("level")
            .sum("total_events")
            .drop("level")
        )
        == [(4,)] * 5
    )


def test_rollup_counts_distinct_users_at_every_level(ask):
    changes = [
        change(0, bot="true"),
        change(HOUR),
        change(HOUR, namespace=1, user=None),
    ]
    assert_rows(
        ask("activity_rollup", changes),
        [
            ("hour_type", TUESDAY, 0, "content", 1, 1, 0, 1),
            ("hour_type", TUESDAY, 1, "content", 1, 0, 1, 1),
            ("hour_type", TUESDAY, 1, "unknown", 1, 0, 1, 0),
            ("day_type", TUESDAY, None, "content", 2, 1, 1, 1),
            ("day_type", TUESDAY, None, "unknown", 1, 0, 1, 0),
            ("day", TUESDAY, None, None, 3, 1, 2, 1),
            ("type", None, None, "content", 2, 1, 1, 1),
            ("type", None, None, "unknown", 1, 0, 1, 0),
            ("all", None, None, None, 3, 1, 2, 1),
        ],
    )


def test_coverage_gaps_report_missing_windows_and_preceding_run_length(ask):
    counts = archived(
        (0, 0, 1), (0, 1, 1), (30, 0, 1), (120, 0, 1), (160, 0, 1), (190, 0, 1)
    )
    assert_rows(
        ask("archive_coverage_gaps", archived_counts=counts),
        [(30, 120, 2, 2), (120, 160, 1, 1)],
    )


def test_rank_changes_compare_only_consecutive_windows(ask):
    counts = archived(
        (0, 0, 3),
        (0, None, 1),
        (30, 0, 1),
        (30, None, 1),
        (30, None, 2),
        (30, 5, 1),
        (90, 0, 0),
    )
    assert_rows(
        ask("namespace_rank_moves", archived_counts=counts),
        [
            (0, 0, 3, 1, 0.75, None, None),
            (0, None, 1, 2, 0.25, None, None),
            (30, None, 2, 1, 0.5, 2, 1),
            (30, 0, 1, 2, 0.25, 1, -1),
            (30, 5, 1, 2, 0.25, None, None),
            (90, 0, 0, 1, None, None, None),
        ],
    )


def test_threshold_sweep_flags_counts_strictly_above_threshold(ask):
    rows = collect_rows(
        ask(
            "burst_threshold_sweep",
            [*make_burst(27, 6), *make_burst(60, 5, user=None, bot="true")],
        )
    )
    assert len(rows) == 15
    assert {row[:2]: row[2:] for row in rows if any(row[2:])} == {
        (30, 3): (1, 1, 5, 0),
        (60, 3): (2, 2, 11, 1),
        (60, 5): (1, 1, 6, 1),
        (300, 3): (2, 2, 11, 1),
        (300, 5): (1, 1, 6, 1),
    }


def test_burst_groups_link_users_by_same_page_and_minute(ask):
    linked = [
        *make_burst(0, user="cy"),
        *make_burst(0, user="ben"),
        *make_burst(60, user="ben"),
        *make_burst(60, user="Zed"),
    ]
    unlinked = [
        *make_burst(0, 5, user="slow"),
        *make_burst(0, user="elsewhere", namespace=1),
        *make_burst(120, user="later"),
    ]
    assert_rows(
        ask("coordinated_burst_groups", linked + unlinked),
        [(user, "Zed", 3) for user in ("cy", "ben", "Zed")],
    )


def test_smoothed_rate_window_spans_midnight(ask):
    rows = collect_rows(
        ask("namespace_rate_smoothed", [*make_burst(-60, 15), *make_burst(120, 30)])
    )
    metrics_by_minute = {start: metrics for _, start, *metrics in rows}
    assert len(rows) == 2 * 1440
    assert [
        metrics_by_minute[start] for start in (-120, -60, 0, 120, 780, 840, 1020)
    ] == [
        [0, 0, 0],
        [15, 1, 15],
        [0, 1, 0],
        [30, 3, 30],
        [0, 3, 30],
        [0, 2, 30],
        [0, 0, 30],
    ]


def test_top_users_share_is_relative_to_total_activity(ask):
    changes = [
        *make_burst(0, 5, user="zed", bot="true"),
        *(change(user=user) for user in [*"abcdefghijklmno", None]),
    ]
    expected_human_rows = [
        (rank, user, 1, 0, (4 + rank) / 20) for rank, user in enumerate("abcdefghi", 2)
    ]
    top_users_df = ask("top_users_per_namespace", changes).drop(
        "event_day", "namespace"
    )
    assert_rows(top_users_df, [(1, "zed", 5, 5, 0.25), *expected_human_rows])


def test_trending_pages_rank_by_hourly_growth_in_human_editors(ask):
    editors_by_hour = {0: "aa", 1: "abc", 2: "abc", 4: "a"}
    changes = [
        change(hour * HOUR, user=user)
        for hour, users in editors_by_hour.items()
        for user in users
    ]
    trending_df = ask(
        "trending_pages",
        [*changes, change(2 * HOUR, user="d", bot="true"), change(0, namespace=None)],
    )
    assert_rows(
        trending_df.drop("title"),
        [
            (0, 1, 0, 1, 0, 1),
            (0, 2, None, 1, 0, 1),
            (HOUR, 1, 0, 3, 1, 2),
            (4 * HOUR, 1, 0, 1, 0, 1),
        ],
    )


def test_user_profiles_compute_exact_median_gap(ask):
    seconds_and_namespaces = [
        (0, 4),
        (0, 4),
        (1, 2),
        (3, 2),
        (7, None),
        (15, None),
        (60, None),
    ]
    changes = [
        change(seconds, namespace=namespace)
        for seconds, namespace in seconds_and_namespaces
    ]
    assert_rows(
        ask(
            "user_profiles",
            [*changes, change(5, user="ben", bot="true", title=None, namespace=None)],
        ),
        [
            ("ann", 7, 0, 0, 60, 3, 2, 6, 1, 3000.0),
            ("ben", 1, 1, 5, 5, 0, None, 1, 0, None),
        ],
    )


def test_retention_assigns_user_with_any_bot_edit_to_bot_cohort(ask):
    changes = [change(0), change(1), change(2 * DAY), change(0, user="ben")]
    changes += [change(0, user="cy"), change(DAY, user="cy", bot="true")]
    assert_rows(
        ask("user_retention", changes).drop("cohort_day"),
        [
            ("Human", 0, 2, 2, 1.0),
            ("Human", 2, 1, 2, 0.5),
            ("Bot", 0, 1, 1, 1.0),
            ("Bot", 1, 1, 1, 1.0),
        ],
    )


def test_quality_report_counts_duplicate_on_later_arrival_date(ask):
    invalid_event = change(
        id=None, user="", title=None, bot="True", namespace=None, timestamp=5
    )
    rows = collect_rows(
        ask(
            "event_quality_report",
            [change(), invalid_event, {**change(), "arrived_at": at(DAY)}],
        )
    )
    rules = [
        "missing_id",
        "missing_user",
        "missing_title",
        "odd_bot",
        "missing_namespace",
        "not_milliseconds",
    ]
    assert len(rows) == 16
    failures = {row for row in rows if row[3]}
    assert failures == {
        (WEDNESDAY, "repeat", 1, 1, 1),
        *((TUESDAY, rule, 2, 1, 0.5) for rule in rules),
    }


def test_connection_audit_attributes_duplicate_payload_to_resending_connection(ask):
    lines = [
        (1, 0, 'data: {"a":1}'),
        (1, 2.5, "data: 42"),
        (1, 3, ""),
        (2, 1, 'data:{"a":1} '),
        (2, 1, "data: {}"),
    ]
    feed = [
        (line_no, connection, at(seconds), line)
        for line_no, (connection, seconds, line) in enumerate(lines)
    ]
    assert_rows(
        ask("feed_connection_audit", feed_lines=feed),
        [(1, 0, 3, 3, 1, 1, 0, 2500), (2, 1, 1, 2, 2, 0, 1, 0)],
    )


def test_offset_gaps_are_detected_only_between_messages_in_same_partition(ask):
    messages = [
        (partition, offset, at(offset), None)
        for partition, offset in [(0, 5), (0, 6), (0, 10**7), (1, 8)]
    ]
    assert collect_rows(ask("topic_offset_gaps", topic_messages=messages)) == [
        (0, 7, 10**7 - 1, 10**7 - 7, 6, 10**7)
    ]


def test_partition_load_measures_lag_only_for_millisecond_timestamps(ask):
    millis_payload, seconds_payload = (
        json.dumps({"timestamp": ts}).encode() for ts in (millis(0), millis(0) // 1000)
    )
    messages = [
        (0, 1, at(60), millis_payload),
        (0, 2, at(61), millis_payload),
        (0, 3, at(9), b"?"),
        (1, 1, at(5), seconds_payload),
    ]
    assert_rows(
        ask("topic_partition_load", topic_messages=messages),
        [
            (0, 0, 3, 2 * len(millis_payload) + 1, 1, 1, 61_000, 0.75),
            (0, 1, 1, len(seconds_payload), 0, 0, None, 0.25),
        ],
    )


def test_scan_health_counts_input_skipped_during_decoding(ask):
    bodies = [
        make_scan_body(("a", [("event:id", "1")]), ("b", None)),
        make_scan_body(("a", [])),
        make_scan_body(),
        "cut {",
        None,
    ]
    health_df = ask(
        "store_scan_health", raw_store_scans=enumerate(bodies), counts_store_scans=[]
    )
    assert_rows(health_df, [("raw", 5, 3, 3, 2, 1), ("counts", 0, 0, 0, 0, 0)])


def test_reconciliation_uses_max_count_from_each_source(ask):
    def make_count_cells(namespace, count, start="2025-03-04T00:00:00Z"):
        return {
            "namespace": str(namespace),
            "change_count": str(count),
            "window_start": start,
        }

    store = build_scan_response(
        "stats",
        same=make_count_cells(0, 5),
        other=make_count_cells(1, 9),
        alone=make_count_cells(3, 1),
        broken=make_count_cells(0, 1, "soon"),
    )
    archive = archived((0, 0, 4), (0, 0, 5), (0, 1, 2), (0, 2, 1))
    assert_rows(
        ask(
            "counts_store_reconciliation",
            archived_counts=archive,
            counts_store_scans=store,
        ),
        [(TUESDAY, 1, 1, 1, 1, 7), (None, 0, 0, 0, 1, None)],
    )


def test_content_growth_requires_integer_lengths_and_string_site(ask):
    valid_lengths = [
        {"old": 10, "new": 25},
        {"new": 4},
        {"old": None, "new": 1},
        {"old": 9, "new": 2},
    ]
    invalid_lengths = [
        {"old": "1", "new": 5},
        {"old": 1, "new": 5.0},
        {"old": 3},
        '{"new":5}',
        [{"new": 5}],
        5,
        None,
    ]
    invalid_metadata = [
        {"site": 7},
        {"site": True},
        '{"site":"a"}',
        [{"site": "a"}],
        None,
    ]
    events = [
        change(meta={"site": "a"}, length=length)
        for length in valid_lengths + invalid_lengths
    ]
    events += [change(HOUR, bot=True, meta=meta) for meta in invalid_metadata] + [
        change(timestamp=str(millis(0)))
    ]
    assert_rows(
        ask("site_content_growth", topic_messages=make_messages(events)),
        [(0, "a", "Human", 11, 4, 20, 7, 13), (HOUR, None, "Bot", 5, 0, 0, 0, 0)],
    )
