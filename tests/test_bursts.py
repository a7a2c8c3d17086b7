"""Edge-case tests for burst, spike and edit war detection."""

from changestream import schemas
from changestream.operators import bursts, pages, quality, rates
from tests.builders import (
    DAY,
    HOUR,
    assert_rows,
    make_burst,
    change,
    make_event_df,
    make_flag,
    make_df,
    collect_rows,
    make_timed_event_df,
)


def test_detects_burst_across_hour_boundary(spark):
    spaced_changes = [*[change(0, user="ben")] * 3, *[change(60, user="ben")] * 3]
    events = make_timed_event_df(spark, make_burst(HOUR - 3) + spaced_changes)
    assert collect_rows(bursts.rolling_bursts(events)) == [
        ("ann", 6, HOUR + 2, 3, True)
    ]


def test_episode_spans_midnight_but_splits_on_unflagged_minute(spark):
    flags = [
        make_flag("ann", -60, 7),
        make_flag("ann", 0, 6),
        make_flag("ann", 0, 9),
        make_flag("ann", 60, 8, False),
        make_flag("ann", 120),
    ]
    episodes = bursts.burst_episodes(make_df(spark, schemas.BURST_FLAG, flags))
    assert_rows(episodes, [("ann", -60, 60, 2, 16, 9), ("ann", 120, 180, 1, 6, 6)])


def test_burst_with_null_titles_has_no_top_page(spark, labels):
    evidence = bursts.burst_evidence(
        make_timed_event_df(spark, make_burst(0, title=None)), labels
    )
    assert collect_rows(evidence) == [("ann", 0, 6, 0, 0, None, None, None, None)]


def test_flag_history_includes_only_windows_ended_by_event_time(spark):
    flags = make_df(
        spark,
        schemas.BURST_FLAG,
        [make_flag("ann", -DAY, 9), make_flag("ann", 0, 7), make_flag(None, -DAY)],
    )
    events = make_event_df(
        spark,
        [change(59.999), change(60), change(timestamp=None), change(60, user=None)],
    )
    history = bursts.with_flag_history(events, flags).select(
        "arrival_id", "prior_flags", "last_flag_count"
    )
    assert_rows(history, [(1, 1, 9), (2, 2, 7), (3, 0, None), (4, 0, None)])


def test_spike_must_exceed_three_standard_deviations(spark):
    def make_baseline_and_burst(namespace, count):
        baseline = [
            change(60 * minute, namespace=namespace)
            for minute in range(60)
            for _ in range(minute % 2 * 4)
        ]
        return baseline + make_burst(HOUR, count, namespace=namespace)

    events = make_timed_event_df(
        spark, make_baseline_and_burst(1, 8) + make_baseline_and_burst(2, 9)
    )
    assert collect_rows(rates.detect_spikes(events)) == [(2, HOUR, 9, 2.0, 2.0)]


def test_duplicate_edits_do_not_affect_edit_war_detection(spark):
    war_edits = [change(600 * i, user=["ben", "ann"][i % 2]) for i in range(5)]
    below_threshold_edits = [{**edit, "title": "Other"} for edit in war_edits[:4]]
    events = make_timed_event_df(spark, 2 * war_edits + 2 * below_threshold_edits)
    assert collect_rows(pages.edit_wars(events)) == [
        (0, "Page", "ann", "ben", 3, 1200, 2400)
    ]


def test_late_event_causes_missed_flag_only_with_short_watermark_delay(spark):
    events = make_timed_event_df(
        spark, [*make_burst(0, 5), change(70, user="ben"), change(30)]
    )
    assert_rows(
        quality.estimate_watermark_losses(events, delays=(10, 11)),
        [(10, 7, 1, 1), (11, 7, 0, 0)],
    )


def test_repair_epochs_assigns_valid_time_to_every_event(spark):
    epoch_millis = change(-5)["timestamp"]
    events = make_event_df(
        spark,
        [
            change(timestamp=ts)
            for ts in (epoch_millis, epoch_millis // 1000, None, -1, 2**62)
        ],
    )
    assert collect_rows(
        quality.repair_epochs(events), "time_source", "event_time", "lag_ms"
    ) == [
        ("milliseconds", -5, 6000),
        ("seconds", -5, 7000),
        ("arrival", 3, 0),
        ("arrival", 4, 0),
        ("arrival", 5, 0),
    ]
