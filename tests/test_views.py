"""Tests that stateful views recover their state and emit no duplicates after crashing between batches."""

from changestream import schemas
from changestream.sources import files
from changestream.streaming import followups, views
from tests.builders import (
    DAY,
    HOUR,
    T0_MILLIS,
    assert_rows,
    at,
    change,
    collect_rows,
    rows_read,
)
from tests.stream_job import StreamJob


def test_deduplication_drops_late_duplicates_but_keeps_corrections(job):
    anonymous_event = change(id=None, user=None)
    batches = [
        [anonymous_event, anonymous_event, change(3 * DAY)],
        [anonymous_event, {**anonymous_event, "title": "Fixed"}],
        [anonymous_event],
    ]
    output = job.restart_for_each(batches, views.deduplicate, job.output)
    assert_rows(
        output.read().select("user", "title"),
        [(None, "Page"), (None, "Fixed"), ("ann", "Page")],
    )


def test_deduplication_keeps_new_event_with_old_timestamp(job):
    batches = [[change(0)], [change(1)], [change(2)], [change(timestamp=5)] * 2]
    assert (
        job.restart_for_each(batches, views.deduplicate, job.output).read().count() == 4
    )


def test_deduplication_never_expires_state_or_drops_late_arrivals(job):
    def make_batch(arrival_day, seconds):
        return [{**change(seconds), "arrived_at": at(arrival_day * DAY)}]

    batches = [
        make_batch(0, 0),
        make_batch(20, 1),
        make_batch(21, 2),
        make_batch(30, 0),
        make_batch(1, 3),
    ]
    output = job.restart_for_each(batches, views.deduplicate, job.output)
    assert_rows(
        output.read(), [tuple(change(seconds).values()) for seconds in range(4)]
    )


def test_deduplication_is_idempotent(spark, job, tmp_path):
    timestamps = [0, 0, -1, 2**63 - 1, -(2**63), None]
    first_output = job.restart_for_each(
        [[change(timestamp=ts) for ts in timestamps]], views.deduplicate, job.output
    )
    second_job = StreamJob(spark, tmp_path / "again")
    with second_job.streams() as streams:
        second_output = views.deduplicate(
            streams,
            files.stream_folder(spark, job.output, schemas.EVENT),
            second_job.output,
        )
    assert first_output.read().count() == 4
    assert_rows(second_output.read(), collect_rows(first_output.read()))


def test_deduplication_reads_only_hours_present_in_batch(spark, job):
    def run_batch(changes):
        with job.streams() as streams:
            views.deduplicate(streams, job.deliver(changes), job.output)

    run_batch([change(seconds) for seconds in range(0, 10 * HOUR, 36)])
    assert rows_read(spark, lambda: run_batch([change(5)])) < 110


def test_session_ends_only_when_gap_exceeds_30_minutes(job):
    last_event_time = 3600.001
    batches = [
        [change(0)],
        [change(1800, bot="true"), change(last_event_time)],
        [change(last_event_time + 31 * 60, user="ben")],
    ]
    output = job.restart_for_each(batches, views.cut_sessions, job.output)
    assert_rows(
        output.read(),
        [("ann", 0, 1800, 2, 1), ("ann", last_event_time, last_event_time, 1, 0)],
    )


def test_hourly_rollup_reports_earliest_peak_minute_on_tie(job):
    batches = [
        [change(0), change(600)],
        [change(601), change(3598), change(3599.999)],
        [change(HOUR + 60)],
    ]
    output = job.restart_for_each(batches, views.roll_up_hours, job.output)
    assert collect_rows(output.read()) == [(0, 0, 5, 3, 2, 600)]


def test_followup_join_matches_edit_to_creation_in_any_arrival_order(job):
    batches = [
        [change(310, user="early"), change(299, user="too soon")],
        [change(300, type="new"), change(320)],
        [change(900, user="just in time"), change(900.001, user="too slow")],
    ]
    output = job.restart_for_each(batches, followups.match_followups, job.output)
    assert_rows(
        output.read().select("editor", "delay_ms"),
        [("early", 10_000), ("just in time", 600_000)],
    )


def test_followup_join_evicts_state_once_watermark_passes_join_window(job):
    def make_creation_and_edit(title, created_at):
        return change(created_at, type="new", title=title), change(
            created_at + 600, user="ben", title=title
        )

    creations, edits = zip(
        make_creation_and_edit("Forgotten", -0.001),
        make_creation_and_edit("Remembered", 0),
    )
    batches = [[*creations, change(660)], list(edits), []]
    output = job.restart_for_each(batches, followups.match_followups, job.output)
    assert collect_rows(output.read(), "title") == [("Remembered",)]


def test_top_pages_are_emitted_after_window_closes(job):
    batches = [
        [change(title=title) for title in "fedcba"],
        [change(599, title="f"), change(660)],
        [],
    ]
    output = job.restart_for_each(batches, views.rank_pages, job.output)
    assert_rows(output.read().select("position", "title"), enumerate("fabcd", 1))


def test_active_user_is_counted_once_across_restarts(job):
    batches = [
        [change(40), change(40, user=None)],
        [change(41), change(42, user=""), change(120)],
    ]
    output = job.restart_for_each(batches, views.count_active_users, job.output)
    assert collect_rows(output.read()) == [(0, 0, 4, 2)]


def test_bot_share_updates_while_hourly_window_is_open(spark, job, labels):
    table = views.open_bot_share_table(spark, job.output)
    batches = [[change(bot="true"), change(namespace=None)], [change(bot="True")], []]
    job.restart_for_each(batches, views.track_bot_share, labels, table)
    assert_rows(
        table.read(), [(0, 0, "Main", 1, 1, 0.5), (0, None, "NS:unknown", 0, 1, 0.0)]
    )


def test_bot_share_counts_arbitrarily_late_events(spark, job, labels):
    table = views.open_bot_share_table(spark, job.output)
    batches = [
        [change(0)],
        [change(30 * DAY)],
        [change(1), change(timestamp=T0_MILLIS // 1000)],
    ]
    job.restart_for_each(batches, views.track_bot_share, labels, table)
    assert_rows(table.read().select("human_edits"), [(2,), (1,), (1,)])


def test_page_state_counts_late_change_without_overwriting_latest(spark, job):
    table = views.open_page_state_table(spark, job.output)
    batches = [[change(0), change(0, user=None, type="log")], [change(-400 * DAY)], []]
    job.restart_for_each(batches, views.track_pages, table)
    assert collect_rows(table.read()) == [(0, "Page", 3, -400 * DAY, 0, None, "log")]
