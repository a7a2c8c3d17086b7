"""Tests for the core streaming queries, covering restarts, crashes, late events and query failures."""

import json
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from changestream import schemas
from changestream.functions.clock import MIN_CALENDAR_MILLIS
from changestream.jobs.counts_archive import seed_store
from changestream.operators import counts
from changestream.plans.inputs import create_scratch_database
from changestream.sources import files
from changestream.sources.feed import stream_feed
from changestream.sources.stores import counts_store
from changestream.streaming import late_data, processor
from changestream.streaming.dashboard import Dashboard
from changestream.streaming.end_to_end import run_report_pipeline
from changestream.streaming.tuning import SINGLE_MACHINE_SETTINGS, Tuning, tuned
from tests.builders import (
    DAY,
    add_file,
    assert_rows,
    make_burst,
    make_feed_lines,
    change,
    make_df,
    millis,
    collect_rows,
    make_timed_event_df,
    make_window_count,
)
from tests.stream_job import StreamJob


def test_open_windows_survive_restarts_and_closed_windows_are_final(spark, job):
    for changes in [
        make_burst(30, 3),
        [*make_burst(40, 3), change(120, user="ben")],
        [change(50), change(300)],
        [],
    ]:
        with job.streams() as streams:
            processor.process_topic(
                streams, job.publish(changes), job.output, job.flags
            )
    assert_rows(
        files.read_folder(spark, job.output, schemas.WINDOW_COUNT),
        [(0, 60, 0, 6), (30, 90, 0, 7), (90, 150, 0, 1), (120, 180, 0, 1)],
    )
    assert collect_rows(files.read_folder(spark, job.flags, schemas.BURST_FLAG)) == [
        ("ann", 0, 60, 6, True)
    ]


def test_processor_applies_custom_config(spark, job):
    config = processor.Rules(
        "10 seconds", "10 seconds", lateness="0 seconds", threshold=1, epoch_unit="s"
    )
    epoch_second_events = [
        {**edit, "timestamp": edit["timestamp"] // 1000} for edit in make_burst(8, 3)
    ]
    with job.streams() as streams:
        processor.process_topic(
            streams, job.publish(epoch_second_events), job.output, job.flags, config
        )
    assert collect_rows(spark.read.parquet(job.output)) == [(0, 10, 0, 2)]
    assert collect_rows(spark.read.parquet(job.flags)) == [("ann", 0, 10, 2, True)]


def test_custom_length_windows_are_epoch_aligned(spark, job):
    config = processor.Rules("34 minutes", "17 minutes", threshold=0)
    changes = [change(0), change(DAY)]
    with job.streams() as streams:
        processor.process_topic(
            streams, job.publish(changes), job.output, job.flags, config
        )
    first_event_df = make_timed_event_df(spark, changes[:1])
    assert_rows(
        spark.read.parquet(job.output),
        collect_rows(
            counts.namespace_counts(first_event_df, config.window, config.slide)
        ),
    )
    assert_rows(
        spark.read.parquet(job.flags),
        collect_rows(
            counts.burst_flags(first_event_df, config.window, config.threshold)
        ),
    )


def test_counts_pre_epoch_events_and_records_out_of_range_timestamps(spark, job):
    reject_reasons = {
        millis(0) * 1000: "after_year_9999",
        2**63 - 1: "after_year_9999",
        MIN_CALENDAR_MILLIS - 1: "before_year_1",
    }
    changes = [
        change(timestamp=ts)
        for ts in (-1, MIN_CALENDAR_MILLIS, *reject_reasons, millis(0))
    ]
    with job.streams() as streams:
        processor.process_topic(streams, job.publish(changes), job.output, job.flags)
    window_starts_df = spark.read.parquet(job.output).select(
        F.unix_millis("window_start")
    )
    assert_rows(
        window_starts_df,
        zip([-60_000, -30_000, MIN_CALENDAR_MILLIS - 30_000, MIN_CALENDAR_MILLIS]),
    )
    assert_rows(
        spark.read.parquet(streams.unplaced_folder).select("timestamp", "reason"),
        reject_reasons.items(),
    )


def test_console_echoes_both_sinks_without_reaggregating(spark, job, capsys):
    with job.streams() as streams:
        processor.process_topic(
            streams,
            job.publish([*make_burst(0), change(300)]),
            job.output,
            job.flags,
            console=True,
        )
    stdout = capsys.readouterr().out
    assert (
        f"counts-echo, batch 0: {spark.read.parquet(job.output).count()} rows" in stdout
    )
    assert "flags-echo, batch 0: 1 rows" in stdout and "ann" in stdout
    assert [
        name
        for name, query in streams.queries.items()
        if query.lastProgress.stateOperators
    ] == ["counts", "flags"]


def test_console_monitor_needs_no_output_dir_and_truncates_only_flags(
    job, tmp_path, capsys
):
    long_name = "a made-up name that goes on and on"
    long_number = -(2**63)
    changes = [*make_burst(0, user=long_name, namespace=long_number), change(300), None]
    with job.streams() as streams:
        outputs = processor.monitor_topic(streams, job.publish(changes))
    metrics = {
        name: (out.rows_read(), out.emitted_rows, out.emitted_events)
        for name, out in outputs.items()
    }
    assert metrics == {"counts": (8, 2, 12), "anomalies": (8, 1, 6)}
    assert {output.closed_until() for output in outputs.values()} == {millis(240)}
    stdout = capsys.readouterr().out
    assert str(long_number) in stdout and f"{long_name[:17]}..." in stdout
    assert {path.parent.name for path in tmp_path.rglob("*.parquet")} <= {
        "inbox",
        "unplaced-events",
    }


def test_tuning_does_not_implicitly_enable_single_machine_settings(spark):
    session = spark.newSession()
    for key in SINGLE_MACHINE_SETTINGS:
        session.conf.unset(key)
    with tuned(session, ~Tuning.NONE):
        assert not any(session.conf.get(key, None) for key in SINGLE_MACHINE_SETTINGS)


def test_query_failure_stops_all_queries(spark, job):
    def fail_batch(batch_df, batch_id):
        raise OSError("disk full")

    events_df = job.deliver([change()])
    with pytest.raises(StreamingQueryException, match="disk full"), job.streams(
        follow=True
    ) as streams:
        processor.count_namespaces(streams, events_df, job.output)
        streams.for_each_batch("broken", events_df, fail_batch)
    assert spark.streams.active == []


def test_follow_mode_processes_new_events_until_interrupted(spark, job):
    with pytest.raises(KeyboardInterrupt), job.streams(follow=True) as streams:
        processor.flag_bursts(streams, job.deliver(make_burst(0)), job.flags)
        alerts = processor.alert_on_bursts(streams, job.flags, job.output)
        assert not streams.wait(1)
        job.deliver([change(300)])
        deadline = time.monotonic() + 120
        while alerts.read().isEmpty() and time.monotonic() < deadline:
            streams.wait(0.5)
        raise KeyboardInterrupt
    assert collect_rows(alerts.read()) == [("ann", 0, 6, 1, 0)]
    assert spark.streams.active == []


def test_per_query_tuning_leaves_session_conf_unchanged(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 33)
    original_conf = session.conf.getAll
    job = StreamJob(session, tmp_path)
    with job.streams() as streams:
        processor.process_topic(streams, job.publish([change()]), job.output, job.flags)
    assert session.conf.getAll == original_conf

    state_operators = [
        streams.queries[name].lastProgress.stateOperators[0]
        for name in ("counts", "flags")
    ]
    partitions_by_rocksdb_usage = {
        "rocksdbPutCount" in op.customMetrics: op.numShufflePartitions
        for op in state_operators
    }
    assert partitions_by_rocksdb_usage[False] < partitions_by_rocksdb_usage[True] == 33


def test_final_count_overwrites_archived_count(spark, job):
    store = counts_store(spark, job.output)
    archive_df = make_df(
        spark,
        schemas.WINDOW_COUNT,
        [
            make_window_count(0, 0, 99),
            make_window_count(0, 1, 4),
            make_window_count(0, 1, 5),
        ],
    )
    seed_store(store, archive_df)
    job.restart_for_each(
        [[change(40)], [change(41), change(120)], [change(150)]],
        processor.upsert_counts,
        store,
    )
    seed_store(store, archive_df)
    assert_rows(
        store.read(),
        [(0, 60, 0, 2, "stream"), (30, 90, 0, 2, "stream"), (0, 60, 1, 5, "archive")],
    )


def test_late_event_is_dropped_only_from_closed_windows(spark, job):
    batches = [
        [change(40), change(120, namespace=9)],
        [change(41), change(5, namespace=None), change(150)],
        [],
    ]
    job.restart_for_each(batches, late_data.count_with_ledger, job.output)
    assert_rows(
        late_data.summarize_ledger(spark, job.output),
        [
            (0, 60, 0, 1, 1),
            (30, 90, 0, 2, 0),
            (-30, 30, None, 0, 1),
            (0, 60, None, 0, 1),
        ],
    )


def test_alert_cooldown_survives_restart_and_is_not_extended_by_suppressed_bursts(job):
    def start_queries(streams, events_df):
        processor.flag_bursts(streams, events_df, job.flags)
        return processor.alert_on_bursts(streams, job.flags, job.output)

    batches = [
        [*make_burst(0), *make_burst(60), change(200)],
        [*make_burst(540), *make_burst(600, 7), change(900)],
    ]
    assert_rows(
        job.restart_for_each(batches, start_queries).read(),
        [("ann", 0, 6, 1, 0), ("ann", 600, 7, 2, 2)],
    )


def test_dashboard_applies_corrections_across_restarts(spark, job):
    first_batch = [
        change(-5 * DAY, bot=True),
        change(0, bot=True, title="Typo"),
        change(10),
    ]
    second_batch = [change(0, title="Fixed"), change(200, title="Newest")]
    for changes in (first_batch, second_batch, []):
        job.lose_last_commit()
        dashboard = Dashboard(spark, job.output)
        with job.streams() as streams:
            dashboard.run(streams, job.publish(changes), refresh_seconds=0.5)
    assert collect_rows(dashboard.stats.read()) == [(8, 4, 1, 3)]
    assert collect_rows(dashboard.latest_counts.read()) == [(0, 3, 0, 60)]
    assert_rows(
        dashboard.recent_events.read().select("title"),
        [("Newest",), ("Page",), ("Fixed",), ("Page",)],
    )


def test_report_pipeline_is_idempotent(spark, job, labels):
    lines = [
        f"data: {json.dumps(edit)}"
        for edit in (change(40), change(41, namespace=5), change(42), change(120))
    ]
    add_file(job.inbox, schemas.FEED_LINE, make_feed_lines(lines))
    database = create_scratch_database(spark)
    for _ in range(2):
        report_df = run_report_pipeline(
            stream_feed(spark, str(job.inbox)), labels, job.output, database
        )
        assert_rows(
            report_df.select("namespace_label", "change_count", "activity_rank"),
            [("Main", 2, 1), (None, 1, 2)],
        )
