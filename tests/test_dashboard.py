"""Test that incremental dashboard refreshes match a full recompute and that their cost does not grow with history."""

import random

import pytest
from pyspark.sql import functions as F

from changestream import schemas
from changestream.operators import dashboard, history, records
from changestream.sources import versioned
from changestream.streaming.dashboard import Dashboard
from tests.builders import (
    DAY,
    assert_rows,
    change,
    make_deliveries,
    make_df,
    collect_rows,
    rows_read,
    make_window_count,
)


def write(live_dashboard, changes, counts, first_id=1):
    spark = live_dashboard.raw.spark
    events_df = make_df(
        spark, schemas.DELIVERED_EVENT, make_deliveries(changes, first_id)
    )
    live_dashboard.raw.upsert(records.to_store_records(events_df.coalesce(1)))
    live_dashboard.counts.upsert(
        make_df(spark, schemas.WINDOW_COUNT, counts)
        .coalesce(1)
        .withColumn("origin", F.lit("stream"))
    )


def assert_matches_full_recompute(live_dashboard, labels):
    raw_df = live_dashboard.raw.read()
    counts_df = live_dashboard.counts.read()
    assert_rows(
        live_dashboard.stats.read(),
        collect_rows(dashboard.stats(counts_df, dashboard.event_totals(raw_df))),
    )
    assert_rows(
        live_dashboard.feed.read(), collect_rows(dashboard.live_feed(raw_df, labels))
    )
    assert_rows(
        live_dashboard.chart.read(),
        collect_rows(
            dashboard.namespace_chart(dashboard.latest_counts(counts_df), labels)
        ),
    )
    expected_points = collect_rows(
        history.compute_rate_series(counts_df).dropna(),
        "chart_position",
        "window_start",
        "total",
    )
    assert_rows(live_dashboard.rate_line.read().drop("clock"), expected_points)


def test_panels_match_full_recompute_after_upserts_replays_merges_and_compaction(
    spark, tmp_path, labels, monkeypatch
):
    monkeypatch.setattr(versioned, "MERGE_FAN_IN", 2)
    rng = random.Random(0)
    live_dashboard = Dashboard(spark, str(tmp_path), labels)

    def make_batch(first_id):
        times = [rng.choice([0, -3 * DAY]) + 40 * rng.randrange(40) for _ in range(60)]
        changes = [
            change(time, bot=rng.choice(["true", None]), namespace=rng.choice([0, 5]))
            for time in times
        ]
        windows = {
            (30 * rng.randrange(40), rng.choice([0, 0, 0, 1, None])) for _ in range(60)
        }
        return (
            changes,
            [make_window_count(*window, rng.randrange(9)) for window in windows],
            first_id,
        )

    first_batch = make_batch(100)
    second_batch = make_batch(200)
    late_batch = make_batch(1)
    for batches in ([first_batch], [second_batch], [second_batch, late_batch]):
        for batch in batches:
            write(live_dashboard, *batch)
        Dashboard(spark, str(tmp_path), labels).refresh()
        assert_matches_full_recompute(live_dashboard, labels)

    live_dashboard.raw.compact(F.col("row_key") > "NS1")
    live_dashboard.counts.compact(F.col("namespace") == 1)
    write(live_dashboard, [change(0)], [], 300)
    live_dashboard.refresh()
    assert_matches_full_recompute(live_dashboard, labels)


def test_interrupted_refresh_can_be_retried(spark, tmp_path, labels, monkeypatch):
    def raise_connection_error(*_):
        raise OSError("connection lost")

    live_dashboard = Dashboard(spark, str(tmp_path), labels)
    write(live_dashboard, [change(0, bot="true")], [make_window_count(0, 0, 3)])
    live_dashboard.refresh()
    write(
        live_dashboard,
        [change(0), change(1)],
        [make_window_count(0, 0, 5), make_window_count(30, 0, 1)],
        first_id=2,
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(live_dashboard.rate_line, "replace", raise_connection_error)
        live_dashboard.refresh()
    live_dashboard.refresh()
    assert collect_rows(live_dashboard.stats.read()) == [(6, 2, 0, 2)]
    assert collect_rows(live_dashboard.rate_line.read()) == [
        (1, 0, "00:00:00", 5),
        (2, 30, "00:00:30", 1),
    ]


def test_rows_read_per_refresh_do_not_grow_with_history(spark, tmp_path):
    def measure_rows_read(history_size):
        live_dashboard = Dashboard(spark, str(tmp_path / str(history_size)))
        write(
            live_dashboard,
            map(change, range(history_size)),
            [make_window_count(30 * i, 0, 1) for i in range(history_size)],
        )
        live_dashboard.refresh()
        write(
            live_dashboard,
            [change(7, bot="true"), change(history_size)],
            [make_window_count(30 * history_size, 0, 2)],
            history_size + 1,
        )
        num_rows_read = rows_read(spark, live_dashboard.refresh)
        assert collect_rows(live_dashboard.stats.read()) == [
            (history_size + 2, history_size + 1, 1, history_size)
        ]
        return num_rows_read

    assert measure_rows_read(40_000) <= measure_rows_read(4_000) < 4_000
