"""Tests that keyed Parquet tables and their maintenance jobs are idempotent and tolerate failed writes."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from changestream import schemas
from changestream.jobs import counts_archive, raw_store
from changestream.jobs.offenders import OffenderHistory
from changestream.operators import history, records
from changestream.sources import files, versioned
from changestream.sources.stores import RawStore
from changestream.sources.versioned import KeyedTable, VersionedTable
from tests.builders import (
    DAY,
    add_file,
    assert_rows,
    change,
    make_deliveries,
    make_event_df,
    make_flag,
    make_df,
    millis,
    make_messages,
    collect_rows,
    rows_read,
    make_scan_body,
    make_window_count,
)

KEY_VALUE_SCHEMA = "key STRING, value INT"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA, ["key"])


@pytest.fixture
def store(spark, tmp_path):
    return RawStore(spark, str(tmp_path / "raw"))


def list_parquet_files(directory):
    return set(Path(directory).rglob("*.parquet"))


def test_upsert_replaces_existing_keys_including_null(spark, table):
    table.load(make_df(spark, KEY_VALUE_SCHEMA, [("a", 9), (None, 9), ("kept", 9)]))
    for _ in range(2):
        table.upsert(
            make_df(spark, KEY_VALUE_SCHEMA, [("a", None), (None, 1), ("new", 1)])
        )
    assert_rows(table.read(), [("a", None), (None, 1), ("kept", 9), ("new", 1)])


def test_repeated_upserts_merge_segments(spark, table, monkeypatch):
    monkeypatch.setattr(versioned, "MERGE_FAN_IN", 2)
    for i in range(7):
        table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [("abc"[i % 3], -i)]))
    assert table.segments() == [(1, 4), (5, 6), (7, 7)]
    assert_rows(table.read(), [("a", -6), ("b", -4), ("c", -5)])


def test_failed_write_leaves_table_unchanged(spark, table):
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    files_before = list_parquet_files(table.path)
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        table.upsert(
            spark.range(8).select(
                F.lit("a").alias("key"),
                (1 / (F.col("id") - 7)).cast("int").alias("value"),
            )
        )
    assert list_parquet_files(table.path) == files_before
    assert collect_rows(table.read()) == [("a", 1)]


def test_reader_keeps_snapshot_after_replace(spark, table):
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    snapshot_df = table.read()
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, [("b", 2)]))
    assert (collect_rows(snapshot_df), collect_rows(table.read())) == (
        [("a", 1)],
        [("b", 2)],
    )


def test_vacuum_removes_only_files_from_current_run(spark, table):
    previous_run_dir = table.folder(
        table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    )
    reopened_table = KeyedTable(spark, table.path, KEY_VALUE_SCHEMA, ["key"])
    current_run_dir = reopened_table.folder(
        reopened_table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [("b", 2)]))
    )
    reopened_table.compact()
    assert reopened_table.vacuum(grace_seconds=0) == [previous_run_dir]
    assert list_parquet_files(previous_run_dir) and not Path(current_run_dir).exists()
    assert_rows(reopened_table.read(), [("a", 1), ("b", 2)])


def test_bulk_load_is_idempotent(spark, store):
    events_df = make_event_df(
        spark, [change(title="Typo"), change(title="Fixed"), change(1)]
    )
    for _ in range(2):
        raw_store.bulk_load(store, events_df)
    assert_rows(store.read().select("title", "writes"), [("Fixed", 2), ("Page", 1)])


@pytest.mark.parametrize(
    ("start", "stop"),
    [
        (f"NS0_{millis(0)}", f"NS0_{millis(DAY)}"),
        ("NS0_", "NS0_2"),
        ("NS0_1", "NS1_2"),
        ("NS1", "NS1_"),
        ("", "~"),
    ],
)
def test_range_scan_compares_keys_lexicographically(spark, store, start, stop):
    timestamps = [
        millis(-3 * DAY),
        millis(0),
        millis(50_000),
        millis(DAY),
        millis(9) // 1000,
        17411,
        1741,
        -5,
    ]
    events_df = make_event_df(
        spark,
        [change(timestamp=ts, namespace=n) for ts in timestamps for n in (0, 1, 10)],
    )
    raw_store.bulk_load(store, events_df)
    expected = [
        row for row in collect_rows(store.read(), "row_key") if start <= row[0] < stop
    ]
    assert_rows(store.read_range(start, stop).select("row_key"), expected)


def test_catch_up_is_idempotent(spark, store, tmp_path):
    scan_body = make_scan_body(
        (f"NS0_{millis(0)}_1", [("event:title", "Old")]), ("untouched", None)
    )
    raw_store.restore_from_scan(
        store, make_df(spark, schemas.SCAN_REPLY, [(1, scan_body)])
    )
    messages_df = make_df(
        spark, schemas.MESSAGE, make_messages([change(0), change(1), None])
    )
    rejects_path = str(tmp_path / "rejects")

    first_run_df = raw_store.catch_up(store, messages_df, rejects_path, "night").select(
        "title", "outcome"
    )
    assert_rows(
        first_run_df, [("Page", "updated"), ("Page", "inserted"), (None, "kept")]
    )
    second_run_df = raw_store.catch_up(
        store, messages_df, rejects_path, "night"
    ).select("title", "outcome")
    assert_rows(
        second_run_df, [("Page", "unchanged"), ("Page", "unchanged"), (None, "kept")]
    )
    assert collect_rows(
        files.read_folder(spark, rejects_path, schemas.MESSAGE_REJECT), "reason"
    ) == [("no_value",)]


def test_retention_preserves_data_on_failure_and_frees_space_on_success(
    spark, store, monkeypatch
):
    cutoff = 4 - 2 * DAY
    changes = [
        change(cutoff - 0.001),
        change(cutoff),
        change(title="Typo"),
        change(title="Fixed"),
    ]
    store.upsert(records.to_store_records(make_event_df(spark, changes)))

    def raise_connection_error(*_):
        raise OSError("connection lost")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "move", raise_connection_error)
        raw_store.apply_retention(store)
    assert store.stored_rows().count() == 4

    assert collect_rows(raw_store.apply_retention(store).report) == [
        (0, 4, 1, 1, 2, cutoff)
    ]
    assert_rows(
        spark.read.parquet(*map(str, list_parquet_files(store.path))).select("title"),
        [("Page",), ("Fixed",)],
    )
    assert collect_rows(raw_store.apply_retention(store).report) == [
        (0, 2, 0, 0, 2, cutoff)
    ]


def test_bulk_load_scans_source_once_and_retention_prunes_expired_partitions(
    spark, store, tmp_path
):
    changes = [change(-10 * DAY, id=event_id) for event_id in range(2_000)] + [
        change(0),
        change(timestamp=10**13),
    ]
    events_df = spark.read.parquet(
        add_file(tmp_path / "events", schemas.DELIVERED_EVENT, make_deliveries(changes))
    )
    assert rows_read(spark, lambda: raw_store.bulk_load(store, events_df)) == len(
        changes
    )
    assert rows_read(
        spark, lambda: raw_store.apply_retention(store).report.collect()
    ) < 1.1 * len(changes)
    assert store.read().count() == 2


def test_backfill_overwrites_only_day_partitions_with_events(spark, tmp_path):
    daily_table = counts_archive.DailyCountsTable(spark, str(tmp_path / "counts"))
    archive_df = make_df(
        spark,
        schemas.WINDOW_COUNT,
        [*[make_window_count(-30, 0, 9)] * 2, make_window_count(600, 1, 9)],
    )
    daily_table.create(archive_df)
    previous_day_files = list_parquet_files(tmp_path / "counts" / "day=2025-03-03")
    for _ in range(2):
        daily_table.backfill(make_event_df(spark, [change(10), change(10)]))
        daily_table.create(archive_df)
    assert_rows(
        daily_table.read().drop("day"),
        [*[(-30, 30, 0, 9, False)] * 2, (0, 60, 0, 2, True)],
    )
    assert previous_day_files and previous_day_files < list_parquet_files(tmp_path)


def test_compaction_is_not_published_on_row_count_mismatch(
    spark, tmp_path, monkeypatch
):
    counts = [
        make_window_count(0, None, 3),
        make_window_count(0, None, 5),
        make_window_count(30, 1, 1),
    ]
    archive_df = make_df(spark, schemas.WINDOW_COUNT, counts)
    expected = [(0, 60, None, 5, 2, True), (30, 90, 1, 1, 1, False)]
    assert_rows(counts_archive.compact(archive_df, str(tmp_path)), expected)
    assert len(list_parquet_files(tmp_path)) == 1

    original_collapse_copies = history.collapse_copies
    monkeypatch.setattr(
        history, "collapse_copies", lambda df: original_collapse_copies(df.dropna())
    )
    with pytest.raises(counts_archive.RowCountMismatchError):
        counts_archive.compact(archive_df, str(tmp_path))
    assert_rows(
        VersionedTable(
            spark, str(tmp_path), counts_archive.COMPACTED_COUNT_SCHEMA
        ).read(),
        expected,
    )


def test_offender_history_merge_is_idempotent(spark, tmp_path):
    offenders = OffenderHistory(spark, str(tmp_path))
    offenders.add_past(
        make_df(
            spark,
            schemas.BURST_FLAG,
            [
                make_flag("ann", 0, 9),
                make_flag("ben", 0),
                make_flag("cy", 0, 99, False),
            ],
        )
    )
    for _ in range(2):
        offenders.add_new(
            make_df(
                spark,
                schemas.BURST_FLAG,
                [make_flag("ann", 0, 7), make_flag("cy", 60), make_flag(None, 60)],
            )
        )
    assert_rows(
        offenders.summary(),
        [
            ("ann", 9, 1, 0, 0, "returning"),
            ("ben", 6, 1, 0, 0, "past"),
            ("cy", 6, 1, 60, 60, "new"),
        ],
    )
