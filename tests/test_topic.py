"""Tests for ingesting events from the feed into the topic and then storage. Corrupt lines are synthetic."""

import os

import pytest

from changestream import schemas
from changestream.operators.records import RECORD_COLUMNS
from changestream.plans.stores.queries import stream_raw_archive
from changestream.sources import files
from changestream.sources.feed import stream_feed
from changestream.sources.stores import RawStore
from changestream.sources.topic import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from changestream.streaming import ingest
from tests.builders import (
    add_file,
    assert_rows,
    at,
    make_feed_lines,
    change,
    make_df,
    make_messages,
    collect_rows,
)


def test_open_topic_resolves_uri_to_kafka_or_folder_topic():
    assert open_topic("kafka://one:9092,two:9092/changes").subscription() == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "changes",
        "startingOffsets": "latest",
    }
    assert open_topic("kafka://one:9092/changes", from_latest=False) == KafkaTopic(
        "one:9092", "changes", False
    )
    assert open_topic("hdfs:///changes") == FolderTopic(
        "hdfs:///changes", from_latest=False
    )
    with pytest.raises(ValueError):
        open_topic("kafka://one:9092")


def test_messages_map_to_and_from_kafka_records(spark):
    sent_df = to_kafka_records(
        make_df(spark, schemas.MESSAGE, make_messages([b"{}"], first_offset=7))
    )
    assert collect_rows(sent_df) == [(b"{}", [{"key": "source_id", "value": b"7"}])]

    kafka_schema = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"
    received_df = from_kafka_records(
        make_df(spark, kafka_schema, [(None, b"{}", "changes", 2, 7, at(5))])
    )
    assert received_df.dtypes == files.create_empty_df(spark, schemas.MESSAGE).dtypes
    assert collect_rows(received_df) == [(2, 7, 5, b"{}")]


def test_empty_batch_writes_no_parquet_files(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    topic.publish(make_df(spark, schemas.MESSAGE, []), "quiet")
    assert topic.read(spark).isEmpty() and not list(tmp_path.rglob("*.parquet"))


def test_text_capture_is_published_line_by_line(spark, job):
    job.inbox.mkdir()
    (job.inbox / "capture.txt").write_bytes(
        b':ok\n\ndata: {"a":1}\r\ndata: {"a":\ndata: 1}\ndata: {"a":"\xff"}\n'
    )
    topic = FolderTopic(job.output)
    with job.streams() as streams:
        ingest.publish_feed(
            streams, stream_feed(spark, str(job.inbox), "text"), topic, job.rejects
        )
    assert collect_rows(topic.read(spark), "value") == [(b'{"a":1}',)]
    assert (
        collect_rows(
            files.read_folder(spark, job.rejects, schemas.FEED_REJECT), "reason"
        )
        == [("malformed",)] * 3
    )


def test_publisher_writes_each_line_exactly_once_after_crash(spark, job):
    topic = FolderTopic(job.output)
    for first_id in (0, 10):
        add_file(
            job.inbox,
            schemas.FEED_LINE,
            make_feed_lines(["data: {}", "data: 42"], first_id),
        )
        with job.streams() as streams:
            ingest.publish_feed(
                streams, stream_feed(spark, str(job.inbox)), topic, job.rejects
            )
        job.lose_last_commit()
    assert_rows(topic.read(spark).select("msg_offset"), [(0,), (10,)])
    assert_rows(
        files.read_folder(spark, job.rejects, schemas.FEED_REJECT).select("line_id"),
        [(1,), (11,)],
    )


@pytest.mark.parametrize("clock_step", [1, 0, -1000])
def test_only_new_consumer_skips_backlog(job, clock_step):
    topic = FolderTopic(str(job.inbox), from_latest=True)
    for offset, value in enumerate([b"long before", b"before", b"after", b"\xff"]):
        batch_dir = job.inbox / f"batch {offset}"
        add_file(batch_dir, schemas.MESSAGE, make_messages([value], offset))
        mtime = at(offset * clock_step).timestamp()
        os.utime(next(batch_dir.iterdir()), (mtime, mtime))
        if offset > 0:
            with job.streams() as streams:
                output = ingest.tail_topic(streams, topic, job.output)
    assert_rows(
        output.read().select("msg_offset", "message"), [(2, "after"), (3, None)]
    )


def test_file_written_before_but_published_after_subscription_is_consumed_once(
    job, tmp_path
):
    add_file(tmp_path / "slow", schemas.MESSAGE, make_messages([b"slow"], 7))
    topic = FolderTopic(job.publish([b"backlog"]).path, from_latest=True)
    with job.streams(follow=True) as streams:
        output = ingest.tail_topic(streams, topic, job.output)
        (tmp_path / "slow").rename(job.inbox / "slow")
        streams.catch_up_and_stop()
    assert collect_rows(output.read(), "message") == [("slow",)]
    job.lose_last_commit()
    with job.streams() as streams:
        ingest.tail_topic(streams, topic, job.output)
    assert collect_rows(output.read(), "message") == [("slow",)]


def test_archive_keeps_latest_arrival_regardless_of_batch_order(spark, job):
    store = RawStore(spark, job.output)
    for first_offset, title in [(10, "Fixed"), (0, "Typo")]:
        add_file(
            job.inbox,
            schemas.MESSAGE,
            make_messages([change(title=title), b"42"], first_offset),
        )
        with job.streams() as streams:
            ingest.archive_topic(
                streams, FolderTopic(str(job.inbox)), store, job.rejects
            )
        job.lose_last_commit()
    assert collect_rows(store.read(), "title") == [("Fixed",)]
    assert_rows(
        files.read_folder(spark, job.rejects, schemas.MESSAGE_REJECT).select(
            "msg_offset"
        ),
        [(1,), (11,)],
    )


def test_archive_is_independent_of_micro_batch_boundaries(spark, job, odd_tables):
    topic = open_topic(
        str(odd_tables / "topic_messages.parquet"), options={"maxFilesPerTrigger": "1"}
    )
    store = RawStore(spark, job.output)
    with job.streams() as streams:
        ingest.archive_topic(streams, topic, store, job.rejects)
    assert store.version() == 2
    assert_rows(
        store.read().select(*RECORD_COLUMNS),
        collect_rows(stream_raw_archive(spark, str(odd_tables))),
    )
