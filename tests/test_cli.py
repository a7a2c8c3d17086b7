"""CLI integration tests in which each job reads the output of an upstream job."""

import json
import shlex
import uuid

import pytest

from changestream import schemas
from changestream.cli import main
from changestream.plans.index import discover_queries
from changestream.streaming import views
from tests.builders import (
    add_file,
    assert_rows,
    make_burst,
    change,
    make_deliveries,
    collect_rows,
    make_scan_body,
)

CHANGES = [*make_burst(30), change(120, user="ben", namespace=1)]


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Run a CLI command, expanding ``@name`` to a path under ``tmp_path``, and return its stdout."""
    (tmp_path / "feed.txt").write_text(
        "".join(f"data: {json.dumps(edit)}\n\n" for edit in CHANGES)
    )
    (tmp_path / "labels.csv").write_text(
        "namespace,label,description,type\n0,Main,Articles,content\n"
    )
    add_file(tmp_path / "events", schemas.DELIVERED_EVENT, make_deliveries(CHANGES))

    def run_command(command):
        main([arg.replace("@", f"{tmp_path}/") for arg in shlex.split(command)])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def written(spark, tmp_path):
    return lambda name, *columns: spark.read.parquet(str(tmp_path / name)).select(
        *columns
    )


@pytest.fixture
def database():
    return f"--database cli_{uuid.uuid4().hex} --database-location @warehouse"


def test_lists_and_runs_queries_by_name(run, written, odd_tables):
    assert [line.split()[0] for line in run("list").splitlines()] == list(
        discover_queries()
    )
    run(f"query burst_threshold_sweep --data {odd_tables} --save @sweep")
    assert written("sweep", "threshold").count() == 15
    with pytest.raises(SystemExit, match="no query named"):
        run(f"query unknown --data {odd_tables}")


def test_sql_resolves_tables_by_name(run, odd_tables):
    assert "Talk" in run(
        f"sql 'SELECT label FROM namespace_labels WHERE namespace = 1' --data {odd_tables}"
    )


def test_conf_options_are_passed_to_spark_session(spark, run, monkeypatch):
    captured_conf = {}
    monkeypatch.setattr(
        "changestream.cli.build_session",
        lambda settings: captured_conf.update(settings) or spark,
    )
    run(
        "sql 'SELECT 1' --data @none --conf spark.master=yarn --conf spark.executor.extraJavaOptions=-Da=b"
    )
    assert captured_conf == {
        "spark.master": "yarn",
        "spark.executor.extraJavaOptions": "-Da=b",
    }
    with pytest.raises(SystemExit):
        run("sql 'SELECT 1' --data @none --conf spark.master")


def test_pipeline_runs_stage_by_stage(run, written, database):
    run(
        "publish-feed --feed @feed.txt --feed-format text --topic @topic --rejects @rejects --checkpoint @publisher"
    )
    run(
        "process --topic @topic --counts @counts --flags @flags --checkpoint @processor"
    )
    run("alert --flags @flags --output @alerts --checkpoint @alerter")
    assert collect_rows(written("alerts", "user", "alert_no")) == [("ann", 1)]

    run(f"top-namespaces --counts @counts {database} --save @top")
    assert collect_rows(written("top", "*")) == [(0, 6)]
    assert "ann" in run(f"recent-anomalies --flags @flags {database}")
    assert "ann" in run(f"summarize-anomalies --flags @flags {database}")
    assert "Articles" in run(
        f"enrich-activity --counts @counts --labels @labels.csv {database}"
    )
    assert "returning" in run(
        "merge-offenders --flags @flags --events @events --output @offenders"
    )

    run("compact-counts --counts @counts --output @compacted")
    assert collect_rows(written("compacted", "change_count", "copies")) == [(6, 1)]
    run("backfill-counts --counts @counts --events @events --output @daily")
    assert_rows(
        written("daily", "window_start", "change_count"),
        [(0, 6), (30, 6), (90, 1), (120, 1)],
    )


def test_pipeline_runs_end_to_end(run, database):
    stdout = run(
        f"end-to-end --feed @feed.txt --feed-format text --labels @labels.csv --output @flow {database}"
    )
    assert "Main" in stdout


def test_consumers_process_replayed_events(run, written):
    run("publish-events --events @events --topic @topic")
    run("tail --topic @topic --output @tail --checkpoint @tailer")
    assert written("tail", "message").count() == len(CHANGES)
    run(
        "count-namespaces --topic @topic --counts @counts --slide '1 minute' --checkpoint @counter"
    )
    assert collect_rows(written("counts", "window_start", "change_count")) == [(0, 6)]
    run(
        "flag-bursts --topic @topic --flags @flags --window '3 seconds' --threshold 2 --checkpoint @flagger"
    )
    assert_rows(written("flags", "window_start", "user_edit_count"), [(30, 3), (33, 3)])
    run(
        "upsert-counts --topic @topic --counts @counts --output @keyed --checkpoint @upserter"
    )
    assert_rows(
        written("keyed", "change_count", "origin"), [(6, "archive"), (6, "stream")]
    )
    stdout = run(
        "dashboard --topic @topic --output @board --panel-labels @labels.csv --checkpoint @refresher"
    )
    assert "total_events" in stdout and collect_rows(
        written("board/chart", "label")
    ) == [("Main",)]
    assert "ann" in run("monitor --topic @topic --checkpoint @monitor")


def test_raw_store_lifecycle(run, written, tmp_path):
    add_file(
        tmp_path / "scans",
        schemas.SCAN_REPLY,
        [(1, make_scan_body(("NS1_1000_9", [("event:user", "cy")])))],
    )
    run("load-store --events @events --store @store")
    run("restore-store --scans @scans --store @store")
    run("publish-events --events @events --topic @topic")
    run(
        "archive --topic @topic --store @store --rejects @rejects --checkpoint @archiver"
    )
    run(
        "catch-up-store --topic @topic --store @store --rejects @rejects --save @outcomes"
    )
    assert_rows(written("outcomes", "*"), [("unchanged", len(CHANGES)), ("kept", 1)])
    assert "No longer in use" in run("expire-store --store @store")
    run("scan-store --store @store --from-key NS1_ --to-key NS1_9 --save @range")
    assert collect_rows(written("range", "user")) == [("ben",)]


def test_exports_events_as_json_lines(run, tmp_path):
    run("export-documents --events @events --output @documents")
    lines = [
        line
        for part in (tmp_path / "documents").glob("part-*")
        for line in part.read_text().splitlines()
    ]
    assert [len(json.loads(line)["Row"][0]["Cell"]) for line in lines] == [7] * len(
        CHANGES
    )


def test_builds_streaming_views_from_event_directory(spark, run, written, tmp_path):
    run(
        "stream-view distinct-events --events @events --output @distinct --checkpoint @views"
    )
    assert written("distinct", "user").count() == len(CHANGES)
    run("track-pages --events @events --output @pages --checkpoint @views")
    assert_rows(
        views.open_page_state_table(spark, f"{tmp_path}/pages")
        .read()
        .select("last_user"),
        [("ann",), ("ben",)],
    )
    run(
        "track-bot-share --events @events --labels @labels.csv --output @shares --checkpoint @views"
    )
    assert_rows(
        views.open_bot_share_table(spark, f"{tmp_path}/shares").read().select("label"),
        [("Main",), ("NS:1",)],
    )
