"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from changestream import schemas
from changestream.functions.clock import HOUR, MINUTE
from changestream.jobs import counts_archive, raw_store, warehouse
from changestream.jobs.offenders import OffenderHistory
from changestream.operators import counts, reports
from changestream.operators.messages import (
    MILLIS_PER_EPOCH_UNIT,
    encode_events,
    filter_timed_events,
)
from changestream.operators.records import RECORD_COLUMNS
from changestream.plans.index import discover_queries
from changestream.session import build_session
from changestream.sources import files
from changestream.sources.catalog import Database
from changestream.sources.feed import CAPTURE_FORMATS, stream_feed
from changestream.sources.labels import read_labels
from changestream.sources.stores import RawStore, counts_store
from changestream.sources.tables import register_views
from changestream.sources.topic import Topic, open_topic
from changestream.streaming import followups, ingest, late_data, processor, views
from changestream.streaming.dashboard import REFRESH_SECONDS, Dashboard
from changestream.streaming.end_to_end import run_report_pipeline
from changestream.streaming.group import StreamGroup

Arguments = argparse.Namespace

_FOLDER_SINK_VIEWS = {
    "distinct-events": views.deduplicate,
    "sessions": views.cut_sessions,
    "hourly-peaks": views.roll_up_hours,
    "followups": followups.match_followups,
    "top-pages": views.rank_pages,
    "active-users": views.count_active_users,
    "late-data": late_data.count_with_ledger,
}

_DEFAULT_RULES = processor.DEFAULT_CONFIG


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


_KEY_VALUE_KWARGS = {
    "action": "append",
    "default": [],
    "type": _pair,
    "metavar": "KEY=VALUE",
}

_OPTIONS = {
    "name": {"help": "a query shown by 'list'"},
    "statement": {"help": "Spark SQL over the tables of the data folder"},
    "view": {"choices": list(_FOLDER_SINK_VIEWS)},
    "--conf": {**_KEY_VALUE_KWARGS, "help": "a Spark setting; may be repeated"},
    "--data": {"required": True, "help": "folder of <table>.parquet inputs"},
    "--feed": {"required": True, "help": "file or folder of captured feed lines"},
    "--feed-format": {"choices": CAPTURE_FORMATS, "default": "parquet"},
    "--topic": {
        "required": True,
        "help": "kafka://host:port/topic, or a folder standing in for a topic",
    },
    "--topic-option": {
        **_KEY_VALUE_KWARGS,
        "help": "such as maxOffsetsPerTrigger or maxBytesPerTrigger; may be repeated",
    },
    "--start": {
        "choices": ("earliest", "latest"),
        "help": "where a new consumer begins",
    },
    "--epoch-unit": {"choices": list(MILLIS_PER_EPOCH_UNIT), "default": "ms"},
    "--events": {"required": True, "help": "Parquet of delivered events"},
    "--scans": {"required": True, "help": "Parquet of a store's scan replies"},
    "--counts": {"required": True, "help": "Parquet of window counts"},
    "--flags": {"required": True, "help": "Parquet of burst flags"},
    "--labels": {"required": True, "help": "CSV of the namespace lookup"},
    "--panel-labels": {
        "help": "CSV of the namespace lookup; without it, namespaces are shown by number"
    },
    "--store": {"required": True, "help": "folder of the raw store"},
    "--rejects": {"required": True, "help": "folder for unreadable input"},
    "--output": {"required": True, "help": "folder that the job keeps its result in"},
    "--save": {
        "help": "write the result to this new Parquet folder instead of showing its first rows"
    },
    "--flat-copy": {
        "help": "folder for a flat copy, needed if the window bounds are nested"
    },
    "--database": {"default": "changestream"},
    "--database-location": {"help": "where a new database keeps its managed tables"},
    "--checkpoint": {"required": True, "help": "shared folder for this job's progress"},
    "--follow": {
        "action": "store_true",
        "help": "keep running once the backlog is drained",
    },
    "--unplaced": {
        "help": "folder for events that no window can hold; by default beside the progress"
    },
    "--console": {"action": "store_true", "help": "also print each batch"},
    "--window": {"default": _DEFAULT_RULES.window},
    "--slide": {"default": _DEFAULT_RULES.slide},
    "--lateness": {"default": _DEFAULT_RULES.lateness},
    "--threshold": {
        "type": int,
        "default": _DEFAULT_RULES.threshold,
        "help": "more events than this are a burst",
    },
    "--quiet-minutes": {"type": int, "default": 10},
    "--refresh-seconds": {"type": float, "default": REFRESH_SECONDS},
    "--keep-hours": {"type": int, "default": raw_store.RETENTION_MILLIS // HOUR},
    "--from-key": {"required": True, "help": "first row key, included"},
    "--to-key": {"required": True, "help": "last row key, excluded"},
}
_STREAM_OPTIONS = ("--checkpoint", "--follow", "--unplaced")
_TOPIC_OPTIONS = ("--topic", "--topic-option")
_CONSUMER_OPTIONS = (*_TOPIC_OPTIONS, "--start", *_STREAM_OPTIONS)
_WINDOW_OPTIONS = ("--window", "--slide", "--lateness", "--threshold", "--epoch-unit")
_DATABASE_OPTIONS = ("--database", "--database-location")

_COMMANDS: list[
    tuple[Callable[[SparkSession, Arguments], DataFrame | None], tuple[str, ...]]
] = []


def _command(*options: str):
    """Register a function as a subcommand of the same name. Any DataFrame it returns is shown or saved."""

    def register(handler):
        _COMMANDS.append((handler, options))
        return handler

    return register


@_command("name", "--data", "--save")
def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query on a data directory."""
    queries = discover_queries()
    if args.name not in queries:
        raise SystemExit(
            f"There is no query named {args.name!r}; 'changestream list' shows them all."
        )
    return queries[args.name](spark, args.data)


@_command("statement", "--data", "--save")
def sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a SQL statement on a data directory."""
    register_views(spark, args.data)
    return spark.sql(args.statement)


@_command("--feed", "--feed-format", *_TOPIC_OPTIONS, "--rejects", *_STREAM_OPTIONS)
def publish_feed(spark: SparkSession, args: Arguments) -> None:
    """Publish a captured feed to the topic."""
    with _create_stream_group(spark, args) as streams:
        lines = stream_feed(spark, args.feed, args.feed_format)
        ingest.publish_feed(streams, lines, _topic_from_args(args), args.rejects)


@_command("--events", *_TOPIC_OPTIONS)
def publish_events(spark: SparkSession, args: Arguments) -> None:
    """Replay stored events onto the topic."""
    _topic_from_args(args).publish(
        encode_events(_read_events(spark, args)), batch=uuid.uuid4().hex
    )


@_command(*_CONSUMER_OPTIONS, "--output")
def tail(spark: SparkSession, args: Arguments) -> None:
    """Copy the topic's messages to a directory as text."""
    with _create_stream_group(spark, args) as streams:
        ingest.tail_topic(streams, _topic_from_args(args), args.output)


@_command(*_CONSUMER_OPTIONS, "--counts", "--flags", *_WINDOW_OPTIONS, "--console")
def process(spark: SparkSession, args: Arguments) -> None:
    """Stream namespace counts and burst flags from the topic."""
    with _create_stream_group(spark, args) as streams:
        processor.process_topic(
            streams,
            _topic_from_args(args),
            args.counts,
            args.flags,
            _rules_from_args(args),
            args.console,
        )


@_command(*_CONSUMER_OPTIONS, "--counts", *_WINDOW_OPTIONS, "--console")
def count_namespaces(spark: SparkSession, args: Arguments) -> None:
    """Stream only the namespace counts."""
    with _create_stream_group(spark, args) as streams:
        processor.process_topic(
            streams,
            _topic_from_args(args),
            args.counts,
            None,
            _rules_from_args(args),
            args.console,
        )


@_command(*_CONSUMER_OPTIONS, "--flags", *_WINDOW_OPTIONS, "--console")
def flag_bursts(spark: SparkSession, args: Arguments) -> None:
    """Stream only the burst flags."""
    with _create_stream_group(spark, args) as streams:
        processor.process_topic(
            streams,
            _topic_from_args(args),
            None,
            args.flags,
            _rules_from_args(args),
            args.console,
        )


@_command(*_CONSUMER_OPTIONS, *_WINDOW_OPTIONS)
def monitor(spark: SparkSession, args: Arguments) -> None:
    """Print namespace counts and burst flags from the topic without storing them."""
    with _create_stream_group(spark, args) as streams:
        processor.monitor_topic(streams, _topic_from_args(args), _rules_from_args(args))


@_command("--flags", "--output", "--quiet-minutes", *_STREAM_OPTIONS)
def alert(spark: SparkSession, args: Arguments) -> None:
    """Generate an alert log from a directory of streamed burst flags."""
    with _create_stream_group(spark, args) as streams:
        processor.alert_on_bursts(
            streams, args.flags, args.output, args.quiet_minutes * MINUTE
        )


@_command(*_CONSUMER_OPTIONS, "--store", "--rejects")
def archive(spark: SparkSession, args: Arguments) -> None:
    """Stream the topic into the raw store."""
    with _create_stream_group(spark, args) as streams:
        ingest.archive_topic(
            streams, _topic_from_args(args), RawStore(spark, args.store), args.rejects
        )


@_command(*_CONSUMER_OPTIONS, "--counts", "--output", *_WINDOW_OPTIONS)
def upsert_counts(spark: SparkSession, args: Arguments) -> None:
    """Stream finalized counts into a counts store, seeding it from the archive if it is new."""
    store = counts_store(spark, args.output)
    counts_archive.seed_store(store, warehouse.read_aggregate(spark, args.counts))
    with _create_stream_group(spark, args) as streams:
        events = processor.stream_topic_events(
            streams, _topic_from_args(args), _rules_from_args(args)
        )
        processor.upsert_counts(streams, events, store, _rules_from_args(args))


@_command(
    *_CONSUMER_OPTIONS,
    "--output",
    *_WINDOW_OPTIONS,
    "--panel-labels",
    "--refresh-seconds",
)
def dashboard(spark: SparkSession, args: Arguments) -> DataFrame:
    """Stream the topic into both stores and refresh the dashboard's stats, chart, rate line and feed."""
    live_dashboard = Dashboard(
        spark,
        args.output,
        read_labels(spark, args.panel_labels) if args.panel_labels else None,
    )
    with _create_stream_group(spark, args) as streams:
        live_dashboard.run(
            streams,
            _topic_from_args(args),
            _rules_from_args(args),
            args.refresh_seconds,
        )
    return live_dashboard.stats.read()


@_command("view", "--events", "--output", *_STREAM_OPTIONS)
def stream_view(spark: SparkSession, args: Arguments) -> None:
    """Stream a directory of events into one of the append-only views."""
    with _create_stream_group(spark, args) as streams:
        _FOLDER_SINK_VIEWS[args.view](
            streams, _read_event_stream(spark, args), args.output
        )


@_command("--events", "--output", *_STREAM_OPTIONS)
def track_pages(spark: SparkSession, args: Arguments) -> None:
    """Stream a directory of events into the page state table."""
    with _create_stream_group(spark, args) as streams:
        views.track_pages(
            streams,
            _read_event_stream(spark, args),
            views.open_page_state_table(spark, args.output),
        )


@_command("--events", "--labels", "--output", *_STREAM_OPTIONS)
def track_bot_share(spark: SparkSession, args: Arguments) -> None:
    """Stream a directory of events into the hourly bot share table."""
    table = views.open_bot_share_table(spark, args.output)
    with _create_stream_group(spark, args) as streams:
        views.track_bot_share(
            streams,
            _read_event_stream(spark, args),
            read_labels(spark, args.labels),
            table,
        )


@_command(
    "--feed",
    "--feed-format",
    "--labels",
    "--output",
    *_DATABASE_OPTIONS,
    *_WINDOW_OPTIONS,
)
def end_to_end(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the full pipeline from a captured feed to the ranked activity report."""
    lines = stream_feed(spark, args.feed, args.feed_format)
    labels = read_labels(spark, args.labels)
    report = run_report_pipeline(
        lines,
        labels,
        args.output,
        _database_from_args(spark, args),
        _rules_from_args(args),
    )
    return report.orderBy(*reports.report_order())


@_command("--counts", "--flat-copy", *_DATABASE_OPTIONS, "--save")
def top_namespaces(spark: SparkSession, args: Arguments) -> DataFrame:
    """Register the counts as an external table and report the most active namespaces."""
    return reports.top_namespaces(
        warehouse.register_counts_table(
            _database_from_args(spark, args), args.counts, args.flat_copy
        )
    )


@_command("--flags", "--flat-copy", *_DATABASE_OPTIONS, "--save")
def recent_anomalies(spark: SparkSession, args: Arguments) -> DataFrame:
    """Register the flags as an external table and list the most recent anomalies."""
    return reports.recent_anomalies(
        warehouse.register_flags_table(
            _database_from_args(spark, args), args.flags, args.flat_copy
        )
    )


@_command("--counts", "--labels", *_DATABASE_OPTIONS)
def enrich_activity(spark: SparkSession, args: Arguments) -> None:
    """Save the labelled and ranked counts as a managed table."""
    window_counts = warehouse.read_aggregate(spark, args.counts)
    labels = read_labels(spark, args.labels)
    warehouse.save_activity_report(
        _database_from_args(spark, args), window_counts, labels, preview=30
    )


@_command("--flags", *_DATABASE_OPTIONS)
def summarize_anomalies(spark: SparkSession, args: Arguments) -> None:
    """Save the top offenders as a managed table."""
    flags = warehouse.read_aggregate(spark, args.flags)
    warehouse.save_offender_report(_database_from_args(spark, args), flags, preview=20)


@_command("--counts", "--events", "--output")
def backfill_counts(spark: SparkSession, args: Arguments) -> None:
    """Backfill the daily counts table for days with events, seeding it from the archive if it is new."""
    table = counts_archive.DailyCountsTable(spark, args.output)
    table.create(warehouse.read_aggregate(spark, args.counts))
    table.backfill(_read_events(spark, args))


@_command("--counts", "--output")
def compact_counts(spark: SparkSession, args: Arguments) -> None:
    """Deduplicate replayed rows and publish the compacted counts."""
    counts_archive.compact(warehouse.read_aggregate(spark, args.counts), args.output)


@_command("--flags", "--events", "--output", "--save")
def merge_offenders(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge archived flags and bursts detected in the events into the offender history."""
    history = OffenderHistory(spark, args.output)
    history.add_past(warehouse.read_aggregate(spark, args.flags))
    history.add_new(counts.burst_flags(filter_timed_events(_read_events(spark, args))))
    return history.summary()


@_command("--events", "--store")
def load_store(spark: SparkSession, args: Arguments) -> None:
    """Bulk load stored events into the raw store, replacing its contents."""
    raw_store.bulk_load(RawStore(spark, args.store), _read_events(spark, args))


@_command("--events", "--output")
def export_documents(spark: SparkSession, args: Arguments) -> None:
    """Export stored events as row documents for a wide-column store."""
    raw_store.export_documents(_read_events(spark, args), args.output)


@_command("--scans", "--store")
def restore_store(spark: SparkSession, args: Arguments) -> None:
    """Upsert rows from scan responses into the raw store."""
    raw_store.restore_from_scan(
        RawStore(spark, args.store),
        spark.read.schema(schemas.SCAN_REPLY).parquet(args.scans),
    )


@_command(*_TOPIC_OPTIONS, "--store", "--rejects", "--save")
def catch_up_store(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge all topic messages into the raw store and count rows by merge outcome."""
    messages = _topic_from_args(args).read(spark)
    merged = raw_store.catch_up(
        RawStore(spark, args.store), messages, args.rejects, batch=uuid.uuid4().hex
    )
    return merged.groupBy("outcome").count()


@_command("--store", "--from-key", "--to-key", "--save")
def scan_store(spark: SparkSession, args: Arguments) -> DataFrame:
    """Read a key range from the raw store."""
    return (
        RawStore(spark, args.store)
        .read_range(args.from_key, args.to_key)
        .select(*RECORD_COLUMNS)
    )


@_command("--store", "--keep-hours", "--save")
def expire_store(spark: SparkSession, args: Arguments) -> DataFrame:
    """Remove expired and overwritten rows from the raw store and list orphaned directories."""
    report, orphaned_dirs = raw_store.apply_retention(
        RawStore(spark, args.store), args.keep_hours * HOUR
    )
    for directory in orphaned_dirs:
        print(f"No longer in use: {directory}")
    return report


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="changestream", description="Analytics for a feed of change events."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="Show the named queries.").set_defaults(
        handler=None
    )
    for handler, options in _COMMANDS:
        help_text = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=help_text, description=help_text
        )
        subparser.set_defaults(handler=handler, save=None, start=None)
        for option in (*options, "--conf"):
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    if args.handler is None:
        for name, query_fn in discover_queries().items():
            print(f"{name:28} {inspect.getdoc(query_fn).splitlines()[0]}")
        return
    result = args.handler(build_session(settings=dict(args.conf)), args)
    if result is None:
        return
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(30, truncate=60)


def _create_stream_group(spark: SparkSession, args: Arguments) -> StreamGroup:
    return StreamGroup(spark, args.checkpoint, args.follow, args.unplaced)


def _topic_from_args(args: Arguments) -> Topic:
    return open_topic(
        args.topic,
        None if args.start is None else args.start == "latest",
        dict(args.topic_option),
    )


def _rules_from_args(args: Arguments) -> processor.Rules:
    return processor.Rules(
        args.window, args.slide, args.lateness, args.threshold, args.epoch_unit
    )


def _database_from_args(spark: SparkSession, args: Arguments) -> Database:
    return Database(spark, args.database, args.database_location)


def _read_events(spark: SparkSession, args: Arguments) -> DataFrame:
    return spark.read.schema(schemas.DELIVERED_EVENT).parquet(args.events)


def _read_event_stream(spark: SparkSession, args: Arguments) -> DataFrame:
    return files.stream_folder(spark, args.events, schemas.DELIVERED_EVENT)
