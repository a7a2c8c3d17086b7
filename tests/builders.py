"""Helpers for building test inputs and inspecting results. Times are expressed in seconds since ``T0``."""

import base64
import json
import uuid
from collections import Counter
from collections import Counter
from collections.abc import Callable, Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from changestream import schemas
from changestream.operators.messages import filter_timed_events

T0 = datetime(2025, 3, 4, tzinfo=timezone.utc)
T0_MILLIS = int(T0.timestamp()) * 1000
HOUR = 3600
DAY = 24 * HOUR


def at(seconds: float) -> datetime:
    return T0 + timedelta(seconds=seconds)


def millis(seconds: float) -> int:
    return T0_MILLIS + round(seconds * 1000)


def change(seconds: float = 0, **fields) -> dict:
    """Build an edit event at the given time, with ``fields`` overriding the defaults."""
    defaults = {
        "id": 1,
        "type": "edit",
        "title": "Page",
        "user": "ann",
        "bot": "false",
        "namespace": 0,
    }
    return {**defaults, "timestamp": millis(seconds), **fields}


def make_burst(start: float, size: int = 6, **fields) -> list[dict]:
    """Build ``size`` change events, one second apart."""
    return [change(start + offset, **fields) for offset in range(size)]


def make_deliveries(changes: Iterable[dict], first_id: int = 1) -> list[dict]:
    """Add sequential arrival ids and arrival times to the change events."""
    return [
        {"arrival_id": n, "arrived_at": at(n), **fields}
        for n, fields in enumerate(changes, first_id)
    ]


def make_messages(
    values: Iterable[dict | bytes | None], first_offset: int = 0
) -> list[tuple]:
    """Build messages for a single partition, serializing dictionary values as JSON."""
    encoded = [
        json.dumps(value).encode() if isinstance(value, dict) else value
        for value in values
    ]
    return [
        (0, offset, at(offset), value)
        for offset, value in enumerate(encoded, first_offset)
    ]


def make_feed_lines(lines: Iterable[str], first_id: int = 0) -> list[tuple]:
    """Build feed line rows for a single connection."""
    return [(n, 1, at(n), line) for n, line in enumerate(lines, first_id)]


def make_window_count(start: float, namespace: int | None, count: int) -> tuple:
    return at(start), at(start + 60), namespace, count


def make_flag(
    user: str | None, start: float, count: int = 6, anomaly: bool | None = True
) -> tuple:
    return user, at(start), at(start + 60), count, anomaly


def b64(text: str) -> str:
    return base64.b64encode(text.encode()).decode()


def make_scan_body(*rows: tuple[str, list[tuple[str, str]] | None]) -> str:
    """Build a scan response body from ``(key, [(column, value), ...])`` rows. A cell list of ``None`` is omitted."""

    def encode_row(key, cells):
        if cells is None:
            return {"key": b64(key)}
        return {
            "key": b64(key),
            "Cell": [
                {"column": b64(column), "$": b64(value)} for column, value in cells
            ],
        }

    return json.dumps({"Row": [encode_row(*row) for row in rows]})


def make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_event_df(spark: SparkSession, changes: Iterable[dict]) -> DataFrame:
    return make_df(spark, schemas.DELIVERED_EVENT, make_deliveries(changes))


def make_timed_event_df(
    spark: SparkSession, changes: Iterable[dict], *required: str
) -> DataFrame:
    return filter_timed_events(make_event_df(spark, changes), *required)


def add_file(folder: Path, schema: str, rows: Iterable[dict | tuple]) -> str:
    """Atomically add a Parquet file to ``folder`` and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    name = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(make_arrow_table(schema, rows), folder / f"_{name}")
    (folder / f"_{name}").rename(folder / name)
    return str(folder)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting timestamps to seconds since ``T0``."""
    table = df.select(*columns or "*").toArrow()
    return [
        tuple(
            (value - T0).total_seconds() if isinstance(value, datetime) else value
            for value in row
        )
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that ``df`` contains exactly the expected rows, ignoring order."""
    assert Counter(collect_rows(df)) == Counter(expected)


def max_partition_share(df: DataFrame, stored: bool = False) -> float:
    """Return the fraction of rows in the largest partition, or in the largest file if ``stored`` is set."""
    partition_col = F.input_file_name() if stored else F.spark_partition_id()
    # Select all columns, otherwise Spark could optimize away the join being measured.
    counts = Counter(row[0] for row in df.select(partition_col, "*").collect())
    return max(counts.values()) / counts.total()


def rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows it read from files, according to Spark's stage metrics."""
    context = spark.sparkContext._jsc.sc()

    def get_next_stage_id() -> int:
        return context.dagScheduler().nextStageId()

    first_stage_id = get_next_stage_id()
    action()
    context.listenerBus().waitUntilEmpty()
    return sum(
        context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in range(first_stage_id, get_next_stage_id())
    )


def read_stored_events(data_dir: Path, *required: str) -> list[dict]:
    """Read the events in ``data_dir`` without Spark, dropping those with a null in any ``required`` field."""
    events = pq.read_table(data_dir / "change_events.parquet").to_pylist()
    return [
        event for event in events if all(event[name] is not None for name in required)
    ]
