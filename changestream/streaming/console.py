"""Console output for monitoring streaming queries."""

import threading
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changestream.functions.numbers import total
from changestream.operators.live import EVENT_TIME_SHIFT_MILLIS
from changestream.streaming.group import StreamGroup
from changestream.streaming.tuning import Tuning
from changestream.workspace import cached

MAX_DISPLAY_ROWS = 20

# Prevents concurrent queries from interleaving their headings and tables.
_PRINT_LOCK = threading.Lock()


@dataclass
class ConsoleOutput:
    """A sink that prints each batch's first rows and keeps running totals of rows and the ``summed`` column.

    Spark's built-in console sink would collect the entire batch on the driver just to print a few rows.
    """

    streams: StreamGroup
    name: str
    summed: str
    truncate: bool = False
    emitted_rows: int = 0
    emitted_events: int = 0

    def start(self, df: DataFrame, tuning: Tuning = Tuning.NONE) -> "ConsoleOutput":
        """Start the query that prints ``df``."""
        self.streams.for_each_batch(self.name, df, self._print, tuning=tuning)
        return self

    def rows_read(self) -> int:
        """Return the input row count of this run's recent batches. Spark retains the last 100 by default."""
        return sum(
            progress.numInputRows
            for progress in self.streams.queries[self.name].recentProgress
        )

    def closed_until(self) -> int | None:
        """Return the event-time watermark in epoch milliseconds, or ``None`` before the first event."""
        progress = self.streams.queries[self.name].lastProgress
        watermark = progress and progress.eventTime.get("watermark")
        shifted_millis = (
            int(np.datetime64(watermark.strip("+Z"), "ms").astype(np.int64))
            if watermark
            else 0
        )
        return shifted_millis - EVENT_TIME_SHIFT_MILLIS if shifted_millis else None

    def _print(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            row_count, event_count = batch_df.agg(
                F.count("*"), total(self.summed)
            ).first()
            with _PRINT_LOCK:
                print(f"{self.name}, batch {batch_id}: {row_count} rows")
                batch_df.show(MAX_DISPLAY_ROWS, self.truncate)
        self.emitted_rows += row_count
        self.emitted_events += event_count
