"""Manage the lifecycle of a job's streaming queries as a group."""

import math
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from changestream.operators import live
from changestream.sources import files
from changestream.streaming.tuning import Tuning, tuned


@dataclass(frozen=True)
class StreamOutput:
    """The Parquet folder that a stream appends to."""

    stream: DataFrame
    folder: str

    def read(self) -> DataFrame:
        """Read the rows written so far."""
        return files.read_folder(
            self.stream.sparkSession, self.folder, self.stream.schema.toDDL()
        )


class StreamGroup:
    """A job's streaming queries, each with its own checkpoint location under ``checkpoint``.

    Exiting the ``with`` block waits for all queries. If one fails, the others are stopped and its error
    is raised. Queries terminate after processing all available data, unless ``follow`` keeps them running.
    Events with out-of-range timestamps go to ``unplaced_folder``, by default a subfolder of ``checkpoint``.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        follow: bool = False,
        unplaced_folder: str | None = None,
    ) -> None:
        self.spark = spark
        self.checkpoint = checkpoint.rstrip("/")
        self.follow = follow
        self.unplaced_folder = unplaced_folder or f"{self.checkpoint}/unplaced-events"
        self.queries: dict[str, StreamingQuery] = {}

    def __enter__(self) -> "StreamGroup":
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        try:
            if error is None:
                self.wait()
        finally:
            for query in self.queries.values():
                query.stop()

    def progress_folder(self, name: str) -> str:
        """Return the checkpoint location that holds the offsets and state of the query ``name``."""
        return f"{self.checkpoint}/{name}"

    def batch_name(self, name: str, batch_id: int) -> str:
        """Return a batch name that is stable across retries and unique to this query's checkpoint."""
        token = files.get_or_create_marker(
            self.spark,
            f"{self.progress_folder(name)}/token",
            lambda: uuid.uuid4().hex[:12],
        )
        return f"{token}-{batch_id:010d}"

    def to_parquet(
        self, name: str, df: DataFrame, folder: str, tuning: Tuning = Tuning.NONE
    ) -> StreamOutput:
        """Append each finalized row to a Parquet folder exactly once."""
        self._start(
            name, df.writeStream.format("parquet").option("path", folder), tuning
        )
        return StreamOutput(df, folder)

    def record_unplaced(self, events: DataFrame) -> None:
        """Quarantine the out-of-range events that watermarked queries exclude, with reasons. Later calls are no-ops."""
        if "unplaced" not in self.queries:
            self.to_parquet(
                "unplaced", live.find_out_of_range_events(events), self.unplaced_folder
            )

    def for_each_batch(
        self,
        name: str,
        df: DataFrame,
        process_batch: Callable[[DataFrame, int], object],
        mode: str = "append",
        tuning: Tuning = Tuning.NONE,
    ) -> None:
        """Call ``process_batch`` with each micro-batch and its ID. The last batch may be retried after a failure."""
        self._start(
            name, df.writeStream.outputMode(mode).foreachBatch(process_batch), tuning
        )

    def append_batches(
        self,
        name: str,
        df: DataFrame,
        folder: str,
        transform: Callable[[DataFrame], DataFrame],
        tuning: Tuning,
    ) -> StreamOutput:
        """Like :meth:`to_parquet`, but apply a batch-only ``transform`` to each micro-batch before writing."""

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not files.append_once(
                transform(batch_df), folder, self.batch_name(name, batch_id)
            ):
                # A retried batch must still be evaluated, or its state is not committed.
                batch_df.write.format("noop").mode("append").save()

        self.for_each_batch(name, df, append_batch, tuning=tuning)
        return StreamOutput(transform(df), folder)

    def settle(self) -> None:
        """Wait for the queries started so far to finish, so downstream queries see their complete output.

        With ``follow``, this is a no-op and the stages run concurrently.
        """
        if not self.follow:
            self.wait()

    def catch_up_and_stop(self) -> None:
        """Process all available input, then stop each query. Intended for ``follow`` mode."""
        for query in self.queries.values():
            query.processAllAvailable()
            query.stop()

    def wait(self, timeout_seconds: float = math.inf) -> bool:
        """Wait up to ``timeout_seconds`` for all queries to terminate, and return whether they did."""
        deadline = time.monotonic() + timeout_seconds
        running = list(self.queries.values())
        while running and time.monotonic() < deadline:
            running = [query for query in running if not query.awaitTermination(0.1)]
        return not running

    def _start(self, name: str, writer: DataStreamWriter, tuning: Tuning) -> None:
        writer = writer.option("checkpointLocation", self.progress_folder(name))
        if not self.follow:
            writer = writer.trigger(availableNow=True)
        with tuned(self.spark, tuning):
            self.queries[name] = writer.start()
