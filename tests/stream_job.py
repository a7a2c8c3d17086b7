"""Test harness that simulates restarts by rerunning a streaming job on the same directories."""

from collections.abc import Callable, Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from changestream import schemas
from changestream.sources import files
from changestream.sources.topic import FolderTopic
from changestream.streaming.group import StreamGroup
from tests.builders import add_file, make_deliveries, make_messages


class StreamJob:
    """Input, output and checkpoint directories for a streaming job, with helpers for writing test input."""

    def __init__(self, spark: SparkSession, folder: Path) -> None:
        self.spark = spark
        self.inbox = folder / "inbox"
        self.output, self.flags, self.rejects = (
            str(folder / name) for name in ("output", "flags", "rejects")
        )
        self._progress = folder / "progress"
        self._sent = 0

    def streams(self, follow: bool = False) -> StreamGroup:
        return StreamGroup(self.spark, str(self._progress), follow)

    def publish(self, changes: list[dict]) -> FolderTopic:
        """Write the changes to the input directory as topic messages."""
        add_file(self.inbox, schemas.MESSAGE, make_messages(changes, self._sent))
        self._sent += len(changes)
        return FolderTopic(str(self.inbox))

    def deliver(self, changes: list[dict]) -> DataFrame:
        """Write the changes to the input directory as events and return a streaming DataFrame over it."""
        add_file(
            self.inbox,
            schemas.DELIVERED_EVENT,
            make_deliveries(changes, self._sent + 1),
        )
        self._sent += len(changes)
        return files.stream_folder(self.spark, str(self.inbox), schemas.DELIVERED_EVENT)

    def restart_for_each(
        self, batches: Iterable[list[dict]], start_job: Callable, *args
    ):
        """Run ``start_job(streams, events, *args)`` once per batch, simulating crash recovery each time."""
        for changes in batches:
            self.lose_last_commit()
            with self.streams() as streams:
                result = start_job(streams, self.deliver(changes), *args)
        return result

    def lose_last_commit(self) -> None:
        """Delete each checkpoint's latest commit to simulate a crash after a write, so the last batch is replayed."""
        for commits_dir in self._progress.glob("*/commits"):
            last_batch_id = max(
                int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
            )
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
