"""Join page creations in a stream to their follow-up edits.

A stream-stream join would write every edit to the state store only to evict nearly all of them,
and it cannot split a skewed key. Instead, each micro-batch runs a batch join that handles skew,
and only the few rows that could still match are persisted for the next batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changestream.functions.clock import MINUTE
from changestream.operators.messages import filter_timed_events
from changestream.operators.pages import find_edits_after_creation
from changestream.schemas import PAGE_KEY_COLUMNS
from changestream.sources import files
from changestream.sources.versioned import VersionedTable
from changestream.streaming.group import StreamOutput, StreamGroup

FOLLOWUP_SCHEMA = (
    "new_arrival_id BIGINT, edit_arrival_id BIGINT, namespace BIGINT, title STRING, creator STRING, editor STRING, "
    "created_at TIMESTAMP, delay_ms BIGINT"
)

_QUERY_NAME = "followups"


def match_followups(
    streams: StreamGroup,
    events: DataFrame,
    folder: str,
    within_millis: int = 10 * MINUTE,
    lateness_millis: int = MINUTE,
) -> StreamOutput:
    """Append each pair of a page creation and another user's edit within ``within_millis``, in any arrival order."""
    valid_events = filter_timed_events(events, "user", *PAGE_KEY_COLUMNS).filter(
        F.col("type").isin("new", "edit")
    )
    changes = valid_events.select(
        "arrival_id",
        "type",
        "user",
        *PAGE_KEY_COLUMNS,
        "timestamp",
        F.lit(True).alias("fresh"),
    )
    pending_table = VersionedTable(
        streams.spark,
        f"{streams.progress_folder(_QUERY_NAME)}/waiting",
        changes.schema.toDDL(),
    )

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Each batch commits the next version last, so if it exists, this is a retry of a completed batch.
        if pending_table.version() > batch_id:
            return
        candidates = pending_table.read().unionByName(batch_df)
        files.append_once(
            find_edits_after_creation(candidates, within_millis),
            folder,
            streams.batch_name(_QUERY_NAME, batch_id),
        )
        pending_table.replace(
            _filter_pending_changes(candidates, within_millis, lateness_millis),
            version=batch_id + 1,
        )
        pending_table.vacuum(grace_seconds=0)

    streams.for_each_batch(_QUERY_NAME, changes, match_batch)
    return StreamOutput(files.create_empty_df(streams.spark, FOLLOWUP_SCHEMA), folder)


def _filter_pending_changes(
    changes: DataFrame, within_millis: int, lateness_millis: int
) -> DataFrame:
    """Return the rows that could still match a change at most ``lateness_millis`` behind the max event time."""
    max_event_time = changes.agg(F.max("timestamp")).scalar()
    match_deadline = F.col("timestamp") + F.when(
        F.col("type") == "new", within_millis
    ).otherwise(0)
    return changes.filter(
        match_deadline >= max_event_time - lateness_millis
    ).withColumn("fresh", F.lit(False))
