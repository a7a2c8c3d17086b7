"""Named queries for burst detection and analysis."""

from pyspark.sql import DataFrame, SparkSession

from changestream.jobs.offenders import OffenderHistory
from changestream.operators import bursts, counts
from changestream.plans.inputs import read_archived_flags, events, labels, timed_events
from changestream.workspace import new_scratch_path


def rolling_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with more than five changes in any 60 seconds, including bursts that tumbling windows miss."""
    return bursts.rolling_bursts(timed_events(spark, data_dir, "user"))


def burst_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each user's consecutive flagged minutes into a single burst episode."""
    return bursts.burst_episodes(read_archived_flags(spark, data_dir))


def burst_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return details for each burst: page count, most edited page and whether it came from a bot."""
    return bursts.burst_evidence(
        timed_events(spark, data_dir, "user"), labels(spark, data_dir)
    )


def burst_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the windows, users and humans flagged by each combination of window length and threshold."""
    return bursts.threshold_sweep(timed_events(spark, data_dir))


def events_with_flag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with its user's point-in-time flag history."""
    enriched = bursts.with_flag_history(
        events(spark, data_dir), read_archived_flags(spark, data_dir)
    )
    return enriched.select(
        "arrival_id",
        "user",
        "event_time",
        "prior_flags",
        "last_flag_end",
        "last_flag_count",
    )


def offender_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge newly detected bursts into the offender history, distinguishing new from repeat offenders."""
    history = OffenderHistory(spark, new_scratch_path(spark, "offenders"))
    history.add_past(read_archived_flags(spark, data_dir))
    history.add_new(counts.burst_flags(timed_events(spark, data_dir, "user")))
    return history.summary()
