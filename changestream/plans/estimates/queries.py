"""Named queries that trade a little accuracy for bounded memory."""

from pyspark.sql import DataFrame, SparkSession

from changestream.operators import estimates
from changestream.plans.inputs import events, timed_events
from changestream.workspace import materialize_as_table


def approx_distinct_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize hourly sketches and use them to estimate distinct users and pages per hour, day and overall."""
    return estimates.distinct_activity(
        materialize_as_table(estimates.hourly_summaries(timed_events(spark, data_dir)))
    )


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of edits per user and minute, to assess the burst threshold."""
    return estimates.rate_quantiles(timed_events(spark, data_dir, "user"))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users and titles that account for at least 0.2% of events."""
    return estimates.heavy_hitters(events(spark, data_dir))


def sampled_activity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the bot/human breakdown from an unbiased, deterministic 10% sample of events."""
    return estimates.sampled_authors(events(spark, data_dir))
