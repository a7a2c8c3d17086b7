"""Named queries that fit a model to the stored events and apply it."""

from pyspark.sql import DataFrame, SparkSession

from changestream.models.behaviour import behaviour_clusters
from changestream.models.bots import bot_scores
from changestream.models.burst_scores import burst_scores
from changestream.models.forecast import next_minute_forecast
from changestream.plans.inputs import timed_events


def bot_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify accounts using only behavioural features, to detect undeclared bots."""
    return bot_scores(timed_events(spark, data_dir, "user"))


def user_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five groups by volume, burstiness and page diversity."""
    return behaviour_clusters(timed_events(spark, data_dir, "user"))


def namespace_activity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each namespace's changes one minute ahead over the last day, training on earlier days."""
    return next_minute_forecast(timed_events(spark, data_dir, "namespace"))


def learned_burst_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute anomaly scores against each user's own baseline instead of a fixed threshold."""
    return burst_scores(timed_events(spark, data_dir, "user"))
