"""Named queries about users and pages."""

from pyspark.sql import DataFrame, SparkSession

from changestream.operators import network, pages, users
from changestream.plans.inputs import read_archived_flags, events, timed_events


def top_users_per_namespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most active users per day and namespace, with their cumulative share of events."""
    return users.top_users_per_namespace(timed_events(spark, data_dir, "user"))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one activity profile per user: event and page counts, edit rate and burst history."""
    return users.build_user_profiles(timed_events(spark, data_dir, "user"))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for each first-seen-day cohort, separately for bots and humans."""
    return users.retention(timed_events(spark, data_dir, "user"))


def edit_wars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages with repeated back-and-forth edits between two users."""
    return pages.edit_wars(timed_events(spark, data_dir, "user", "title"))


def trending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten pages with the largest increase in human editors in each hour."""
    return pages.trending_pages(timed_events(spark, data_dir, "user", "title"))


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of accounts that share at least half of their pages, which may indicate sock puppets."""
    return network.similar_users(events(spark, data_dir))


def coordinated_burst_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked, directly or transitively, by bursts on the same pages in the same minutes."""
    return network.find_coordinated_groups(timed_events(spark, data_dir, "user"))


def user_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users by the follow-up edits they attract from other users, rather than by edit volume."""
    return network.rank_user_influence(events(spark, data_dir))


def flagged_user_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's distance, in shared-page hops, from the top twenty past offenders."""
    return network.compute_offender_distances(
        events(spark, data_dir), read_archived_flags(spark, data_dir)
    )
