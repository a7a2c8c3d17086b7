"""Graph analysis of users connected by the pages they change."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changestream.functions.clock import MINUTE, floor_to_multiple
from changestream.functions.events import page_key
from changestream.operators import graph
from changestream.operators.counts import BURST_THRESHOLD, minute_counts
from changestream.operators.page_rank import page_rank
from changestream.operators.pages import followups
from changestream.operators.reports import get_top_offenders
from changestream.operators.similarity import find_similar_sets
from changestream.workspace import Steps


def similar_users(
    events: DataFrame, min_similarity: Fraction = Fraction(1, 2), min_pages: int = 5
) -> DataFrame:
    """Find user pairs whose page sets have at least ``min_pages`` each and a Jaccard index >= ``min_similarity``."""
    memberships = _get_user_pages(events).toDF("owner", "item")
    return find_similar_sets(memberships, min_similarity, min_pages).toDF(
        "user_a", "user_b", "shared_pages", "similarity"
    )


def find_coordinated_groups(
    events: DataFrame, threshold: int = BURST_THRESHOLD
) -> DataFrame:
    """Find connected components of users who change the same page in the same minute while bursting.

    Each user is linked to the minimum user for that page and minute, which yields the same components
    as linking all pairs.
    """
    bursts = (
        minute_counts(events, "user")
        .filter(F.col("change_count") > threshold)
        .select("user", "minute")
    )
    changes = events.filter(F.col("title").isNotNull()).select(
        "user",
        floor_to_multiple("timestamp", MINUTE).alias("minute"),
        page_key().alias("page"),
    )
    with Steps(events.sparkSession) as steps:
        burst_changes = steps.save(
            changes.join(steps.save(bursts), ["user", "minute"], "left_semi")
        )
        user_bounds = burst_changes.groupBy("minute", "page").agg(
            F.min("user").alias("host"), F.max("user").alias("last")
        )
        representatives = steps.save(
            user_bounds.filter(F.col("host") < F.col("last")).drop("last")
        )
        edges = burst_changes.join(representatives, ["minute", "page"]).select(
            "user", "host"
        )
        components = graph.connected_components(edges.toDF("a", "b"), steps)
        component_sizes = steps.save(components.groupBy("component").count())
        groups = components.join(component_sizes, "component").select(
            "node", "component", "count"
        )
        return steps.keep(steps.save(groups.toDF("user", "group_id", "group_size")))


def rank_user_influence(events: DataFrame, iterations: int = 20) -> DataFrame:
    """Score users by PageRank, with an edge from each change's user to the page's previous editor."""
    valid_events = events.dropna(subset=["timestamp", "user", "title"])
    return page_rank(followups(valid_events), iterations).toDF(
        "user", "score", "followups"
    )


def compute_offender_distances(
    events: DataFrame, flags: DataFrame, num_offenders: int = 20
) -> DataFrame:
    """Find each user's nearest top offender and the distance to them in shared-page hops."""
    sources = get_top_offenders(
        flags.filter(F.col("user").isNotNull()), num_offenders
    ).select(F.col("user").alias("node"))
    distances = graph.find_nearest_sources(
        _get_user_pages(events).toDF("node", "group"), sources
    )
    return distances.toDF("user", "hops", "nearest_offender")


def _get_user_pages(events: DataFrame) -> DataFrame:
    valid_events = events.filter(F.col("user").isNotNull() & F.col("title").isNotNull())
    return valid_events.select("user", page_key().alias("page")).distinct()
