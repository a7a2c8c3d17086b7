"""Iterative graph algorithms implemented with joins and aggregations.

No step collects a node's adjacency list. Aggregations combine on the map side, and both sides of each
join are materialized, so adaptive query execution can split a high-degree node across tasks. Every
iteration is checkpointed to shared storage, so losing an executor recomputes at most one iteration.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changestream.workspace import Steps, new_scratch_path


def connected_components(edges: DataFrame, steps: Steps) -> DataFrame:
    """Label each non-isolated ``node`` of the ``(a, b)`` edges with the smallest node in its ``component``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so a chain of n nodes takes about log n iterations. The result is
    backed by the one checkpoint left in ``steps``.
    """
    oriented_edges = edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("lower")
    )
    links = steps.save(
        oriented_edges.filter(F.col("node") != F.col("lower")).distinct()
    )
    for star_step in itertools.cycle([_large_star, _small_star_step]):
        if _is_star_forest(links):
            break
        min_neighbours = steps.save(
            links.groupBy("node").agg(F.min("lower").alias("lowest"))
        )
        previous_links = links
        links = steps.save(star_step(links, min_neighbours).distinct())
        steps.free(previous_links, min_neighbours)
    roots = links.select(F.col("lower").alias("node"), "lower").distinct()
    return links.unionByName(roots).withColumnRenamed("lower", "component")


def _large_star(links: DataFrame, lowest: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = links.join(lowest.withColumnRenamed("node", "lower"), "lower", "left")
    return joined.select("node", F.coalesce("lowest", "lower").alias("lower"))


def _small_star_step(links: DataFrame, lowest: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("lower") == F.col("lowest"), F.col("node")).otherwise(
        F.col("lower")
    )
    return links.join(lowest, "node").select(
        source_node.alias("node"), F.col("lowest").alias("lower")
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node is either a root or has exactly one edge, which points to a root."""
    endpoints = links.select(
        F.posexplode(F.array("lower", "node")).alias("points_down", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("links"), F.max("points_down").alias("points_down")
    )
    return degrees.filter((F.col("points_down") == 1) & (F.col("links") > 1)).isEmpty()


def find_nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Find each reachable node's nearest ``source`` and distance in ``hops``, breaking ties by smallest source.

    Nodes are neighbours if they share a group in the distinct ``(node, group)`` memberships. The multi-source
    breadth-first search traverses the groups, so neighbour pairs are never materialized. The memberships are
    checkpointed once, excluding single-node groups. Any visited neighbour of the frontier is in the frontier or
    the previous level, so each iteration only anti-joins against those two levels.
    """
    spark = memberships.sparkSession
    levels_path = new_scratch_path(spark, "levels")
    initial_frontier = sources.select(
        "node", F.lit(0).alias("hops"), F.col("node").alias("source")
    )
    reader = spark.read.schema(initial_frontier.schema).option(
        "recursiveFileLookup", True
    )
    with Steps(spark) as steps:
        all_memberships = steps.save(memberships)
        shared_groups = steps.save(
            all_memberships.groupBy("group").count().filter(F.col("count") > 1)
        )
        links = steps.save(all_memberships.join(shared_groups, "group", "left_semi"))
        steps.free(all_memberships, shared_groups)
        initial_frontier.write.parquet(f"{levels_path}/0")
        for hops in itertools.count():
            frontier = reader.parquet(f"{levels_path}/{hops}")
            groups = steps.save(
                links.join(frontier, "node")
                .groupBy("group")
                .agg(F.min("source").alias("source"))
            )
            if groups.isEmpty():
                return reader.parquet(levels_path)
            recently_visited = reader.parquet(
                *{f"{levels_path}/{max(hops - 1, 0)}", f"{levels_path}/{hops}"}
            )
            candidates = (
                links.join(groups, "group")
                .groupBy("node")
                .agg(F.min("source").alias("source"))
            )
            next_frontier = candidates.join(
                recently_visited, "node", "left_anti"
            ).withColumn("hops", F.lit(hops + 1))
            next_frontier.write.parquet(f"{levels_path}/{hops + 1}")
            steps.free(groups)
