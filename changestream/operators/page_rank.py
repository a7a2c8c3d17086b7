"""Weighted PageRank, using one join and one aggregation per iteration.

A dangling node distributes its score uniformly across all nodes. To avoid a separate job that sums
those scores after every iteration, one extra pool node mirrors all dangling nodes and links to every node
(Ipsen and Selee, "PageRank Computation, with Special Attention to Dangling Nodes", 2007). The outgoing
edges of high-degree nodes are salted so that no single task holds them all.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changestream.operators import skew
from changestream.workspace import Steps

_DANGLING_POOL_ID = -1

# Iterations between checkpoints share one query plan, so they reuse one shuffle of the transitions.
_CHECKPOINT_INTERVAL = 5


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the ``score`` and ``incoming`` weight of each ``node`` from ``(source, target, weight)`` edges.

    The scores sum to 1.
    """
    with Steps(edges.sparkSession) as steps:
        return steps.keep(
            steps.save(_run_page_rank(steps.save(edges), iterations, damping, steps))
        )


def _run_page_rank(
    edges: DataFrame, iterations: int, damping: float, steps: Steps
) -> DataFrame:
    nodes = steps.save(_index_nodes(edges))
    num_nodes, num_dangling = nodes.agg(
        F.count("*"), F.count_if(F.col("links") == 0)
    ).first()
    uniform_prob = F.when(F.col("id") == _DANGLING_POOL_ID, num_dangling).otherwise(
        1
    ) / max(num_nodes, 1)

    pool_buckets = _salt_bucket_count(F.lit(num_nodes))
    pool = edges.sparkSession.range(
        _DANGLING_POOL_ID, _DANGLING_POOL_ID + 1, numPartitions=1
    ).withColumn("parts", pool_buckets)
    vertices = nodes.select("id", "parts").unionByName(pool)
    pool_transitions = vertices.select(
        F.lit(_DANGLING_POOL_ID).alias("source"),
        _salt(pool_buckets).alias("part"),
        "id",
        "parts",
        uniform_prob.alias("share"),
    )
    transitions = steps.save(
        _build_transitions(edges, nodes, pool_buckets).unionByName(pool_transitions)
    )

    scores = vertices.withColumn("score", uniform_prob)
    new_score = (1 - damping) * uniform_prob + damping * F.sum(
        F.col("share") * F.col("score")
    )
    for iteration in range(1, iterations + 1):
        all_salts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        salted_scores = scores.select(
            F.col("id").alias("source"), all_salts.alias("part"), "score"
        )
        scores = (
            transitions.join(salted_scores, ["source", "part"])
            .groupBy("id", "parts")
            .agg(new_score.alias("score"))
        )
        if iteration % _CHECKPOINT_INTERVAL == 0:
            scores = steps.save(scores)
    return nodes.join(scores, "id").select("node", "score", "incoming")


def _index_nodes(edges: DataFrame) -> DataFrame:
    """Compute each node's weights and out-degree (``links``), and assign an integer ``id`` for cheaper shuffles."""
    endpoints = edges.select(
        F.posexplode(F.array("target", "source")).alias("leaves", "node"), "weight"
    )
    is_outgoing = F.col("leaves")
    nodes = endpoints.groupBy("node").agg(
        F.sum(is_outgoing).alias("links"),
        F.sum(is_outgoing * F.col("weight")).alias("outgoing"),
        F.sum((1 - is_outgoing) * F.col("weight")).alias("incoming"),
    )
    return nodes.withColumns(
        {
            "id": F.monotonically_increasing_id(),
            "parts": _salt_bucket_count(F.col("links")),
        }
    )


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, pool_buckets: Column
) -> DataFrame:
    """Compute each edge's transition probability (``share``). Edges to dangling nodes are also copied to the pool."""
    sources = nodes.select(
        F.col("node").alias("source"),
        F.struct("id", "parts", "outgoing").alias("giver"),
    )
    targets = nodes.select(F.col("node").alias("target"), "id", "parts", "links")
    target = F.struct("id", "parts")
    pool = F.struct(F.lit(_DANGLING_POOL_ID).alias("id"), pool_buckets.alias("parts"))
    destinations = F.when(F.col("links") == 0, F.array(target, pool)).otherwise(
        F.array(target)
    )
    resolved = (
        edges.join(sources, "source")
        .join(targets, "target")
        .select("giver", "weight", F.inline(destinations))
    )
    return resolved.select(
        F.col("giver.id").alias("source"),
        _salt(F.col("giver.parts")).alias("part"),
        "id",
        "parts",
        (F.col("weight") / F.col("giver.outgoing")).alias("share"),
    )


def _salt_bucket_count(out_degree: Column) -> Column:
    return (out_degree / skew.SMALLEST_PART).cast("int") + 1


def _salt(num_buckets: Column) -> Column:
    return F.pmod(F.hash("id"), num_buckets)
