"""Approximate aggregations using sketches and sampling, with memory use independent of the event count."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changestream.functions.clock import DAY, HOUR, floor_to_multiple
from changestream.functions.events import author_kind, is_bot, page_key
from changestream.functions.sketches import distinct_sketch, merged_estimate
from changestream.operators.counts import minute_counts

# Number of tasks that merge the per-partition frequent-item sketches before the final merge.
_SKETCH_MERGE_GROUPS = 256


def hourly_summaries(events: DataFrame) -> DataFrame:
    """Compute hourly event counts and mergeable distinct-count sketches of ``users`` and ``pages``."""
    return events.groupBy(
        F.timestamp_millis(floor_to_multiple("timestamp", HOUR)).alias("hour_start")
    ).agg(
        F.count("*").alias("total_events"),
        distinct_sketch(F.col("user")).alias("users"),
        distinct_sketch(page_key()).alias("pages"),
    )


def distinct_activity(summaries: DataFrame) -> DataFrame:
    """Roll up hourly summaries to event counts and approximate distinct users and pages by hour, day and overall."""
    starts = {
        "hour": F.col("hour_start"),
        "day": F.timestamp_millis(floor_to_multiple(F.unix_millis("hour_start"), DAY)),
        "all": F.lit(None).cast("timestamp"),
    }
    periods = [
        F.struct(F.lit(level).alias("level"), start.alias("period_start"))
        for level, start in starts.items()
    ]
    return (
        summaries.select("*", F.inline(F.array(*periods)))
        .groupBy("level", "period_start")
        .agg(
            F.sum("total_events").alias("total_events"),
            merged_estimate("users").alias("approx_users"),
            merged_estimate("pages").alias("approx_pages"),
        )
    )


def rate_quantiles(
    events: DataFrame,
    percentiles: Sequence[int] = (50, 75, 90, 95, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate percentiles of edits per user and active minute, for bots, humans and all users."""
    user_minutes = minute_counts(events, "user").withColumn(
        "author", F.explode(F.array(author_kind(F.col("bot_edits") > 0), F.lit("All")))
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = user_minutes.groupBy("author").agg(
        F.lit(list(percentiles)).alias("percentile"),
        F.count("*").alias("observations"),
        F.percentile_approx(
            "change_count", probabilities, math.ceil(1 / rank_error)
        ).alias("edits_per_min"),
    )
    exploded = quantiles.select(
        "author", "observations", F.inline(F.arrays_zip("percentile", "edits_per_min"))
    )
    return exploded.select("author", "percentile", "observations", "edits_per_min")


def heavy_hitters(
    events: DataFrame,
    dimensions: Sequence[str] = ("user", "title"),
    support: float = 0.002,
) -> DataFrame:
    """Find values with a relative frequency of at least ``support``, in one pass using frequent-item sketches.

    Values below half of ``support`` are never reported. A sketch tracking ``k`` items has a count error
    of less than ``3.5 / k`` of the rows, and ``k`` is chosen to keep this under a quarter of ``support``.
    """
    max_items_tracked = F.lit(math.ceil(16 / support))
    values = events.unpivot([], list(dimensions), "dimension", "item").filter(
        F.col("item").isNotNull()
    )
    partial_sketches = (
        values.withColumn("merger", F.spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .groupBy("dimension", "merger")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("item"), max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    merged_sketches = partial_sketches.groupBy("dimension").agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(math.ceil(2 / support))
    )
    candidates = merged_sketches.select("dimension", "total_rows", F.inline(top_k))
    return candidates.filter(
        F.col("count") >= 0.75 * support * F.col("total_rows")
    ).select("dimension", "item", F.col("count").alias("approx_count"), "total_rows")


def sampled_authors(
    events: DataFrame, sampling_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate bot and human event counts from a uniform sample of one in ``sampling_factor`` deliveries.

    Rows are sampled by a hash of ``arrival_id``, so the sample does not depend on row order or file layout.
    """
    normalized_hash = F.xxhash64(F.lit(seed), "arrival_id") / 2.0**64 + 0.5
    sample_counts = events.filter(normalized_hash < 1 / sampling_factor).agg(
        F.count_if(is_bot()).alias("Bot"), F.count_if(~is_bot()).alias("Human")
    )
    author_counts = sample_counts.unpivot(
        [], ["Bot", "Human"], "author", "sampled_events"
    )
    return author_counts.withColumn(
        "estimated_events", F.col("sampled_events") * sampling_factor
    )
