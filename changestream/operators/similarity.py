"""Exact Jaccard set-similarity self-join using prefix filtering.

Items are globally ordered by frequency, rarest first. Two sets can meet the threshold only if enough items
follow their first common item in both, so candidates are generated from each set's prefix only. Frequent
items sort last and fall outside the prefix. See Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection" (2008). Small sets may contain only frequent items, so they are joined on their
first *two* common items. Large sets are kept as one row per item, so they never have to fit in memory.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changestream.operators import skew
from changestream.operators.ordered import with_running_aggregates
from changestream.workspace import Steps, materialize_as_table, materialize

# Approximate block size for pairing owners of identical sets, so a large group is spread across many tasks.
_OWNERS_PER_BLOCK = 1_000

# Two-item signatures grow quadratically with set size, so larger sets use single-item signatures only.
_LARGEST_WITH_PAIRS = 32


def find_similar_sets(
    memberships: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return all owner pairs whose sets meet the Jaccard ``threshold``, given distinct ``(owner, item)`` rows.

    The output columns are ``owner_a`` (the lesser owner), ``owner_b``, ``shared`` and ``similarity``. Owners
    of identical sets are grouped, and only one representative per group is used in the similarity search.
    """
    with Steps(memberships.sparkSession) as steps:
        memberships = steps.save(memberships)
        owners = steps.keep(steps.save(_group_identical_sets(memberships, min_size)))
        representatives = owners.filter(F.col("owner") == F.col("family")).select(
            "owner", "size"
        )
        shared = steps.save(
            _index_shared_items(memberships, steps).join(representatives, "owner")
        )
        candidates = _find_candidate_pairs(
            steps.save(_build_prefix_signatures(shared, threshold)), threshold
        )
        matches = steps.save(_verified(candidates, shared, threshold))
        pairs = _expand_within_group_pairs(owners).unionByName(
            _expand_cross_group_pairs(matches, owners)
        )
    return pairs.select(
        F.least("one", "other").alias("owner_a"),
        F.greatest("one", "other").alias("owner_b"),
        "shared",
        "similarity",
    )


def _group_identical_sets(memberships: DataFrame, min_size: int) -> DataFrame:
    """Return each ``owner`` with its set ``size``, group ID (``family``) and group size (``members``).

    Sets are grouped by size and 128-bit fingerprint. The group ID is the group's minimum owner.
    """
    fingerprint_cols = [
        F.bit_xor(F.xxhash64(F.lit(half), "item")).alias(half)
        for half in ("high", "low")
    ]
    sets = memberships.groupBy("owner").agg(
        F.count("*").alias("size"), *fingerprint_cols
    )
    sets = materialize(sets.filter(F.col("size") >= min_size))
    group_keys = ["high", "low", "size"]
    groups = sets.groupBy(*group_keys).agg(
        F.min("owner").alias("family"), F.count("*").alias("members")
    )
    return sets.join(
        materialize(groups.filter(F.col("members") > 1)), group_keys, "left"
    ).select(
        "owner",
        "size",
        F.coalesce("family", "owner").alias("family"),
        F.coalesce("members", F.lit(1)).alias("members"),
    )


def _index_shared_items(memberships: DataFrame, steps: Steps) -> DataFrame:
    """Keep items with multiple owners, replace them with numeric IDs and add their frequency (``popularity``)."""
    item_counts = (
        memberships.groupBy("item")
        .agg(F.count("*").alias("popularity"))
        .filter(F.col("popularity") > 1)
    )
    items = steps.save(
        item_counts.withColumn("number", F.monotonically_increasing_id())
    )
    return memberships.join(items, "item").select(
        "owner", F.col("number").alias("item"), "popularity"
    )


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, threshold: Fraction
) -> Column:
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )


def _find_candidate_pairs(signatures: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ``(small, large)`` set pairs that share a signature and pass the positional filter."""
    remaining = F.col("remaining")
    size = F.col("size")

    def select_join_side(df: DataFrame, name: str) -> DataFrame:
        owner = F.struct("size", "owner").alias(name)
        return df.select("item", "second", owner, remaining.alias(f"{name}_remaining"))

    # The smaller set uses two-item signatures if one common item is not enough and all possible matches have them.
    use_pairs = ~_meets_jaccard_threshold(F.lit(1), size, size, threshold) & (
        size <= int(_LARGEST_WITH_PAIRS * threshold)
    )
    small_side = signatures.filter(
        _meets_jaccard_threshold(remaining, size, size, threshold)
        & (use_pairs == (F.col("second") >= 0))
    )
    max_overlap = F.least("small_remaining", "large_remaining")
    is_candidate = (F.col("small") < F.col("large")) & _meets_jaccard_threshold(
        max_overlap, F.col("small.size"), F.col("large.size"), threshold
    )
    joined = skew.salted_many_to_many_join(
        select_join_side(signatures, "large"),
        select_join_side(small_side, "small"),
        ["item", "second"],
        F.col("large"),
    )
    return joined.filter(is_candidate).select("small", "large").distinct()


def _build_prefix_signatures(shared: DataFrame, threshold: Fraction) -> DataFrame:
    """Build single-item prefix signatures (``second`` = -1), plus two-item signatures for small sets.

    ``remaining`` is an upper bound on the overlap when the signature holds two sets' first common items.
    """
    # Bucket by log2 of the frequency, then sub-bucket by hash, so the largest sets are split evenly.
    frequency_bucket = -(
        F.floor(F.log2("popularity")) * 64 + F.pmod(F.xxhash64("item"), F.lit(64))
    )
    remaining = F.col("remaining")
    size = F.col("size")
    slice_by = F.when(
        size > max(skew.SMALLEST_PART, _LARGEST_WITH_PAIRS), frequency_bucket
    )
    ranked = with_running_aggregates(
        shared,
        ["owner"],
        [frequency_bucket, "item"],
        slice_by,
        {"remaining": (F.sum, F.lit(1))},
    )
    prefixes = ranked.filter(
        _meets_jaccard_threshold(remaining + 1, size, remaining + 1, threshold)
    )

    preceding_window = (
        Window.partitionBy("owner", slice_by)
        .orderBy(remaining.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_rarer_items = prefixes.withColumn(
        "rarer",
        F.collect_list(F.when(size <= _LARGEST_WITH_PAIRS, F.col("item"))).over(
            preceding_window
        ),
    )
    signatures = with_rarer_items.withColumn(
        "second", F.explode(F.array_append("rarer", F.lit(-1).cast("long")))
    ).select(
        "owner",
        "size",
        "item",
        "second",
        (remaining + (F.col("second") >= 0).cast("int")).alias("remaining"),
    )
    return signatures.filter(
        _meets_jaccard_threshold(remaining, size, remaining, threshold)
    )


def _verified(
    candidates: DataFrame, shared: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compute each candidate pair's exact overlap with a semi join and keep the pairs that meet ``threshold``."""
    small_items = shared.select(F.col("owner").alias("small_owner"), "item")
    large_items = shared.select(F.col("owner").alias("large_owner"), "item")
    pairs = candidates.select(
        F.col("small.owner").alias("small_owner"),
        F.col("large.owner").alias("large_owner"),
        F.col("small.size").alias("small_size"),
        F.col("large.size").alias("large_size"),
    )
    common_items = pairs.join(small_items, "small_owner").join(
        large_items, ["large_owner", "item"], "left_semi"
    )
    overlaps = common_items.groupBy(*pairs.columns).agg(F.count("*").alias("shared"))
    overlap = F.col("shared")
    sizes = (F.col("small_size"), F.col("large_size"))
    return overlaps.filter(_meets_jaccard_threshold(overlap, *sizes, threshold)).select(
        "small_owner",
        "large_owner",
        "shared",
        (overlap / (sizes[0] + sizes[1] - overlap)).alias("similarity"),
    )


def _expand_cross_group_pairs(matches: DataFrame, owners: DataFrame) -> DataFrame:
    left = owners.select(
        F.col("family").alias("small_owner"), F.col("owner").alias("one")
    )
    right = owners.select(
        F.col("family").alias("large_owner"), F.col("owner").alias("other")
    )
    left_expanded = materialize_as_table(
        skew.salted_many_to_many_join(left, matches, ["small_owner"], F.col("one"))
    )
    pairs = skew.salted_many_to_many_join(
        right, left_expanded, ["large_owner"], F.col("other")
    )
    return pairs.select("one", "other", "shared", "similarity")


def _expand_within_group_pairs(owners: DataFrame) -> DataFrame:
    """Return all pairs of owners with identical sets. Every pair is a match, so the self-join wastes no work."""
    duplicates = owners.filter(F.col("members") > 1)
    num_blocks = F.ceil(F.col("members") / _OWNERS_PER_BLOCK)
    left = duplicates.select(
        "family",
        F.pmod(F.xxhash64("owner"), num_blocks).alias("block"),
        F.col("owner").alias("one"),
    )
    right = duplicates.select(
        "family",
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("block"),
        F.col("owner").alias("other"),
        F.col("size").alias("shared"),
    )
    pairs = left.join(right, ["family", "block"]).filter(F.col("one") < F.col("other"))
    return pairs.select("one", "other", "shared", F.lit(1.0).alias("similarity"))
