"""Detect skewed keys that are too large for one task, so only those keys incur the cost of salting.

Key sizes are counted or estimated from a sample. They only affect how a key's rows are distributed
across tasks: every row is processed, and the results do not depend on the estimates.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys with fewer rows than this are never worth splitting.
SMALLEST_PART = 25_000

# Salt buckets per average-sized task. A key is skewed if it exceeds one bucket.
_BUCKETS_PER_TASK = 4

# Enough sampled rows to estimate the size of the smallest bucket to within about 10%.
_SAMPLES_PER_BUCKET = 100


def estimate_salt_buckets(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return an expression over ``keys`` for each key's estimated salt bucket count (1 unless skewed)."""
    digest = F.hash(*keys)
    fraction = min(_SAMPLES_PER_BUCKET / SMALLEST_PART, 1.0)
    sampled = rows.select(
        digest.alias("digest"), F.lit(1 / fraction).alias("work")
    ).sample(fraction, seed=0)
    return _allocate_salt_buckets(sampled, digest)


def split_skewed_keys(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into ``(non_skewed, skewed)`` DataFrames by estimated key size."""
    is_skewed = estimate_salt_buckets(rows, keys) > 1
    return rows.filter(~is_skewed), rows.filter(is_skewed)


def salted_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    uses: str,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a materialized ``lookup``, unique on ``key``, whose ``uses`` column holds each key's row count.

    AQE detects skew from compressed size, which is small for repeated values, and does not split a partition if
    the next step can reuse the partitioning. This join salts the rows of a skewed key by ``spread_by`` and
    replicates its lookup row to every salt bucket. A small lookup table is still broadcast.
    """
    digest = F.hash(key)
    large_keys = lookup.filter(F.col(uses) > SMALLEST_PART).select(
        digest.alias("digest"), F.col(uses).alias("work")
    )
    num_buckets = _allocate_salt_buckets(large_keys, digest)
    salt_col = "_" * (1 + max(map(len, rows.columns + lookup.columns)))
    salted = rows.withColumn(salt_col, F.pmod(F.hash(spread_by), num_buckets))
    replicated = lookup.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted.join(replicated, [key, salt_col], how).drop(salt_col)


def salted_many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], spread_by: Column
) -> DataFrame:
    """Inner join on keys that can have many rows on both sides. Both inputs are read twice.

    AQE detects skew from input size, so it misses small partitions with a very large join output. This
    join salts the keys that produce many pairs: left rows are assigned to salt buckets by ``spread_by``,
    and right rows are replicated to every bucket.
    """
    digest = F.hash(*keys)
    tagged_keys = left.select(
        digest.alias("digest"), F.lit(1.0).alias("is_left")
    ).union(right.select(digest, F.lit(0.0)))
    pair_count = F.sum("is_left") * F.sum(1 - F.col("is_left"))
    num_buckets = _allocate_salt_buckets(
        tagged_keys.groupBy("digest").agg(pair_count.alias("work")), digest
    )
    salted = left.withColumn(
        "_part", F.pmod(F.hash(spread_by), num_buckets)
    ).repartition(_get_shuffle_partitions(left), *keys, "_part")
    replicated = right.withColumn(
        "_part", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted.join(
        replicated.repartition(_get_shuffle_partitions(left), *keys, "_part"),
        [*keys, "_part"],
    ).drop("_part")


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _allocate_salt_buckets(key_weights: DataFrame, digest: Column) -> Column:
    """Allocate salt buckets per key hash based on its ``work``. Skewed keys cannot outnumber the total buckets."""
    total_buckets = _BUCKETS_PER_TASK * _get_shuffle_partitions(key_weights)
    totals = key_weights.rollup("digest").agg(F.sum("work").alias("work"))
    sizes = dict(totals.orderBy(F.desc("work")).take(total_buckets + 1))
    bucket_size = max(sizes.pop(None, 0) / total_buckets, SMALLEST_PART)
    bucket_counts = {
        key_hash: math.ceil(size / bucket_size)
        for key_hash, size in sizes.items()
        if size > bucket_size
    }
    if not bucket_counts:
        return F.lit(1)
    lookup = F.map_from_arrays(
        F.lit(list(bucket_counts)), F.lit(list(bucket_counts.values()))
    )
    return F.when(digest.isin(*bucket_counts), lookup[digest]).otherwise(1)
