"""Tests that skew-handling operators split hot keys across tasks and match standard window and join results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from changestream.functions.clock import floor_div
from changestream.operators import ordered, ranking, skew
from changestream.workspace import Steps
from tests.builders import assert_rows, make_df, max_partition_share, collect_rows


def window_by_key():
    return Window.partitionBy("key").orderBy("time")


@pytest.fixture
def rows(spark):
    rng = random.Random(3)
    rows_per_key = {"hot": 150, "small": 2, "single": 1, None: 20}
    data = [
        (key, time, rng.choice([None, *range(-3, 9)]))
        for key, size in rows_per_key.items()
        for time in rng.sample(range(-200, 200), size)
    ]
    return make_df(spark, "key STRING, time BIGINT, value BIGINT", data)


@pytest.mark.parametrize("slice_length", [1, 7, 1000])
def test_lags_match_window_across_slices(rows, slice_length):
    lags = {"last": ("value", 1), "third_last": ("time", 3)}
    result_df = ordered.with_lags(
        rows, ["key"], ["time"], floor_div("time", slice_length), lags
    )
    assert_rows(
        result_df,
        collect_rows(
            rows.select(
                "*",
                F.lag("value").over(window_by_key()),
                F.lag("time", 3).over(window_by_key()),
            )
        ),
    )


@pytest.mark.parametrize("include_current", [True, False])
@pytest.mark.parametrize("only_hot", [True, False])
def test_running_aggregates_match_window_across_slices(rows, include_current, only_hot):
    slice_by = F.when(
        (F.col("key") == "hot") | F.lit(not only_hot), floor_div("time", 7)
    )
    aggregates = {"sum": (F.sum, F.col("value")), "max": (F.max, F.col("value"))}
    result_df = ordered.with_running_aggregates(
        rows, ["key"], ["time"], slice_by, aggregates, include_current
    )
    running_window = window_by_key().rowsBetween(
        Window.unboundedPreceding, 0 if include_current else -1
    )
    assert_rows(
        result_df,
        collect_rows(
            rows.select(
                "*",
                F.sum("value").over(running_window),
                F.max("value").over(running_window),
            )
        ),
    )


@pytest.mark.parametrize("slice_length", [4, 50])
def test_trailing_sums_support_ranges_longer_than_slice(rows, slice_length):
    result_df = ordered.with_trailing_sums(
        rows, ["key"], "time", slice_length, {"recent": (F.col("value"), 10)}
    )
    expected_sum = F.coalesce(
        F.sum("value").over(window_by_key().rangeBetween(-9, 0)), F.lit(0)
    )
    assert_rows(result_df, collect_rows(rows.select("*", expected_sum)))


def test_latest_per_key_keeps_entire_row_including_nulls(spark):
    versions_df = make_df(
        spark,
        "key STRING, time INT, value STRING",
        [(None, 1, "old"), (None, 2, None), ("k", None, "x")],
    )
    latest_df = ranking.get_latest_per_key(
        versions_df.withColumn("copies", F.lit(1)), ["key"], ["time"], ["copies"]
    )
    assert_rows(latest_df, [(None, 2, None, 2), ("k", None, "x", 1)])


def test_only_keys_exceeding_bucket_size_are_skewed(rows, tiny_parts):
    non_skewed_df, skewed_df = skew.split_skewed_keys(rows, ["key"])
    assert_rows(skewed_df.groupBy("key").count(), [("hot", 150)])
    assert_rows(
        non_skewed_df.groupBy("key").count(), [("small", 2), ("single", 1), (None, 20)]
    )


def test_key_with_third_of_rows_gets_third_of_32_salt_buckets(spark):
    df = spark.range(3_000_000).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("key")
    )
    bucket_counts = dict(
        collect_rows(
            df.select(
                F.isnull("key"), skew.estimate_salt_buckets(df, ["key"])
            ).distinct()
        )
    )
    assert bucket_counts == {False: 1, True: 11}


def test_salted_many_to_many_join_distributes_hot_key(spark):
    skewed_df = spark.range(1_500).select(
        F.greatest("id", F.lit(1_000)).alias("key"), "id"
    )
    left_df = skewed_df.toDF("key", "one")
    right_df = skewed_df.toDF("key", "other")
    joined_df = skew.salted_many_to_many_join(left_df, right_df, ["key"], F.col("one"))
    partition_sizes = [
        count
        for _, count in collect_rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert (
        sum(partition_sizes)
        == joined_df.distinct().count()
        == left_df.join(right_df, "key").count()
    )
    assert max(partition_sizes) < sum(partition_sizes) / 3


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_join_distributes_hot_key(spark, shuffled_joins, how):
    skewed_df = spark.range(1_500).select(
        F.nullif(F.greatest("id", F.lit(1_000)), F.lit(1_499)).alias("key"), "id"
    )
    lookup_df = skewed_df.filter("key < 1400").groupBy("key").count()
    joined_df = skew.salted_lookup_join(
        skewed_df, lookup_df, "key", uses="count", spread_by="id", how=how
    )
    assert_rows(joined_df, collect_rows(skewed_df.join(lookup_df, "key", how)))
    assert (
        max_partition_share(joined_df)
        < 1 / 3
        < max_partition_share(skewed_df.join(lookup_df, "key", how))
    )


def test_aqe_splits_hot_key_when_joining_materialized_tables(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    for threshold in (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{threshold}", "16k")
    with Steps(session) as steps:
        edges_df = steps.save(
            session.range(90_000).withColumn("node", F.least("id", F.lit(2_000)))
        )
        joined_df = edges_df.join(steps.save(edges_df.groupBy("node").count()), "node")
        assert len(joined_df.toArrow()) == 90_000
        assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()
