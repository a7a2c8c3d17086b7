"""Test the physical plan properties that keep jobs efficient at scale."""

import re

import pytest

from changestream import workspace
from changestream.plans.index import discover_queries
from tests.builders import collect_rows


@pytest.fixture
def plan_of(spark, sample_data, capsys):
    def explain(name):
        discover_queries()[name](spark, str(sample_data / "sf0.001")).explain(
            "formatted"
        )
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_window_counts_prune_columns_and_partially_aggregate_before_single_shuffle(
    plan_of,
):
    plan = plan_of("namespace_window_counts")
    assert "ReadSchema: struct<namespace:bigint,timestamp:bigint>" in plan
    assert "PushedFilters: [IsNotNull(timestamp)" in plan
    assert "partial_count" in plan and count_shuffles(plan) == 1


@pytest.mark.parametrize("name", ["parse_events", "event_cells", "epoch_unit_repair"])
def test_row_level_transforms_avoid_shuffles_and_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert count_shuffles(plan) == 0 and "Python" not in plan


@pytest.mark.parametrize(
    "name", ["parse_events", "cells_to_records", "payload_field_drift"]
)
def test_json_is_parsed_once(plan_of, name):
    assert plan_of(name).count("from_json(") == 1


def test_lookup_table_is_broadcast(plan_of):
    plan = plan_of("burst_drilldown")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("name", ["warehouse_recent_anomalies", "dashboard_live_feed"])
def test_top_n_avoids_global_sort(plan_of, name):
    plan = plan_of(name)
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize("name", ["top_users_per_namespace", "trending_pages"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert "row_number(), 10, Partial" in plan_of(name)


def test_unskewed_page_histories_use_single_shuffle(plan_of):
    assert count_shuffles(plan_of("edit_wars")) == 1


def test_key_range_scan_uses_partition_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of("raw_key_range_scan")
    assert re.search(r"PartitionFilters: .*period", plan)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(row_key.*LessThan\(row_key", plan
    )


def test_intermediate_results_are_materialized_in_checkpoint_dir(spark):
    materialized_df = workspace.materialize_as_table(spark.range(2, numPartitions=1))
    assert collect_rows(materialized_df) == [(0,), (1,)]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
