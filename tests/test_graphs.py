"""Test graph and similarity operators against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import pyarrow.parquet as pq
import pytest

from changestream.operators import graph, similarity
from changestream.operators.page_rank import page_rank
from changestream.operators.similarity import find_similar_sets
from changestream.plans.community import queries
from changestream.sources import files
from changestream.workspace import Steps, get_shared_folder
from tests.builders import assert_rows, make_df, collect_rows, read_stored_events


def list_staging_folders(spark):
    return set(files.children(spark, f"{get_shared_folder(spark)}/_drafts"))


def assert_page_rank(result_df, weights, iterations):
    nodes = {node for edge in weights for node in edge}
    out_weights, in_weights = Counter(), Counter()
    for (source, target), weight in weights.items():
        out_weights[source] += weight
        in_weights[target] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes, sum(scores[node] for node in nodes - out_weights.keys()) / len(nodes)
        )
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }

    rows = collect_rows(result_df)
    assert sorted((node, weight) for node, _, weight in rows) == sorted(
        (node, in_weights[node]) for node in nodes
    )
    assert {node: score for node, score, _ in rows} == pytest.approx(scores, rel=1e-10)


def multi_source_bfs(memberships, sources):
    nodes_by_group = defaultdict(set)
    for node, group in memberships:
        nodes_by_group[group].add(node)
    visited = {source: (0, source) for source in sources}
    while True:
        frontier = defaultdict(list)
        for nodes in nodes_by_group.values():
            if neighbor_paths := [visited[node] for node in nodes & visited.keys()]:
                hops, source = min(neighbor_paths)
                for node in nodes - visited.keys():
                    frontier[node].append((hops + 1, source))
        if not frontier:
            return [(node, *nearest) for node, nearest in visited.items()]
        visited |= {node: min(candidates) for node, candidates in frontier.items()}


@pytest.mark.parametrize(
    "weights",
    [
        pytest.param({("a", "b"): 1}, id="one-edge"),
        pytest.param({("a", "b"): 1, ("b", "a"): 3, ("c", "a"): 2}, id="no-dead-end"),
        pytest.param(
            {("hub", str(leaf)): leaf + 1 for leaf in range(70)} | {("3", "hub"): 1},
            id="salted-hub",
        ),
    ],
)
def test_page_rank(spark, weights, tiny_parts):
    edges_df = make_df(
        spark,
        "source STRING, target STRING, weight BIGINT",
        [(*edge, weight) for edge, weight in weights.items()],
    )
    assert_page_rank(page_rank(edges_df, iterations=7), weights, iterations=7)


def test_user_influence_matches_page_rank_over_consecutive_editors(spark, data_dir):
    edits_by_page = defaultdict(set)
    for event in read_stored_events(data_dir, "timestamp", "user", "title"):
        edits_by_page[event["namespace"], event["title"]].add(
            (event["timestamp"], event["user"])
        )
    weights = Counter(
        (user, previous_user)
        for edits in edits_by_page.values()
        for (_, previous_user), (_, user) in pairwise(sorted(edits))
        if user != previous_user
    )
    assert_page_rank(
        queries.user_influence_rank(spark, str(data_dir)), weights, iterations=20
    )


def test_long_shuffled_chain_forms_one_connected_component(spark):
    chain = random.Random(1).sample(range(10, 50), 40)
    edges_df = make_df(
        spark, "a INT, b INT", [*pairwise(chain), (2, 1), (1, 2), (3, 3)]
    )
    initial_folders = list_staging_folders(spark)
    with Steps(spark) as steps:
        assert_rows(
            graph.connected_components(edges_df, steps),
            [(1, 1), (2, 1), *((node, 10) for node in chain)],
        )
        assert len(list_staging_folders(spark) - initial_folders) == 1
    assert list_staging_folders(spark) == initial_folders


def test_bfs_has_no_hop_limit_and_cleans_up_staging_folders(spark):
    memberships_df = make_df(
        spark,
        "node INT, group INT",
        [(group + offset, group) for group in range(100) for offset in (0, 1)],
    )
    initial_folders = list_staging_folders(spark)
    nearest_df = graph.find_nearest_sources(
        memberships_df.coalesce(1), make_df(spark, "node INT", [(0,)])
    )
    assert_rows(nearest_df, [(node, node, 0) for node in range(101)])
    assert list_staging_folders(spark) == initial_folders


def test_bfs_breaks_distance_ties_by_smallest_source(spark):
    path = ["z", "p", "q", "middle", "r", "s", "a"]
    memberships = [
        (node, group) for group, pair in enumerate(pairwise(path)) for node in pair
    ] + [("apart", 99)]
    sources = ["z", "a", "idle"]
    nearest_df = graph.find_nearest_sources(
        make_df(spark, "node STRING, group INT", memberships),
        make_df(spark, "node STRING", zip(sources)),
    )
    assert ("middle", 3, "a") in collect_rows(nearest_df)
    assert_rows(nearest_df, multi_source_bfs(memberships, sources))


def test_flagged_user_reach_uses_top_offenders_as_sources(spark, data_dir):
    flags = pq.read_table(data_dir / "archived_anomalies.parquet").to_pylist()
    ranked_flags = sorted(
        (-flag["user_edit_count"], flag["user"])
        for flag in flags
        if flag["user"] is not None
    )
    offenders = list(dict.fromkeys(user for _, user in ranked_flags))[:20]
    memberships = [
        (e["user"], (e["namespace"], e["title"]))
        for e in read_stored_events(data_dir, "user", "title")
    ]
    assert_rows(
        queries.flagged_user_reach(spark, str(data_dir)),
        multi_source_bfs(memberships, offenders),
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(1, 2), Fraction(4, 5)])
def test_finds_all_pairs_meeting_jaccard_threshold(spark, threshold, tiny_parts):
    rng = random.Random(5)
    base_sets = [rng.sample(range(1, 200), size) for size in (3, 6, 10, 20, 40)]
    sets = {
        f"owner{i:02}": {
            0,
            *(item for item in rng.choice(base_sets) if rng.random() < 0.8),
        }
        for i in range(60)
    }
    sets |= {"twin": sets["owner01"], "loner": {0, 300, 301}}
    expected = [
        (a, b, len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(sorted(sets.items()), 2)
        if min(len(set_a), len(set_b)) >= 3
        and Fraction(len(set_a & set_b), len(set_a | set_b)) >= threshold
    ]
    memberships_df = make_df(
        spark,
        "owner STRING, item INT",
        [(owner, item) for owner in sets for item in sets[owner]],
    )
    assert_rows(find_similar_sets(memberships_df, threshold, min_size=3), expected)


def test_finds_small_similar_sets_with_one_shared_item(spark):
    memberships_df = make_df(
        spark,
        "owner STRING, item INT",
        [("a", 1), ("b", 1), ("b", 2), ("c", 2), ("c", 3)],
    )
    assert_rows(
        find_similar_sets(memberships_df, Fraction(1, 3)),
        [("a", "b", 1, 1 / 2), ("b", "c", 1, 1 / 3)],
    )


def test_item_pair_blocking_reduces_candidates_for_small_sets_of_frequent_items(
    spark, monkeypatch
):
    rng = random.Random(3)
    candidate_counts = []
    original_verify = similarity._verified
    rows = [
        (owner, item) for owner in range(2_000) for item in rng.sample(range(200), 6)
    ]

    def count_and_verify(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(similarity, "_verified", count_and_verify)
    pair_blocking_df = find_similar_sets(
        make_df(spark, "owner INT, item INT", rows), Fraction(1, 2)
    )
    monkeypatch.setattr(similarity, "_LARGEST_WITH_PAIRS", 0)
    assert_rows(
        pair_blocking_df,
        collect_rows(
            find_similar_sets(
                make_df(spark, "owner INT, item INT", rows), Fraction(1, 2)
            )
        ),
    )
    assert 10 * candidate_counts[0] < candidate_counts[1]
