"""Tests comparing the shingle-based Jaccard similarity join with a brute-force all-pairs reference."""

import itertools
import random

import numpy as np
import pytest

from changestream.llm import arrays
from changestream.llm.jaccard import JaccardJoin, PrefixIndex
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_words,
    reference_components,
    documents,
    tokenize_words,
)


def make_shingles(text, width=5):
    words = tokenize_words(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def reference_similar_pairs(sets, percent=75):
    return {
        (left, right): len(sets[left] & sets[right]) / len(sets[left] | sets[right])
        for left, right in itertools.combinations(sorted(sets), 2)
        if not sets[left].isdisjoint(sets[right])
        and 100 * len(sets[left] & sets[right])
        >= percent * len(sets[left] | sets[right])
    }


def assert_clusters(result, texts, width=5, percent=75):
    sets = {doc_id: make_shingles(text, width) for doc_id, text in texts.items()}
    expected = reference_components(sets, reference_similar_pairs(sets, percent))
    assert sorted(result.collect()) == [
        (doc_id, len(sets[doc_id]), *expected[doc_id]) for doc_id in sorted(sets)
    ]


def generate_near_duplicates(rng):
    """Generate texts with edit chains, one large near-duplicate cluster, exact duplicates and shared boilerplate."""
    boilerplate, texts = generate_words(rng, 40), []
    for cluster_size, length in [
        (120, 90),
        *((rng.randint(1, 6), rng.randint(1, 120)) for _ in range(50)),
    ]:
        cluster = [boilerplate * rng.randint(0, 1) + generate_words(rng, length)]
        while len(cluster) < cluster_size:
            words = list(rng.choice(cluster[:3]))
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 3)] = generate_words(
                rng, rng.randint(0, 3)
            )
            cluster.append(words or ["w0"])
        texts += [" ".join(words) for words in cluster]
    return dict(zip(rng.sample(range(-(10**15), 10**15), len(texts)), texts))


def test_sample_clusters_match_brute_force(sample_docs):
    assert_clusters(
        JaccardJoin().classes(sample_docs),
        dict(sample_docs.select("doc_id", "text").collect()),
    )


def test_small_shards_and_blocks_preserve_clusters(spark, tiny_parts):
    texts = generate_near_duplicates(random.Random(1))
    join = JaccardJoin(shard_bytes=10_000, block_shingles=4_000)
    assert_clusters(join.classes(documents(spark, texts.items())), texts)


def test_each_similar_pair_of_distinct_sets_is_emitted_once(spark):
    texts = generate_near_duplicates(random.Random(2))
    edges, membership = JaccardJoin(width=3, percent=60, block_shingles=9_000).pairs(
        documents(spark, texts.items())
    )
    sets = {doc_id: make_shingles(text, 3) for doc_id, text in texts.items()}
    representatives = dict(membership.collect())
    assert representatives == {
        doc_id: min(other_id for other_id in sets if sets[other_id] == sets[doc_id])
        for doc_id in sets
    }
    expected = reference_similar_pairs(
        {doc_id: sets[doc_id] for doc_id in representatives.values()}, 60
    )
    assert sorted(edges.collect()) == [
        (*pair, similarity) for pair, similarity in sorted(expected.items())
    ]


@pytest.mark.parametrize("percent", [1, 34, 50, 75, 90, 100])
def test_prefix_index_filters_have_no_false_negatives(percent):
    rng = random.Random(percent)
    sets = {row: set(rng.sample(range(14), rng.randint(1, 14))) for row in range(200)}
    sizes = np.array([len(tokens) for tokens in sets.values()])
    index = PrefixIndex(
        np.concatenate([sorted(tokens) for tokens in sets.values()]),
        arrays.lengths_to_offsets(sizes),
        sizes,
        percent,
    )
    actual = {
        (row, probe): similarity
        for probe in range(1, 200)
        for row, similarity in zip(*index.similar(probe, probe))
    }
    assert actual == reference_similar_pairs(sets, percent)


def test_handles_edge_case_rows(odd_docs):
    rows = JaccardJoin().classes(odd_docs).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2
    singletons = {
        (doc_id, len(make_shingles(text)), doc_id, 0)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
        if doc_id not in (3, 4)
    }
    assert set(rows) == singletons | {(3, 3, 3, 2), (4, 3, 3, 2), (None, 0, None, 0)}


def test_deduplicate_keeps_one_row_per_cluster(odd_docs):
    deduplicated = JaccardJoin().deduplicate(odd_docs)
    assert deduplicated.columns == odd_docs.columns
    assert [
        row.doc_id for row in deduplicated.select("doc_id").sort("doc_id").collect()
    ] == [None, 0, 1, 2, 3, 5, 6, 7, 8, 9]


def test_handles_empty_input(no_docs):
    assert JaccardJoin().classes(no_docs).collect() == []
