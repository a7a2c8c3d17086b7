"""Tests for source mixing against hand-computed targets, and for Pareto sampling properties."""

import random

import pytest
from pyspark.sql import functions as F

from changestream.llm import queries
from changestream.llm.mixing import mix_sources, explode_copies, assign_cyclic_weights
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, tokenize_words


def summarize_by_source(mixed):
    return mixed.groupBy("source", "source_size", "target").agg(
        F.sum("taken").alias("taken"),
        F.max("size").alias("largest"),
        F.max("copies").alias("most_copies"),
        F.sum("inclusion").alias("expected"),
        F.sum(F.col("inclusion") * F.col("size")).alias("expected_words"),
        F.count_if(
            F.col("copies") > F.floor(F.try_divide("target", "source_size"))
        ).alias("sampled"),
    )


def test_redistributes_excess_from_capped_sources(spark):
    # Weights in code point order are 1, 2, 3, 1 and 2. "b" is capped immediately, "a" after the first redistribution.
    sizes = {"Z": 600, "a": 100, "b": 10, "é": 0, None: 290}
    rows = [
        ("ten " * 10 * bool(size), source)
        for source, size in sizes.items()
        for _ in range(size // 10 or 1)
    ]
    docs = documents(
        spark,
        [(doc_id, text, None, source) for doc_id, (text, source) in enumerate(rows)],
    )
    mixed = mix_sources(docs, assign_cyclic_weights(docs))
    sources = {row.source: row for row in summarize_by_source(mixed).collect()}
    assert {name: row.source_size for name, row in sources.items()} == sizes
    targets = {"Z": 670 / 3, "a": 300, "b": 30, "é": 0, None: 1340 / 3}
    assert {name: row.target for name, row in sources.items()} == pytest.approx(targets)
    assert {name: row.taken for name, row in sources.items()} == {
        "Z": 220,
        "a": 300,
        "b": 30,
        "é": 0,
        None: 450,
    }
    assert explode_copies(mixed).select("doc_id", "copy").distinct().count() == 100


def test_samples_have_fixed_size_and_approximate_target(spark, sample_tables):
    sources = summarize_by_source(
        queries.source_mix(spark, str(sample_tables))
    ).collect()
    assert sum(row.target for row in sources) == pytest.approx(
        sum(row.source_size for row in sources)
    )
    for row in sources:
        assert row.sampled == round(row.expected) and row.most_copies <= 3
        assert row.expected_words == pytest.approx(row.target % row.source_size)
        assert abs(row.taken - row.target) < min(0.05 * row.target, row.largest / 2)


def test_sampling_rates_match_inclusion_probabilities(spark):
    rng = random.Random(0)
    docs = documents(
        spark,
        [
            (doc_id, "w " * rng.choice([1, 2, 4, 40]), None, "only")
            for doc_id in range(8_000)
        ],
    )
    weights = assign_cyclic_weights(docs)
    mixed = mix_sources(docs, weights, total_share=0.92, size_power=1, balance=1)
    rates = (
        mixed.groupBy("size", "inclusion").agg(F.avg("copies")).sort("size").collect()
    )
    assert [row.inclusion / rates[0].inclusion for row in rates[:3]] == pytest.approx(
        [1, 2, 4]
    )
    assert rates[3][1:] == (1, 1) and [row[2] for row in rates] == pytest.approx(
        [row[1] for row in rates], abs=0.03
    )
    repartitioned = mix_sources(
        docs.repartition(7), weights, total_share=0.92, size_power=1, balance=1
    )
    assert sorted(repartitioned.select("doc_id", "copies").collect()) == sorted(
        mixed.select("doc_id", "copies").collect()
    )


def test_edge_case_rows(odd_docs):
    mixed = mix_sources(odd_docs, assign_cyclic_weights(odd_docs))
    sizes = sorted(
        len(tokenize_words(text))
        for text in [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[3], None]
    )
    rows = mixed.select("size", "taken", "copies", "rate", "`a.b`").collect()
    assert sorted(rows) == [
        (size, size, min(size, 1), "extra", "extra") for size in sizes
    ]


def test_excludes_source_without_weight(spark):
    docs = documents(
        spark, [(1, "a b c d", None, "unwanted"), (2, "a", None, "wanted")]
    )
    mixed = mix_sources(
        docs,
        spark.createDataFrame(
            [("wanted", 1), ("absent", 5)], "source string, weight int"
        ),
    )
    assert sorted(mixed.select("doc_id", "target", "copies").collect()) == [
        (1, 0, 0),
        (2, 3, 3),
    ]


def test_empty_input(no_docs):
    assert mix_sources(no_docs, assign_cyclic_weights(no_docs)).collect() == []
