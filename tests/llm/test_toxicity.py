"""Tests for the toxicity classifier chain on held-out documents. All abusive words are synthetic."""

import random
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changestream.llm import queries, toxicity
from changestream.llm.tables import TABLE_SCHEMAS, read_table
from changestream.llm.toxicity import fit_chain
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_words, documents

CATEGORIES = ["insult", "threat", "toxic"]


@pytest.fixture(scope="module")
def labelled(spark):
    """Documents and labels for texts containing an insult, a threat, both or neither. Either makes a text toxic."""
    rng, texts, labels = random.Random(0), [], []
    for doc_id in range(900):
        insult = rng.random() < 0.15
        threat = rng.random() < 0.1
        words = (
            generate_words(rng, rng.randint(3, 200))
            + [f"Snarg{rng.randrange(4)}!"] * insult
            + ["“zork”"] * threat
        )
        texts.append((doc_id, " ".join(rng.sample(words, len(words)))))
        labels.append((doc_id, int(insult), int(threat), int(insult or threat)))
    return documents(spark, texts), spark.createDataFrame(
        labels, ["doc_id", *CATEGORIES]
    )


def test_predicts_all_categories_on_held_out_texts(spark, labelled):
    docs, labels = labelled
    chain = fit_chain(docs, labels.filter("doc_id < 600"), CATEGORIES)
    for row in (
        chain.score(docs.filter("doc_id >= 600")).join(labels, "doc_id").collect()
    ):
        assert [round(row[f"p_{name}"]) for name in CATEGORIES] == [
            row[name] for name in CATEGORIES
        ]
    long_text = " ".join(generate_words(random.Random(1), 200_000))
    scored = chain.score(
        documents(spark, [(0, long_text), (1, long_text + " zork")])
    ).select("p_toxic")
    assert [round(row.p_toxic) for row in scored.collect()] == [0, 1]


def test_sparsely_labelled_category_uses_previous_prediction(labelled):
    docs, labels = labelled
    sparse_labels = labels.withColumn(
        "toxic", F.when(F.col("doc_id") < 40, F.col("insult"))
    )
    chain = fit_chain(docs, sparse_labels, ["insult", "toxic"])
    assert [len(model.dense_weights) for model in chain.models.values()] == [1, 2]
    assert (
        chain.score(docs)
        .join(labels, "doc_id")
        .filter(F.round("p_toxic") != F.col("insult"))
        .count()
        < 20
    )


def test_downstream_models_train_on_out_of_fold_probabilities(labelled, monkeypatch):
    docs, labels = labelled
    noisy_labels = labels.withColumn(
        "insult", F.pmod(F.xxhash64("doc_id", F.lit("coin")), F.lit(2))
    )
    fit_calls = []
    fit_logistic = toxicity.fit_logistic

    def spy_fit_logistic(matrix, dense, target, train_mask, penalty):
        model, probabilities = fit_logistic(matrix, dense, target, train_mask, penalty)
        fit_calls.append((dense, target, train_mask, probabilities))
        return model, probabilities

    monkeypatch.setattr(toxicity, "fit_logistic", spy_fit_logistic)
    fit_chain(docs, noisy_labels, ["insult", "toxic"])
    (_, targets, _, in_sample_probs), *folds, (chain_features, *_) = fit_calls
    assert (sum(~train_mask for _, _, train_mask, _ in folds) == 1).all()
    for _, _, train_mask, probabilities in folds:
        assert np.array_equal(
            chain_features[~train_mask, 1], probabilities[~train_mask]
        )
    assert (
        np.corrcoef(targets, in_sample_probs)[0, 1]
        > 0.15
        > abs(np.corrcoef(targets, chain_features[:, 1])[0, 1])
    )


@pytest.mark.parametrize("bound", [{"max_rows": 50}, {"max_entries": 4_000}])
def test_training_sample_respects_size_limits(labelled, bound):
    limits = {"max_rows": 900, "max_entries": 10**6} | bound
    entries, targets = toxicity._sample_training_data(
        *labelled, CATEGORIES, seed=0, **limits
    )
    assert (
        20 < len(targets) <= limits["max_rows"]
        and len(entries) <= limits["max_entries"]
    )


def test_held_out_accuracy_on_sample_data(spark, sample_data):
    docs, labels = (
        read_table(spark, str(sample_data / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    folds = [F.col("doc_id") % 4 == fold for fold in range(4)]
    scored = [
        queries.fit_toxicity_chain(docs, labels.filter(~fold)).score(docs.filter(fold))
        for fold in folds
    ]
    is_flagged = (F.col("p_toxic") >= queries.TOXICITY_THRESHOLD).cast("int")
    held_out = reduce(DataFrame.union, scored).join(labels, "doc_id")
    flag_rates = dict(held_out.groupBy("toxic").agg(F.avg(is_flagged)).collect())
    assert flag_rates[1] > 0.9 and flag_rates[0] < 0.01


def test_edge_case_rows(spark, odd_docs):
    labels = [
        (0, 1, 0),
        (3, None, 0),
        (3, 1, 1),
        (4, 0, 1),
        (5, 1, None),
        (7, 1, 0),
        (9, 1, 0),
    ]
    labels += [(None, 0, 1), (77, 1, 1)]
    scored = fit_chain(
        odd_docs,
        spark.createDataFrame(labels, TABLE_SCHEMAS["labels"]),
        ["quality", "toxic"],
    ).score(odd_docs)
    assert scored.columns == [*odd_docs.columns, "p_quality"]
    scores = [row.p_toxic for row in scored.select("p_toxic").collect()]
    assert (
        len(scores) == len(EDGE_CASE_TEXTS) + 2
        and scores[3] == scores[-2] > 0.5 > scores[0] == scores[1] == scores[-1]
    )


def test_empty_input(spark, no_docs, odd_docs):
    chain = fit_chain(
        no_docs,
        spark.createDataFrame([], TABLE_SCHEMAS["labels"]),
        ["quality", "toxic"],
    )
    assert chain.score(no_docs).collect() == []
    assert chain.score(odd_docs).agg(F.max("p_toxic")).first()[0] < 0.05
