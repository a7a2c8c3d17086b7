"""Tests for the n-gram model against a dictionary-based reference implementation."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from changestream.llm import ngram_tries, queries, storage
from changestream.llm.elias_fano import MonotoneSequence
from changestream.llm.lookups import Shards
from changestream.llm.ngram_model import NgramModel, NgramTrainer
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_words, documents, tokenize_words

END_TOKEN = " "


def quantised(probability):
    return ngram_tries.PROBABILITIES[ngram_tries.quantise(probability)]


class ReferenceModel:
    """Dictionary-based version of the n-gram model. ``stored`` is applied wherever the real model quantises."""

    def __init__(self, texts, order, prior, stored=quantised):
        self.order = order
        self.prior = prior
        self.stored = stored
        self.counts = Counter()
        for tokens in ((END_TOKEN, *tokenize_words(text), END_TOKEN) for text in texts):
            ends = range(2, len(tokens) + 1)
            self.counts.update(
                tokens[end - n : end]
                for end in ends
                for n in range(1, min(order, end) + 1)
            )
        unigram_counts = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]
        self.total = sum(unigram_counts)
        self.distinct = len(unigram_counts)

    def probability(self, context, token):
        if not context:
            return (self.counts[token,] + 1) / (self.total + self.distinct + 1)
        context_count = self.counts[context]
        count = self.counts[(*context, token)]
        mass = self.prior * math.sqrt(max(context_count, 1))
        discounted = self.stored(count / (context_count + mass)) if count else 0
        backoff = mass / (context_count + mass)
        return discounted + (
            self.stored(backoff) if len(context) > 1 else backoff
        ) * self.probability(context[1:], token)

    def row(self, text):
        tokens = (END_TOKEN, *tokenize_words(text), END_TOKEN)
        contexts = [
            tokens[max(pos - self.order + 1, 0) : pos] for pos in range(1, len(tokens))
        ]
        return (
            len(contexts),
            sum(self.counts[token,] > 0 for token in tokens[1:]),
            sum(math.log10(self.probability((), token)) for token in tokens[1:]),
            sum(
                math.log10(min(self.probability(*pair), 1))
                for pair in zip(contexts, tokens[1:])
            ),
        )


@given(
    st.lists(st.integers(0, 2**62 - 1) | st.integers(0, 300), min_size=1),
    st.lists(st.integers(0, 400)),
)
def test_monotone_sequence_returns_values_and_successors(values, extra_targets):
    values = np.sort(values)
    sequence = MonotoneSequence(MonotoneSequence.encode(values, "any"), "any")
    targets = np.concatenate([values, values + 1, np.array(extra_targets, np.int64)])
    positions, is_match = sequence.successor(targets)
    assert sequence.at(np.arange(len(values))).tolist() == values.tolist()
    assert positions.tolist() == np.searchsorted(values, targets).tolist()
    assert is_match.tolist() == [target in set(values) for target in targets]


def test_monotone_sequence_is_compact_and_supports_memory_mapping(tmp_path):
    values = np.sort(np.random.default_rng(0).integers(0, 100_000 << 7, 100_000))
    storage.save_arrays(
        f"file:{tmp_path}/a level", MonotoneSequence.encode(values, "any")
    )
    stored = storage.load_arrays(f"file:{tmp_path}/a level")
    assert 8 * (tmp_path / "a level").stat().st_size < 11 * len(values)
    assert not any(array.flags.owndata for array in stored.values())
    assert np.array_equal(
        MonotoneSequence(stored, "any").at(np.arange(len(values))), values
    )


def test_smoothed_probabilities_sum_to_one():
    reference = ReferenceModel(["a b a b c", "b a", ""], order=3, prior=2, stored=float)
    for context in [
        (END_TOKEN,),
        (END_TOKEN, "a"),
        ("a", "b"),
        ("c", "a"),
        ("a", "unknown"),
    ]:
        assert sum(
            reference.probability(context, token)
            for token in ("a", "b", "c", END_TOKEN, "unknown")
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_match_reference_with_many_tries_and_skewed_bigram(
    spark, tmp_path, order
):
    rng = random.Random(order)
    texts = [
        " of the ".join(generate_words(rng, rng.randint(0, 60), 2_000))
        + " so so" * rng.randint(0, 9)
        for _ in range(200)
    ]
    trained = NgramTrainer(order, 2.0, 6_000).train(
        documents(spark, enumerate(texts[:150])), f"{tmp_path}/model"
    )
    assert trained.tries > 5 and bool(trained.spread_pairs) == (order > 2)
    model = NgramModel.load(spark, trained.folder)
    reference = ReferenceModel(texts[:150], order, 2.0)
    assert (model.train_tokens, model.distinct_tokens) == (
        reference.total,
        reference.distinct,
    )
    rows = sorted(
        model.score(documents(spark, enumerate(texts)), shard_bytes=20_000).collect()
    )
    assert [row[1:] for row in rows] == [
        pytest.approx(reference.row(text)) for text in texts
    ]
    unquantised = ReferenceModel(texts[:150], order, 2.0, stored=float)
    assert [row.score for row in rows] == [
        pytest.approx(unquantised.row(text)[3], rel=0.03) for text in texts
    ]


def test_batched_train_and_score_matches_separate_calls(spark):
    rng = random.Random(0)
    docs = documents(
        spark, [(doc_id, " ".join(generate_words(rng, 20))) for doc_id in range(500)]
    )
    is_train = F.col("doc_id") < 30
    shard_bytes = 10_000 // spark.sparkContext.defaultParallelism
    assert len(list(Shards.of_texts(docs, shard_bytes).waves(2))) == 2
    _, scores = NgramTrainer(shard_bytes=shard_bytes).train_and_score(docs, is_train)
    assert sorted(scores.collect()) == sorted(
        NgramTrainer().train(docs.filter(is_train)).score(docs).collect()
    )


def test_outperforms_unigram_baseline_on_held_out_documents(spark, sample_tables):
    scores = queries.language_model_scores(spark, str(sample_tables))
    held_out = (
        scores.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert 0 > held_out[0] > held_out[1]
    assert (
        scores.filter("NOT held_out")
        .agg(F.sum("n_tokens") == F.max("train_tokens"))
        .first()[0]
    )


def test_edge_case_rows(odd_docs):
    model = NgramTrainer(shard_bytes=100_000).train(odd_docs)
    reference = ReferenceModel(
        [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[3], None], model.order, model.prior
    )
    rows = model.score(odd_docs).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2
    for row in rows:
        assert row[1:] == pytest.approx(
            reference.row(None if row.doc_id is None else EDGE_CASE_TEXTS[row.doc_id])
        )


def test_empty_input(spark, no_docs):
    model = NgramTrainer().train(no_docs)
    assert model.score(no_docs).collect() == []
    assert model.score(documents(spark, [(1, "two words")])).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]
