"""Tests for similarity digests, using a reference implementation of feature selection and edited texts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from changestream.llm import arrays, fingerprints
from changestream.llm.fingerprints import (
    compare_digests,
    digest_texts,
    fingerprint,
    fit_rarity_ranks,
    fingerprint_similarity,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_words


@pytest.fixture(scope="module")
def rarity(sample_docs):
    return fit_rarity_ranks(sample_docs)


def generate_text(seed, num_words):
    return " ".join(generate_words(random.Random(seed), num_words, 10**6))


def test_rolling_entropy_matches_per_window_entropy():
    data = (generate_text(0, 80) + "a" * 90).encode() + bytes(range(256))
    histograms = (
        Counter(data[start : start + 64]).values() for start in range(len(data) - 63)
    )
    expected = [
        -sum(count / 64 * math.log2(count / 64) for count in counts) / 6 * 1000
        for counts in histograms
    ]
    assert fingerprints.entropy_classes(
        np.frombuffer(data, np.uint8)
    ) + 0.5 == pytest.approx(expected, abs=0.51)


def test_feature_selection_matches_sliding_window_voting(rarity):
    texts, expected, offset = (
        [
            generate_text(1, 300),
            "x" * 500,
            generate_text(2, 50),
            generate_text(3, 30) * 4,
        ],
        [],
        0,
    )
    for text in texts:
        ranks = rarity[
            fingerprints.entropy_classes(np.frombuffer(text.encode(), np.uint8))
        ]
        votes = Counter(
            start + ranks[start : start + 64].argmin()
            for start in range(len(ranks) - 63)
        )
        expected += sorted(
            offset + pos
            for pos, count in votes.items()
            if count >= 16 and ranks[pos] <= 1000
        )
        offset += len(text)
    assert (
        fingerprints.select_features(
            *arrays.from_binary(pa.array(texts)), rarity
        ).tolist()
        == expected
    )


def test_rarity_ranks_are_ordered_by_corpus_frequency(sample_docs, rarity):
    texts = (
        np.frombuffer(row.text.encode(), np.uint8) for row in sample_docs.collect()
    )
    class_counts = np.bincount(
        np.concatenate([fingerprints.entropy_classes(text) for text in texts]),
        minlength=1001,
    )
    assert (np.diff(class_counts[101:][np.argsort(rarity[101:])]) >= 0).all()


def test_digest_is_independent_of_other_texts_in_batch(rarity):
    texts = [
        generate_text(4, 400)[:length]
        for length in (0, 1, 63, 64, 65, 126, 127, 128, 191, 192, 700, 64, 2_000)
    ]
    batch_digests = digest_texts(
        rarity, pa.array([generate_text(5, 300_000), *texts])
    ).to_pylist()[1:]
    assert batch_digests == [
        digest_texts(rarity, pa.array([text]))[0].as_py() for text in texts
    ]


@pytest.mark.parametrize("words", [300, 20_000])
def test_similarity_scales_with_text_overlap(rarity, words):
    text = generate_text(6, words)
    other = generate_text(7, words)
    variants = [
        text[: int(overlap * len(text))] + other[int(overlap * len(text)) :]
        for overlap in (1, 0.9, 0.5, 0)
    ]
    original, excerpt, *digests = digest_texts(
        rarity, pa.array([text, text[700:1_900], *variants])
    ).to_pylist()
    assert [compare_digests(original, digest) for digest in digests] == pytest.approx(
        [1, 0.9, 0.45, 0], abs=0.12
    )
    assert (
        compare_digests(original, excerpt) == compare_digests(excerpt, original) > 0.9
    )


def test_handles_edge_case_rows(odd_docs, rarity):
    digest = fingerprint(F.col("text"), rarity)
    other_digests = [
        digest,
        fingerprint(F.lit(EDGE_CASE_TEXTS[3]), rarity),
        F.lit(None).cast("binary"),
    ]
    rows = odd_docs.select(
        digest, *(fingerprint_similarity(digest, other) for other in other_digests)
    ).collect()
    texts = [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[3], None]
    assert [row[1:] for row in rows] == [
        (1, text == EDGE_CASE_TEXTS[3], None) for text in texts
    ]
    assert [bool(row[0]) for row in rows] == [bool(text) for text in texts]


def test_handles_empty_input(no_docs):
    rarity = fit_rarity_ranks(no_docs)
    assert (
        rarity[1000] == 0
        and no_docs.select(fingerprint(F.col("text"), rarity)).collect() == []
    )
