"""Tests for language identification against a reference PPM coder and on held-out documents."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from changestream.llm import queries
from changestream.llm.language import fit_identifier
from tests.llm.corpus import EDGE_CASE_TEXTS, documents

TRAINING_TEXTS = {
    "aa": ["abracadabra", "a cab, a bar", "añada"],
    "bb": ["mississippi", "sip, miss", "pipa 漢"],
}


def reference_code_length(training_texts, text, order):
    def context_byte_pairs(sample):
        data = b"\xff" * order + sample.encode()
        return [
            ([data[pos - n : pos] for n in range(order, -1, -1)], data[pos])
            for pos in range(order, len(data))
        ]

    tree = defaultdict(Counter)
    for contexts, byte in (
        pair for sample in training_texts for pair in context_byte_pairs(sample)
    ):
        for context in contexts:
            tree[context][byte] += 1
    bits = 0.0
    for contexts, byte in context_byte_pairs(text):
        excluded = set()
        for counts in (tree[context] for context in contexts if context in tree):
            total = len(counts) + sum(
                count for symbol, count in counts.items() if symbol not in excluded
            )
            bits -= math.log2((counts[byte] or len(counts)) / total)
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def training(spark):
    rows = [(text, lang) for lang, texts in TRAINING_TEXTS.items() for text in texts]
    rows += [("zzz", None), (None, "cc"), ("", "dd")]
    return documents(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference(spark, training, order):
    docs = documents(
        spark, enumerate(["abra cab", "missi", "a", "zap!", "añ漢字", "pip a bar"])
    )
    for row in fit_identifier(training, order).identify(docs).collect():
        bits = {
            lang: reference_code_length(texts, row.text, order)
            for lang, texts in TRAINING_TEXTS.items()
        }
        min_bits = min(bits.values())
        assert row.lang_pred == min(bits, key=bits.get)
        assert row.bits_per_byte == pytest.approx(min_bits / len(row.text.encode()))
        assert row.score == pytest.approx(
            1 / sum(2 ** (min_bits - lang_bits) for lang_bits in bits.values())
        )


@pytest.mark.parametrize("max_nodes", [25, 1_000])
def test_probabilities_sum_to_one_for_pruned_and_full_trees(training, max_nodes):
    for tree in fit_identifier(training, max_nodes=max_nodes).trees.values():
        for context in (b"abr", b"ssi", b"xxa", b"xyz", b"\xff\xff\xff"):
            ngrams = int.from_bytes(context, "big") << 8 | np.arange(256)
            assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_held_out_accuracy_on_sample_data(spark, sample_tables, sample_docs):
    held_out = (
        queries.document_languages(spark, str(sample_tables))
        .filter("held_out")
        .join(sample_docs, "doc_id")
    )
    assert (
        held_out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[
            0
        ]
        > 0.97
    )


def test_edge_case_rows_and_tie_breaking(odd_docs):
    tied_docs = odd_docs.withColumn(
        "lang", F.explode(F.array(F.lit("yy"), F.lit("xx")))
    )
    rows = (
        fit_identifier(tied_docs)
        .identify(odd_docs)
        .select("lang_pred", "score", "`a.b`")
        .collect()
    )
    letter_mask = [
        any(map(str.isalpha, text or ""))
        for text in [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[3], None]
    ]
    assert rows == [
        ("xx", 0.5, "extra") if has_letter else ("und", 0, "extra")
        for has_letter in letter_mask
    ]


def test_filters_out_texts_in_unknown_languages(spark, training):
    docs = documents(spark, enumerate(["a bar", "1234", None, "Ωμέγα"]))
    assert [
        row.text for row in fit_identifier(training).keep_identified(docs).collect()
    ] == ["a bar"]


def test_empty_input(no_docs, odd_docs):
    identifier = fit_identifier(no_docs)
    assert identifier.identify(no_docs).collect() == []
    assert identifier.identify(odd_docs).select(
        "lang_pred", "score"
    ).distinct().collect() == [("und", 0)]
