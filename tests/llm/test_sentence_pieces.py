"""Tests for BPE-dropout against SentencePiece and a priority-queue reference implementation."""

import heapq
import os

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from changestream.llm import arrays, queries
from changestream.llm.sentence_pieces import (
    decode,
    encode,
    encode_texts,
    load_vocabulary,
)
from tests.llm.corpus import EDGE_CASE_TEXTS

TEXTS = (
    st.text()
    | st.text("thein a-.\n", max_size=300)
    | st.builds(str.__mul__, st.text("an -"), st.integers(1, 40))
)
UNMARKED_TEXTS = TEXTS.filter(lambda text: "▁" not in text)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def model():
    return sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


def reference_bpe_merge(model, text, key, dropout):
    """Encode text by popping candidate merges from a heap one at a time, applying dropout only after each pop."""
    symbols = dict(enumerate(("▁" + text.replace(" ", "▁")) * bool(text)))
    heap = []

    def push_candidate(left):
        right = left + len(symbols[left])
        if (
            right in symbols
            and (piece_id := model.piece_to_id(symbols[left] + symbols[right])) > 258
        ):
            heapq.heappush(
                heap,
                (
                    -model.get_score(piece_id),
                    left,
                    symbols[left],
                    symbols[right],
                    piece_id,
                ),
            )

    for pos in symbols:
        push_candidate(pos)
    while heap:
        _, left, first, second, piece_id = heapq.heappop(heap)
        skipped = (
            int(arrays.mix64(np.array([key + (left << 24) + piece_id]))[0]) / 2**64
            < dropout
        )
        if (symbols.get(left), symbols.get(left + len(first))) == (
            first,
            second,
        ) and not skipped:
            symbols[left] += symbols.pop(left + len(first))
            push_candidate(left)
            push_candidate(max((pos for pos in symbols if pos < left), default=left))
    return [
        model.piece_to_id(piece)
        for symbol in symbols.values()
        for piece in (
            [symbol]
            if model.piece_to_id(symbol)
            else [f"<0x{byte:02X}>" for byte in symbol.encode()]
        )
    ]


@settings(deadline=None)
@given(
    texts=st.lists(UNMARKED_TEXTS, min_size=1),
    dropout=st.sampled_from([0, 0.1, 0.5, 1]),
)
def test_bpe_dropout_matches_reference(vocabulary, model, texts, dropout):
    ids = encode_texts(
        vocabulary, dropout, pa.array(texts), pa.array(range(len(texts)))
    ).to_pylist()
    assert ids == [
        reference_bpe_merge(model, text, key, dropout) for key, text in enumerate(texts)
    ]
    assert dropout or ids == model.encode(texts)


def test_encoding_without_dropout_matches_sentencepiece(sample_docs, vocabulary, model):
    rows = sample_docs.select(
        "text", encode(F.col("text"), F.col("doc_id"), vocabulary, dropout=0)
    ).toArrow()
    assert rows[1].to_pylist() == model.encode(rows["text"].to_pylist())


def test_segmentation_depends_on_seed_but_not_partitioning(sample_docs, vocabulary):
    def hash_encodings(docs, seed):
        token_ids = encode(F.col("text"), F.col("doc_id"), vocabulary, seed=seed)
        return dict(docs.select("doc_id", F.xxhash64(token_ids)).collect())

    baseline = hash_encodings(sample_docs, 1)
    reseeded = hash_encodings(sample_docs, 2)
    assert baseline == hash_encodings(sample_docs.repartition(5), 1)
    assert sum(
        baseline[doc_id] != reseeded[doc_id] for doc_id in baseline
    ) > 0.95 * len(baseline)


def test_round_trip_encodes_once_and_is_lossless(spark, sample_tables):
    round_trip = queries.piece_round_trip(spark, str(sample_tables))
    assert (
        round_trip._jdf.queryExecution().optimizedPlan().toString().count("xxhash64")
        == 1
    )
    assert round_trip.groupBy("lossless").count().collect() == [(True, 1000)]


def test_edge_case_rows(odd_docs, vocabulary):
    encoded = odd_docs.withColumn(
        "ids", encode(F.col("text"), F.col("doc_id"), vocabulary)
    )
    rows = encoded.select(
        "doc_id", "ids", decode(F.col("ids"), vocabulary).alias("text")
    ).collect()
    assert [row.text for row in rows] == [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[3], None]
    assert (rows[0].ids, rows[1].ids, rows[3].ids) == (None, [], rows[-2].ids)
    assert min(rows[6].ids) > 2


def test_decode_handles_special_and_invalid_ids(spark, vocabulary, model):
    ids = [1, *model.encode("fine"), None, -5, 10**6, model.piece_to_id("<0xFF>"), 2]
    df = spark.createDataFrame([(ids,)], "ids array<int>")
    assert df.select(decode(F.col("ids"), vocabulary)).first() == ("fine�",)


def test_empty_input(no_docs, vocabulary):
    assert (
        no_docs.select(
            decode(encode(F.col("text"), F.col("doc_id"), vocabulary), vocabulary)
        ).collect()
        == []
    )
