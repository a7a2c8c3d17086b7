"""Property-based tests comparing the array and word helpers with pure-Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from changestream.llm import arrays, words
from tests.llm.corpus import tokenize_words

NON_NEGATIVE_INT_LISTS = st.lists(st.integers(0, 300) | st.integers(0, 2**63 - 1))


@settings(deadline=None)
@given(st.lists(NON_NEGATIVE_INT_LISTS, min_size=1), st.sampled_from([1, 3_000]))
def test_varints_round_trip_per_row(rows, repeats):
    rows = [np.array(row * repeats, np.int64) for row in rows]
    packed = arrays.to_varints(
        np.concatenate(rows), arrays.lengths_to_offsets([len(row) for row in rows])
    )
    for i, row in enumerate(rows):
        assert np.array_equal(arrays.from_varints(packed[i : i + 1]), row)


@given(NON_NEGATIVE_INT_LISTS)
def test_dense_ranks_returns_ranks_and_first_indices(keys):
    distinct_keys = sorted(set(keys))
    ranks, first_indices = arrays.dense_ranks(np.array(keys, np.int64))
    assert ranks.tolist() == [distinct_keys.index(key) for key in keys]
    assert first_indices.tolist() == [keys.index(key) for key in distinct_keys]


@settings(deadline=None)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.text("aA\x00 \n", max_size=60)
        | st.text("ab", min_size=7),
        min_size=1,
    )
)
def test_word_hashes_match_iff_words_match(texts):
    hashes, offsets = words.word_hashes(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in tokenize_words(text)]
    assert np.diff(offsets).tolist() == [len(tokenize_words(text)) for text in texts]
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))
