"""Vectorised tokenisation and shingling of texts into 64-bit hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from changestream.llm import arrays

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LEADING_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def find_spans(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts and lengths of the byte spans selected by ``mask``, and per-text offsets into the spans."""
    is_continuation = np.zeros(len(mask) + 1, bool)
    is_continuation[1:-1] = mask[1:] & mask[:-1]
    is_continuation[offsets] = False
    starts = np.flatnonzero(mask & ~is_continuation[:-1])
    lengths = np.flatnonzero(mask & ~is_continuation[1:]) - starts + 1
    return starts, lengths, np.searchsorted(starts, offsets)


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash the full contents of each span in eight-byte chunks."""
    uint64_view = arrays.sliding_uint64_view(np.append(data, np.zeros(8, np.uint8)))
    hashes = arrays.mix64(
        uint64_view[starts] & _LEADING_BYTE_MASKS[np.minimum(lengths, 8)]
    )
    hashes += lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, extra_chunk_counts)
    chunk_offsets = 8 * arrays.concat_ranges(1, extra_chunk_counts)
    chunks = (
        uint64_view[starts[span_ids] + chunk_offsets]
        & _LEADING_BYTE_MASKS[np.minimum(lengths[span_ids] - chunk_offsets, 8)]
    )
    chunk_hashes = arrays.mix64(arrays.mix64(chunks) + chunk_offsets.astype(np.uint64))
    hashes[long_spans] += arrays.row_sums(
        chunk_hashes, arrays.lengths_to_offsets(extra_chunk_counts)
    )
    return hashes


def word_hashes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ASCII-lowercased words and per-text offsets into them. Null texts have no words."""
    data, offsets = arrays.from_binary(pc.ascii_lower(texts))
    starts, lengths, word_offsets = find_spans(
        (data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets
    )
    return span_hashes(data, starts, lengths), word_offsets


def shingle_sets(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles, and per-text offsets into them.

    A text shorter than ``width`` words produces a single shingle, and a text with no words produces none.
    """
    words, word_offsets = word_hashes(texts)
    word_counts = np.diff(word_offsets)
    padded_starts = word_offsets[:-1] + width * np.arange(len(word_counts))
    padded = np.zeros(len(words) + width * (len(word_counts) + 1), np.uint64)
    padded[arrays.concat_ranges(padded_starts, word_counts)] = words
    window_hashes = np.zeros(len(padded) - width, np.uint64)
    for shift in range(width):
        window_hashes = arrays.mix64(window_hashes + padded[shift : shift - width])

    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingles = window_hashes[arrays.concat_ranges(padded_starts, shingle_counts)]
    offsets = arrays.lengths_to_offsets(shingle_counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    distinct_mask = arrays.mark_run_starts(shingles)
    distinct_mask[offsets[:-1][shingle_counts > 0]] = True
    return shingles[distinct_mask], arrays.lengths_to_offsets(
        arrays.row_sums(distinct_mask, offsets)
    )
