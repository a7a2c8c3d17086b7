"""Similarity digests from statistically improbable features (Roussev, 2010).

Every 64-byte window is ranked by how rare its entropy is in the corpus. A window becomes a feature if it is
the rarest in enough consecutive neighbourhoods. Selection depends only on nearby bytes, so it is unaffected
by edits elsewhere. Features are hashed into a sequence of small Bloom filters, and two digests are compared
by how far their filters' bit overlap exceeds that expected by chance.

Fingerprinting and comparison are column functions and need no shuffle.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changestream.llm import arrays, tasks, words

# Parameters from the published algorithm. Entropy is measured in thousandths of a window's maximum entropy.
WINDOW = 64
NEIGHBOURHOOD = 64
MIN_VOTES = 16
ENTROPY_CLASSES = 1001
MAX_WEAK_ENTROPY = 100
FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5

# An overlap counts as noise up to this many standard deviations above the expected random overlap.
_NOISE = 4

_UNUSABLE_RANK = ENTROPY_CLASSES
_CHUNK_BYTES = 1 << 17

# ``count * log2(count)`` in fixed point, so that a rolling sum is exact wherever it starts.
_FIXED_POINT_SCALE = 1 << 12
_ENTROPY_TERMS = np.rint(
    _FIXED_POINT_SCALE * np.arange(WINDOW + 1) * np.log2(np.arange(WINDOW + 1).clip(1))
).astype(np.int32)


def fit_rarity_ranks(docs: DataFrame) -> np.ndarray:
    """Rank entropy classes by window count across the corpus, rarest first; higher entropy ranks first on ties.

    Digests are comparable only if they were built with the same ranks, so store the ranks alongside them.
    Texts shorter than a window are ignored. If there are no windows, higher entropy counts as rarer.
    """
    partial_counts = tasks.map_batches(
        docs.select("text"), _count_classes, "entropy long, windows long"
    )
    totals = (
        partial_counts.groupBy("entropy")
        .agg(F.sum("windows").alias("windows"))
        .toArrow()
    )
    window_counts = np.zeros(ENTROPY_CLASSES, np.int64)
    window_counts[totals["entropy"].to_numpy()] = totals["windows"].to_numpy()
    ranks = np.argsort(np.lexsort((-np.arange(ENTROPY_CLASSES), window_counts)))
    ranks[: MAX_WEAK_ENTROPY + 1] = _UNUSABLE_RANK
    return ranks


def fingerprint(text: Column, rarity_ranks: np.ndarray) -> Column:
    """Compute a text's similarity digest: 256 bytes per 160 features, or about 3% of a long text.

    A text too short or too uniform to have features uses its own hash as its only feature. Null and empty
    texts produce an empty digest. Identical texts produce identical digests.
    """
    return tasks.chunked_arrow_udf(
        partial(digest_texts, rarity_ranks), "binary", _CHUNK_BYTES
    )(text)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Score the containment of the smaller digest in the larger, from 0 to 1.

    Identical digests score 1, an empty digest scores 0 against a non-empty one, and null input returns null.
    """

    def compare_batch(left_digests: pa.Array, right_digests: pa.Array) -> pa.Array:
        pairs = zip(left_digests.to_pylist(), right_digests.to_pylist())
        return pa.array(
            [None if None in pair else compare_digests(*pair) for pair in pairs],
            pa.float64(),
        )

    return tasks.chunked_arrow_udf(compare_batch, "double")(left, right)


def entropy_classes(data: np.ndarray) -> np.ndarray:
    """Return the entropy class of every complete sliding window in ``data``."""
    matches_before = np.zeros(len(data), np.uint8)
    matches_after = np.zeros(len(data), np.uint8)
    for distance in range(1, WINDOW):
        matches = (data[distance:] == data[:-distance]).view(np.uint8)
        matches_before[distance:] += matches
        matches_after[:-distance] += matches
    # When a byte enters or leaves the window, the change in the sum depends on how many equal bytes the window holds.
    term_increments = np.diff(_ENTROPY_TERMS)
    deltas = term_increments.take(matches_before)
    deltas[WINDOW:] -= term_increments.take(matches_after[:-WINDOW])
    term_sums = np.cumsum(deltas, dtype=np.int32)[WINDOW - 1 :]
    return (
        (_ENTROPY_TERMS[-1] - term_sums) * (ENTROPY_CLASSES - 1) // _ENTROPY_TERMS[-1]
    )


def select_features(
    data: np.ndarray, offsets: np.ndarray, rarity_ranks: np.ndarray
) -> np.ndarray:
    """Return feature start positions. Each neighbourhood in a text votes for its rarest window, the leftmost on ties.

    For texts too short for a full vote, the first neighbourhood's choice is selected regardless of its vote count.
    """
    index_bits = len(data).bit_length()
    dtype = np.int32 if index_bits <= 21 else np.int64
    ranks = np.full(len(data) + NEIGHBOURHOOD, _UNUSABLE_RANK, dtype)
    classes = entropy_classes(data)
    ranks[: len(classes)] = rarity_ranks.astype(dtype).take(classes)
    ranks[_tail_positions(offsets, WINDOW - 1)] = _UNUSABLE_RANK

    min_keys = (
        ranks << index_bits | np.arange(len(ranks), dtype=dtype) & (1 << index_bits) - 1
    )
    width = 1
    while width < NEIGHBOURHOOD:
        min_keys = np.minimum(min_keys[:-width], min_keys[width:])
        width = 2 * width
    sentinel = _UNUSABLE_RANK << index_bits
    sizes = np.diff(offsets)
    short_text_keys = min_keys[
        offsets[:-1][(sizes >= WINDOW) & (sizes < WINDOW + 2 * NEIGHBOURHOOD)]
    ]
    min_keys[_tail_positions(offsets, WINDOW + NEIGHBOURHOOD - 2)] = sentinel
    run_offsets = arrays.run_offsets(arrays.mark_run_starts(min_keys))
    selected = np.append(
        min_keys[run_offsets[:-1][np.diff(run_offsets) >= MIN_VOTES]], short_text_keys
    )
    return arrays.sorted_distinct(
        selected[selected < sentinel] & (1 << index_bits) - 1
    ).astype(np.int64)


def digest_texts(rarity_ranks: np.ndarray, texts: pa.Array) -> pa.Array:
    """Compute the :func:`fingerprint` digests for one batch of texts."""
    data, offsets = arrays.from_binary(texts)
    starts = select_features(data, offsets, rarity_ranks)
    rows = np.searchsorted(offsets, starts, "right") - 1
    featureless_rows = np.setdiff1d(np.flatnonzero(np.diff(offsets)), rows)
    lengths = np.append(
        np.full(len(starts), WINDOW), np.diff(offsets)[featureless_rows]
    )
    hashes = arrays.mix64(
        words.span_hashes(data, np.append(starts, offsets[featureless_rows]), lengths)
    )
    rows = np.append(rows, featureless_rows)

    # Deduplicate features within each text, keeping the first occurrence.
    order = np.lexsort((hashes, rows))
    first_indices = order[arrays.mark_run_starts(rows[order], hashes[order])]
    first_indices = first_indices[np.lexsort((first_indices, rows[first_indices]))]
    rows = rows[first_indices]
    hashes = hashes[first_indices]

    feature_counts = np.bincount(rows, minlength=len(texts))
    filter_offsets = arrays.lengths_to_offsets(
        -(-feature_counts // FEATURES_PER_FILTER)
    )
    filter_indices = (
        filter_offsets[rows]
        + arrays.concat_ranges(0, feature_counts) // FEATURES_PER_FILTER
    )
    bits = np.zeros((filter_offsets[-1], FILTER_BITS), bool)
    for _ in range(BITS_PER_FEATURE):
        hashes, bit_indices = np.divmod(hashes, FILTER_BITS)
        bits[filter_indices, bit_indices] = True
    return arrays.to_binary(np.packbits(bits), filter_offsets * (FILTER_BITS // 8))


def compare_digests(left: bytes, right: bytes) -> float:
    """Score each filter of the smaller digest by its best match in the larger; return the mean weighted by set bits."""
    if left == right:
        return 1.0
    smaller, larger = sorted(
        map(_parse_bloom_filters, (left, right)),
        key=lambda filters: (sum(n for n, _ in filters), filters),
    )
    total_score = 0.0
    for query_bits, query_filter in smaller:
        best_score = 0.0
        for target_bits, target_filter in larger:
            max_overlap = min(query_bits, target_bits)
            expected = query_bits * target_bits / FILTER_BITS
            cutoff = expected + _NOISE * math.sqrt(
                expected
                * (1 - query_bits / FILTER_BITS)
                * (1 - target_bits / FILTER_BITS)
            )
            if (overlap := (query_filter & target_filter).bit_count()) > cutoff:
                best_score = max(
                    best_score,
                    max_overlap * (overlap - cutoff) / (max_overlap - cutoff),
                )
        total_score += best_score
    return min(total_score / sum(n for n, _ in smaller), 1.0) if smaller else 0.0


def _parse_bloom_filters(digest: bytes) -> list[tuple[int, int]]:
    filter_bytes = FILTER_BITS // 8
    bitsets = (
        int.from_bytes(digest[start : start + filter_bytes], "big")
        for start in range(0, len(digest), filter_bytes)
    )
    return [(bitset.bit_count(), bitset) for bitset in bitsets]


def _tail_positions(offsets: np.ndarray, length: int) -> np.ndarray:
    """Return the last ``length`` byte positions of each text."""
    lengths = np.minimum(np.diff(offsets), length)
    return arrays.concat_ranges(offsets[1:] - lengths, lengths)


def _count_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    window_counts = np.zeros(ENTROPY_CLASSES, np.int64)
    for batch in batches:
        data, offsets = arrays.from_binary(batch["text"])
        is_valid_start = np.ones(len(data), bool)
        is_valid_start[_tail_positions(offsets, WINDOW - 1)] = False
        for start in range(0, len(data), _CHUNK_BYTES):
            classes = entropy_classes(data[start : start + _CHUNK_BYTES + WINDOW - 1])
            window_counts += np.bincount(
                classes[is_valid_start[start : start + len(classes)]],
                minlength=ENTROPY_CLASSES,
            )
    yield pa.record_batch(
        {"entropy": np.arange(ENTROPY_CLASSES), "windows": window_counts}
    )
