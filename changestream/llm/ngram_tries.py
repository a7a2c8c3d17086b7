"""Build and query n-gram model files. Each is written by one task and later memory-mapped by one task at a time.

A vocabulary file maps word hashes to IDs and exact counts. A trie file stores the n-grams whose leading bigram
falls in its partition. With ``c`` for counts and ``m(h) = prior * sqrt(c(h))``, the model is

    P(w | h) = c(h w) / (c(h) + m(h))  +  m(h) / (c(h) + m(h)) * P(w | h without its first word)

This is Dirichlet smoothing with a prior mass that grows like a context's number of distinct continuations.
Each node stores two one-byte values: the first term, its discounted probability (``shares``), and the
coefficient of the second term when the node is the context, its backoff weight (``backoffs``).
"""

from collections.abc import Iterator, Sequence

import numpy as np

from changestream.llm import arrays
from changestream.llm.elias_fano import MonotoneSequence, StoredArrays, TrieLevel

# Quantisation codebook: probabilities from 1 down to 1e-14 in widening log-scale steps, followed by 0.
PROBABILITIES = np.append(10 ** (-14 * np.linspace(0, 1, 255) ** 1.5), 0.0)
_CERTAIN, _IMPOSSIBLE = 0, 255


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Map each positive probability to its nearest code."""
    return np.rint(
        254 * np.clip(-np.log10(probabilities) / 14, 0, 1) ** (2 / 3)
    ).astype(np.uint8)


def prior_mass(counts: np.ndarray, prior: float) -> np.ndarray:
    """Return the prior mass ``m(h)`` given to the lower-order model for each context count."""
    return prior * np.sqrt(np.maximum(counts, 1))


def backoff(counts: np.ndarray, prior: float) -> np.ndarray:
    """Return the backoff weight (the probability reserved for the lower-order model) for each context count."""
    return 1 / (1 + counts / prior_mass(counts, prior))


def build_vocabulary(
    hashes: np.ndarray, counts: np.ndarray, partition_id: int, num_partitions: int
) -> dict[str, np.ndarray]:
    """Aggregate word counts for one partition. IDs are positive, globally unique and smaller for frequent words."""
    unique_hashes, inverse = arrays.factorize(hashes)
    totals = np.bincount(inverse, counts).astype(np.int64)
    ranks = np.argsort(np.argsort(-totals, kind="stable"))
    cumulative_counts = arrays.lengths_to_offsets(np.sort(totals)[::-1])
    return {
        **MonotoneSequence.encode(unique_hashes.view(np.int64), "hashes"),
        **MonotoneSequence.encode(cumulative_counts, "running_counts"),
        "ranks": ranks.astype(np.min_scalar_type(len(ranks))),
        "numbering": np.array([partition_id + 1, num_partitions]),
    }


def look_up_words(
    vocabulary: StoredArrays | None, hashes: np.ndarray
) -> list[np.ndarray]:
    """Return the ID and count of each word. Both are 0 for out-of-vocabulary words."""
    unique_hashes, inverse = arrays.factorize(hashes)
    ids, counts = np.zeros((2, len(unique_hashes)), np.int64)
    if vocabulary is not None:
        positions, is_known = MonotoneSequence(vocabulary, "hashes").successor(
            unique_hashes.view(np.int64)
        )
        ranks = vocabulary["ranks"][positions[is_known]].astype(np.int64)
        cumulative_counts = MonotoneSequence(vocabulary, "running_counts")
        first_id, stride = vocabulary["numbering"]
        ids[is_known], counts[is_known] = (
            first_id + stride * ranks,
            cumulative_counts.at(ranks + 1) - cumulative_counts.at(ranks),
        )
    return [ids[inverse], counts[inverse]]


def build_trie(
    columns: Sequence[np.ndarray],
    counts: np.ndarray,
    first_word_counts: np.ndarray,
    prior: float,
) -> dict[str, np.ndarray]:
    """Aggregate n-gram counts and encode them as a trie, level by level.

    ``columns`` has one array of word IDs per n-gram position. Shorter n-grams are padded with 0.
    """
    trie, parent_totals = {}, np.zeros(1)
    for depth, (nodes, first_indices, parents, word_ids) in enumerate(
        iter_trie_levels(columns)
    ):
        trie |= TrieLevel.encode(parents, word_ids, len(parent_totals), str(depth))
        totals = (
            np.bincount(nodes + 1, counts)[1:]
            if depth
            else first_word_counts[first_indices]
        )
        if depth:
            trie[f"{depth}.shares"] = quantise(
                totals / (parent_totals + prior_mass(parent_totals, prior))[parents]
            )
        if 0 < depth < len(columns) - 1:
            trie[f"{depth}.backoffs"] = quantise(backoff(totals, prior))
        parent_totals = totals
    return trie


def look_up_ngrams(
    trie: StoredArrays | None, columns: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Return the quantised codes along each n-gram's trie path, starting at its second word.

    Codes alternate between discounted probability and backoff weight, starting and ending with a probability.
    An unseen prefix has a discounted probability of 0 and a backoff weight of 1.
    """
    code_fields = [
        (depth, kind)
        for depth in range(1, len(columns))
        for kind in ("shares", "backoffs")
    ][:-1]
    default_codes = {"shares": _IMPOSSIBLE, "backoffs": _CERTAIN}
    if trie is None:
        return [
            np.full(len(columns[0]), default_codes[kind], np.uint8)
            for _, kind in code_fields
        ]

    results, matched_nodes = [], np.zeros(1, np.int64)
    for depth, (nodes, _, parents, word_ids) in enumerate(iter_trie_levels(columns)):
        level, contexts = TrieLevel(trie, str(depth)), matched_nodes[parents]
        matched_nodes = np.concatenate(
            [
                level.children(contexts[chunk], word_ids[chunk])
                for chunk in arrays.pieces(len(word_ids))
            ]
        )
        hits = np.flatnonzero(matched_nodes >= 0)
        for kind in (kind for field_depth, kind in code_fields if field_depth == depth):
            codes = np.full(len(matched_nodes) + 1, default_codes[kind], np.uint8)
            codes[hits] = trie[f"{depth}.{kind}"][matched_nodes[hits]]
            results.append(codes[nodes])
    return results


def iter_trie_levels(columns: Sequence[np.ndarray]) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the trie of the given n-grams one level at a time.

    Each level contains every n-gram's node index (-1 from its first padding 0 onward), followed by each node's
    first n-gram index, parent and word ID.
    """
    nodes = np.zeros(len(columns[0]), np.int64)
    for word_ids in columns:
        keys = nodes * (word_ids.max() + 1)
        is_padding = (nodes < 0) | (word_ids == 0)
        keys += word_ids
        keys[is_padding] = 0
        ranks, first_indices = arrays.dense_ranks(keys)
        if is_padding.any():
            ranks = ranks - 1
            first_indices = first_indices[1:]
        parents, nodes = nodes[first_indices], ranks
        yield nodes, first_indices, parents, word_ids[first_indices]
