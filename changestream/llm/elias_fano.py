"""Elias-Fano sequences and the trie levels built on them (Pibiri and Venturini, 2017).

Both are stored as plain named arrays, so they can be read directly from a memory-mapped file. All queries are vectorised.
"""

from collections.abc import Mapping
from functools import cached_property

import numpy as np

from changestream.llm import arrays

StoredArrays = Mapping[str, np.ndarray]

# A low part must fit in a single unaligned 8-byte read.
_MAX_LOW_BITS = 56


class MonotoneSequence:
    """A non-decreasing integer sequence encoded in about ``2 + log2(last / count)`` bits per value.

    The low parts of the values are bit-packed, and value ``i`` sets bit ``i + high part`` of a bit vector.
    A task runs about as many queries as there are values, so the select indexes (which locate the n-th set
    or unset bit) are built lazily rather than stored.
    """

    def __init__(self, stored: StoredArrays, name: str) -> None:
        self.count, self._low_bits, self._last = stored[f"{name}.shape"].tolist()
        self._lows = arrays.sliding_uint64_view(stored[f"{name}.lows"])
        self._highs = stored[f"{name}.highs"]

    @staticmethod
    def encode(values: np.ndarray, name: str) -> dict[str, np.ndarray]:
        """Encode ``values`` as named arrays."""
        max_value = int(values.max(initial=0))
        low_bits = min(
            max((max_value // max(len(values), 1)).bit_length() - 1, 0), _MAX_LOW_BITS
        )
        value_bytes = values.astype("<i8").view(np.uint8).reshape(-1, 8)
        lows = np.packbits(
            np.unpackbits(value_bytes, axis=1, count=low_bits, bitorder="little"),
            bitorder="little",
        )
        bit_vector = np.zeros((max_value >> low_bits) + len(values) + 1, bool)
        bit_vector[(values >> low_bits) + np.arange(len(values))] = True
        return {
            f"{name}.shape": np.array([len(values), low_bits, max_value]),
            f"{name}.lows": np.append(lows, np.zeros(8, np.uint8)),
            f"{name}.highs": np.packbits(bit_vector),
        }

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at ``positions``."""
        return (
            self._set_bits[positions] - positions
        ) << self._low_bits | self._low_parts(positions)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of the first value at or above each target, and whether it is an exact match.

        Values with the same high part lie between two unset bits; that range is binary searched by low part.
        """
        above_max = targets > self._last
        high = np.minimum(targets, self._last) >> self._low_bits
        low = targets & (1 << self._low_bits) - 1
        start = np.where(high > 0, self._unset_bits[high - 1] - high + 1, 0)
        end = self._unset_bits[high] - high
        active = np.flatnonzero(start < end)
        lower, count, target_lows = start[active], (end - start)[active], low[active]
        while len(active):
            half = count >> 1
            is_below = self._low_parts(lower + half) < target_lows
            start[active] = lower = lower + is_below * (count - half)
            unresolved = np.flatnonzero(half)
            active, lower, count, target_lows = (
                array[unresolved] for array in (active, lower, half, target_lows)
            )
        return np.where(above_max, self.count, start), ~above_max & (start < end) & (
            self._low_parts(start) == low
        )

    @cached_property
    def _set_bits(self) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(self._highs).view(bool))

    @cached_property
    def _unset_bits(self) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(~self._highs).view(bool))

    def _low_parts(self, positions: np.ndarray) -> np.ndarray:
        if not self._low_bits:
            return np.zeros_like(positions)
        bit_offsets = positions * self._low_bits
        return (
            self._lows[bit_offsets >> 3].view(np.int64) >> (bit_offsets & 7)
            & (1 << self._low_bits) - 1
        )


class TrieLevel:
    """The nodes at one depth of a trie, sorted by parent and then by word id, which must be positive.

    ``pointers`` holds the position of each parent's first child. Each parent's word ids are offset by the last
    value stored before them, which makes the whole level a single monotone sequence.
    """

    def __init__(self, stored: StoredArrays, name: str) -> None:
        self._pointers = MonotoneSequence(stored, f"{name}.pointers")
        self._words = MonotoneSequence(stored, f"{name}.words")

    @staticmethod
    def encode(
        parents: np.ndarray, word_ids: np.ndarray, parent_count: int, name: str
    ) -> dict[str, np.ndarray]:
        """Encode a trie level as named arrays."""
        pointers = arrays.lengths_to_offsets(
            np.bincount(parents, minlength=parent_count)
        )
        gaps = np.where(
            arrays.mark_run_starts(parents), word_ids, np.diff(word_ids, prepend=0)
        )
        prefix_sums = arrays.lengths_to_offsets(gaps)
        return MonotoneSequence.encode(
            pointers, f"{name}.pointers"
        ) | MonotoneSequence.encode(prefix_sums, f"{name}.words")

    def children(self, parents: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return the child node for each parent and word id, or -1 if there is none (always for parent -1 or word 0)."""
        nodes = np.full(len(parents), -1)
        valid_indices = np.flatnonzero((parents >= 0) & (word_ids > 0))
        run_offsets = arrays.run_offsets(arrays.mark_run_starts(parents[valid_indices]))
        run_parents = parents[valid_indices[run_offsets[:-1]]]
        run_lengths = np.diff(run_offsets)
        bases = self._words.at(self._pointers.at(run_parents))
        ends = self._pointers.at(run_parents + 1)
        positions, is_match = self._words.successor(
            np.repeat(bases, run_lengths) + word_ids[valid_indices]
        )
        nodes[valid_indices] = np.where(
            is_match & (positions <= np.repeat(ends, run_lengths)), positions - 1, -1
        )
        return nodes
