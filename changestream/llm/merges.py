"""Priority queue for byte-pair encoding (BPE) merges, with deterministic dropout based on a keyed hash.

The queue holds every adjacent symbol pair that forms a vocabulary piece. The best-ranked pair is popped,
leftmost first on ties, and merged unless its hash selects it for dropout (Provilkov et al., "BPE-Dropout",
2020). A dropped pair is not requeued, but either symbol may still merge with its other neighbour.
"""

import heapq
from collections.abc import Mapping
from functools import cached_property

import numpy as np
import pandas as pd

from changestream.llm import arrays

# Runs no longer than the largest width are bucketed by length and merged in vectorised batches.
_WIDTHS = (3, 5, 7, 10, 16, 32, 64)
_COLUMN_BITS = 6
_EMPTY = np.iinfo(np.int32).max

# Sentinel for an out-of-vocabulary symbol. It also marks positions vacated by a merge.
NO_SYMBOL = (1 << 24) - 1


class MergeTable:
    """Lookup table from a pair of pieces to their merged piece and its merge rank."""

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray) -> None:
        merges = {
            ids[piece[:split]] << 24 | ids[piece[split:]]: piece_id
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        bigrams = {
            ids[a] << 24 | ids[b]
            for piece in ids
            for a, b in zip(piece, piece[1:])
            if a in ids and b in ids
        }
        self._pair_keys = np.fromiter(merges, np.int64)
        self._pairs = pd.Index(_hash_keys(self._pair_keys))
        self._touching = pd.Index(_hash_keys(np.fromiter(bigrams, np.int64)))
        self._pieces = np.array([*merges.values(), -1])
        self.ranks = np.unique(-scores, return_inverse=True)[1]

    @cached_property
    def by_pair(self) -> dict[int, tuple[int, int]]:
        """Mapping from ``left << 24 | right`` to ``(rank, piece id)``, for single-pair lookups."""
        return dict(
            zip(
                self._pair_keys.tolist(),
                zip(self.ranks[self._pieces].tolist(), self._pieces.tolist()),
            )
        )

    def pieces(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece id for each pair, or -1 if there is none."""
        return self._pieces[self._pairs.get_indexer(_hash_keys(left << 24 | right))]

    def can_touch(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each character pair is adjacent in any piece. If not, no merge can span the pair."""
        return self._touching.get_indexer(_hash_keys(left << 24 | right)) >= 0


class MergeQueue:
    """Merges a sequence of single-character ``symbols`` in place. ``keys`` holds a dropout hash key per position."""

    def __init__(
        self, table: MergeTable, symbols: np.ndarray, keys: np.ndarray, dropout: float
    ) -> None:
        self._table = table
        self._symbols = symbols
        self._keys = keys
        self._skip_below = round(dropout * (1 << 53))
        self._next = np.arange(1, len(symbols) + 1)
        self._previous = np.arange(-1, len(symbols) - 1)
        self._offered = np.full(len(symbols), -1)

    def run(self, text_starts: np.ndarray) -> None:
        """Apply merges until the queue is empty, without crossing text boundaries."""
        is_run_start = np.ones(len(self._symbols), bool)
        is_run_start[1:] = ~self._table.can_touch(self._symbols[:-1], self._symbols[1:])
        is_run_start[text_starts] = True
        offsets = arrays.run_offsets(is_run_start)
        starts, lengths = offsets[:-1], np.diff(offsets)
        self._previous[starts] = self._next[offsets[1:] - 1] = -1
        for prev_width, width in zip((1, *_WIDTHS), _WIDTHS):
            bucket = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            self._merge_side_by_side(starts[bucket], lengths[bucket], width)
        for run in np.flatnonzero(lengths > _WIDTHS[-1]):
            self._merge_from_heap(slice(offsets[run], offsets[run + 1]))

    def _merge_side_by_side(
        self, starts: np.ndarray, lengths: np.ndarray, width: int
    ) -> None:
        """Merge a batch of runs, with one queue column per run. Each step applies the best merge of every run."""
        queue = np.full((width, len(starts)), _EMPTY, np.int32)
        flat_queue = queue.ravel()

        def enqueue(runs: np.ndarray, positions: np.ndarray) -> None:
            accepted, ranks = self._offer(positions)
            runs = runs[accepted]
            relative_positions = positions[accepted] - starts[runs]
            flat_queue[relative_positions * len(starts) + runs] = (
                ranks << _COLUMN_BITS | relative_positions
            )

        enqueue(
            np.repeat(np.arange(len(starts)), lengths - 1),
            arrays.concat_ranges(starts, lengths - 1),
        )
        while len(runs := np.flatnonzero((best := queue.min(axis=0)) != _EMPTY)):
            run_starts = starts[runs]
            positions = run_starts + (best[runs] & (1 << _COLUMN_BITS) - 1)
            prev_positions = self._previous[positions]
            for stale in (
                np.maximum(prev_positions, run_starts),
                positions,
                self._next[positions],
            ):
                flat_queue[(stale - run_starts) * len(starts) + runs] = _EMPTY
            has_prev = np.flatnonzero(prev_positions >= 0)
            has_next = self._merge(positions)
            enqueue(
                runs[np.append(has_prev, has_next)],
                np.append(prev_positions[has_prev], positions[has_next]),
            )

    def _merge_from_heap(self, run: slice) -> None:
        """Merge a long run with a heap in O(n log n); scanning its entries would take O(n^2)."""
        symbols = self._symbols[run].tolist() + [NO_SYMBOL]
        keys = self._keys[run].tolist()
        merges = self._table.by_pair
        next_positions = list(range(1, len(symbols) + 1))
        prev_positions = list(range(-1, len(symbols) - 1))
        heap = []

        def enqueue(position: int) -> None:
            pair = symbols[position] << 24 | symbols[next_positions[position]]
            if pair in merges:
                heapq.heappush(heap, (merges[pair][0], position, pair))

        for position in range(len(keys)):
            enqueue(position)
        while heap:
            _, position, pair = heapq.heappop(heap)
            right = next_positions[position]
            piece = merges[pair][1]
            is_current = pair == symbols[position] << 24 | symbols[right]
            if (
                is_current
                and _mix64_scalar(keys[position] + piece) >> 11 >= self._skip_below
            ):
                symbols[position], symbols[right] = piece, NO_SYMBOL
                next_positions[position] = next_positions[right]
                prev_positions[next_positions[position]] = position
                enqueue(position)
                if position:
                    enqueue(prev_positions[position])
        self._symbols[run] = symbols[:-1]

    def _offer(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Record candidate merges with the next symbol; return their indices into ``positions`` and their ranks.

        The dropout hash depends only on the position and the piece, so dropped merges can be filtered out
        here, before they are queued.
        """
        pieces = self._table.pieces(
            self._symbols[positions], self._symbols[self._next[positions]]
        )
        hashes = arrays.mix64(self._keys[positions] + pieces.view(np.uint64)) >> 11
        accepted = np.flatnonzero((pieces >= 0) & (hashes >= self._skip_below))
        pieces = pieces[accepted]
        self._offered[positions[accepted]] = pieces
        return accepted, self._table.ranks[pieces]

    def _merge(self, left: np.ndarray) -> np.ndarray:
        """Apply the candidate merges at positions ``left``; return the indices of those followed by a symbol."""
        right = self._next[left]
        next_positions = self._next[right]
        self._symbols[left], self._symbols[right], self._next[left] = (
            self._offered[left],
            NO_SYMBOL,
            next_positions,
        )
        has_next = np.flatnonzero(next_positions >= 0)
        self._previous[next_positions[has_next]] = left[has_next]
        return has_next


def _mix64_scalar(value: int) -> int:
    """Scalar version of :func:`changestream.llm.arrays.mix64`."""
    value = (value + 0x9E3779B97F4A7C15) % 2**64
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
    return value ^ value >> 31


def _hash_keys(keys: np.ndarray) -> np.ndarray:
    """Spread keys across hash table buckets. The multiplier is odd, so distinct keys stay distinct."""
    return keys * 0x2545F4914F6CDD1D
