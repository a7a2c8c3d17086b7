"""NumPy building blocks for working on many ragged rows at once inside a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_CACHED_ELEMENTS = 1 << 15


def pieces(length: int) -> Iterator[slice]:
    """Slices that cover a length. A chain of operations is several times faster on arrays that fit the cache."""
    return (
        slice(start, start + _CACHED_ELEMENTS)
        for start in range(0, max(length, 1), _CACHED_ELEMENTS)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, with the shifts and multipliers of SplitMix64."""
    result = values.astype(np.uint64)
    for mixed in (result[piece] for piece in pieces(len(result))):
        mixed += 0x9E3779B97F4A7C15
        mixed ^= mixed >> 30
        mixed *= 0xBF58476D1CE4E5B9
        mixed ^= mixed >> 27
        mixed *= 0x94D049BB133111EB
        mixed ^= mixed >> 31
    return result


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where rows of the given lengths start when laid end to end, and where the last one ends."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def offsets_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """The row of every element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each row, end to end."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each row; 0 for an empty one."""
    filled = bounds[1:] > bounds[:-1]
    sums = np.zeros(len(filled), np.int64 if values.dtype == bool else values.dtype)
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=sums.dtype)
    return sums


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each position differs from the one before it in any column."""
    opens = np.zeros(len(columns[0]), bool)
    opens[:1] = True
    for column in columns:
        opens[1:] |= column[1:] != column[:-1]
    return opens


def run_offsets(opens: np.ndarray) -> np.ndarray:
    """The bounds of the runs that :func:`opens_run` has marked."""
    return np.append(np.flatnonzero(opens), len(opens))


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative integers in ascending order, and their stable ``argsort``.

    Keys that leave room for their position are sorted by value with it, which is several times faster.
    """
    position_bits = len(keys).bit_length()
    bits = int(keys.max(initial=0)).bit_length() + position_bits
    if bits > 64:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    tagged = keys.astype(np.uint32 if bits <= 32 else np.uint64)
    tagged <<= position_bits
    tagged |= np.arange(len(keys), dtype=np.uint32)
    tagged.sort()
    order = np.bitwise_and(
        tagged,
        (1 << position_bits) - 1,
        out=np.empty(len(keys), np.int64),
        casting="unsafe",
    )
    tagged >>= position_bits
    return tagged, order


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """A stable ``argsort`` of non-negative integers."""
    return sort_with_indices(keys)[1]


def dense_ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rank of every key among the distinct ones, and the first position of each rank."""
    ordered, order = sort_with_indices(keys)
    opens = mark_run_starts(ordered)
    ranks = np.empty(len(keys), np.int32)
    ranks[order] = np.cumsum(opens, dtype=np.int32)
    return np.subtract(ranks, 1, dtype=np.int64), order[np.flatnonzero(opens)]


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    ordered = np.sort(values)
    return ordered[mark_run_starts(ordered)]


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and the index of every value among them. Suits many repeats."""
    encoded = pa.array(values).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    order = np.argsort(distinct)
    places = np.empty(len(order), np.int64)
    places[order] = np.arange(len(order))
    return distinct[order], places[encoded.indices.to_numpy()]


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Each row's elements as one binary value."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    content = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, content])


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """The elements and row bounds of a binary or string column. Null is an empty row."""
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, content = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    values = np.frombuffer(content[int(bounds[0]) : int(bounds[-1])], dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """A view of bytes in which element ``i`` is the little-endian 64-bit word that starts at byte ``i``."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def to_varints(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Each row of non-negative integers as one binary value, at seven bits to the byte."""
    encoded = []
    offsets = np.zeros(len(bounds), np.int64)
    for piece in pieces(len(values)):
        largest = int(values[piece].max(initial=0))
        rest = values[piece].astype(np.min_scalar_type(largest))
        sizes = np.ones(len(rest), np.uint8)
        for bits in range(7, largest.bit_length(), 7):
            sizes += (rest >= 1 << bits).view(np.uint8)
        starts = lengths_to_offsets(sizes)
        offsets += starts.take(bounds - piece.start, mode="clip")
        data = np.empty(starts[-1], np.uint8)
        places = starts[:-1]
        while len(rest):
            goes_on = rest > 0x7F
            data[places] = rest.astype(np.uint8) | goes_on.view(np.uint8) * 0x80
            longer = np.flatnonzero(goes_on)
            rest = rest.take(longer) >> 7
            places = places.take(longer) + 1
        encoded.append(data)
    return to_binary(np.concatenate(encoded), offsets)


def from_varints(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The integers of all rows that :func:`to_varints` wrote, end to end."""
    data, _ = from_binary(column)
    # Each value starts as the place of its last byte, and is then read backwards up to the end of the one before.
    result = np.flatnonzero(data <= 0x7F)
    for values in (result[piece] for piece in pieces(len(result))):
        places = values - 1
        unfinished = np.arange(len(values))
        values[:] = data.take(values)
        while len(longer := np.flatnonzero((earlier := data.take(places)) > 0x7F)):
            places = places.take(longer) - 1
            unfinished = unfinished.take(longer)
            values[unfinished] = (
                values.take(unfinished) << 7 | earlier.take(longer) & 0x7F
            )
    return result
