"""Exact near-duplicate detection for embeddings, prefiltered with 8-bit quantised dot products.

A unit vector ``u`` is represented as ``scale * codes + residual``, where ``codes`` are one-byte integers and
``error`` is the norm of the residual. By Cauchy-Schwarz, the cosine similarity differs from the scaled dot product
of the codes by at most ``error_u + error_v + error_u * error_v``. Only the codes are replicated to all tiles. Full
vectors are shuffled only to tiles where that bound leaves a candidate pair, and only those pairs are recomputed.

There are no false negatives, at the cost of prefiltering all pairs: the work is quadratic in the number of
distinct vectors, with bounded memory per tile.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changestream.llm import arrays, tasks, tiles
from changestream.workspace import Steps

_MAX_QUANTISED_VALUE = 127

# Well above any double-precision rounding error in the bounds themselves.
_ROUNDING_TOLERANCE = 1e-9

# Tiles are multiplied in square chunks of this size. Candidates are verified _CHUNK_CELLS components at a time.
_CHUNK_SIDE = 1 << 10
_CHUNK_CELLS = _CHUNK_SIDE**2

# Target parallelism: the block size is reduced until there are this many tiles per core.
_TILES_PER_CORE = 4


def near_duplicates(
    vectors: DataFrame, threshold: float = 0.9, block_values: int = 1 << 22
) -> DataFrame:
    """Link rows whose ``embedding`` values have a double-precision cosine similarity of at least ``threshold``.

    Returns each row's ``vec_id``, the number of other rows linked directly (``n_links``), the smallest id in its
    connected component (``component_id``), and whether that is its own id (``kept``). Null, empty and zero vectors,
    vectors with a null or non-finite component, and rows with a null id are never linked. Vectors of different
    dimensions are not compared. Repeated rows count as duplicates of each other, and extra columns are ignored.
    ``block_values`` limits the number of vector components per block; larger blocks are replicated to fewer tiles.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    with Steps(vectors.sparkSession) as steps:
        vector = F.col("embedding").cast("array<double>")
        valid_vector = F.when(
            F.col("vec_id").isNotNull() & _is_finite_nonzero(vector), vector
        )
        rows = vectors.select(
            F.col("vec_id").cast("long"), valid_vector.alias("vector")
        )
        key_columns = {
            "row": F.monotonically_increasing_id(),
            "digest": F.unhex(F.md5(F.col("vector").cast("string"))),
        }
        rows = steps.save(rows.withColumns(key_columns))
        nodes = _build_quantised_nodes(
            rows.filter(F.col("digest").isNotNull()), block_values, steps
        )

        find_candidates = partial(_find_candidate_nodes, threshold)
        candidates = tiles.map_tiles(
            _replicate_to_tiles(nodes),
            find_candidates,
            "low long, high long, node long",
        )
        tile_rows = candidates.join(
            nodes.drop("digest", "first_block", "blocks"), "node"
        )

        components = tiles.find_linked_components(
            nodes, tile_rows, partial(_find_similar_pairs, threshold), steps
        )
        members = tiles.join_node_columns(
            rows, components, n_links=F.lit(0), component_id=F.col("vec_id")
        )
        is_representative = (
            F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")
        )
        return steps.keep(
            steps.save(
                members.select("vec_id", "n_links", "component_id", is_representative)
            )
        )


def quantise(vectors: pa.ListArray) -> pa.StructArray:
    """Normalise and quantise each vector to int8, returning its ``codes``, ``scale`` and ``error``."""
    values = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    offsets = arrays.lengths_to_offsets(lengths)
    scaled = (
        values
        / np.repeat(np.maximum.reduceat(np.abs(values), offsets[:-1]), lengths)
        * _MAX_QUANTISED_VALUE
    )
    codes = np.rint(scaled)
    scale = 1 / np.sqrt(arrays.row_sums(scaled**2, offsets))
    error = scale * np.sqrt(arrays.row_sums((scaled - codes) ** 2, offsets))
    return tasks.make_struct_array(
        codes=arrays.to_binary(codes.astype(np.int8), offsets), scale=scale, error=error
    )


def _is_finite_nonzero(vector: Column) -> Column:
    all_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return all_finite & F.exists(vector, lambda value: value != 0)


def _build_quantised_nodes(
    rows: DataFrame, block_values: int, steps: Steps
) -> DataFrame:
    """Deduplicate and quantise vectors. Those of equal dimension share ``blocks`` blocks numbered from ``first_block``."""
    deduplicated = rows.groupBy("digest").agg(
        F.min("row").alias("node"),
        F.min("vec_id").alias("id"),
        F.count("*").alias("copies"),
        F.any_value("vector").alias("vector"),
    )
    nodes = steps.save(
        deduplicated.withColumn(
            "first_block", F.shiftleft(F.size("vector").cast("long"), 32)
        )
    )
    target_blocks = math.sqrt(
        2 * _TILES_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
    )
    n_blocks = F.greatest(
        F.sum(F.size("vector")) / block_values,
        F.least(F.count("*") / _CHUNK_SIDE, F.lit(target_blocks)),
    )
    block_counts = nodes.groupBy("first_block").agg(F.ceil(n_blocks).alias("blocks"))
    block = F.col("first_block") + F.pmod(F.xxhash64("digest"), "blocks")
    blocked_nodes = nodes.join(steps.save(block_counts), "first_block").withColumn(
        "block", block
    )
    quantise_udf = tasks.chunked_arrow_udf(
        quantise, "codes binary, scale double, error double"
    )
    return steps.save(
        tasks.with_udf_fields(blocked_nodes, quantise_udf, F.col("vector"))
    )


def _replicate_to_tiles(nodes: DataFrame) -> DataFrame:
    other_block = F.explode(
        F.sequence("first_block", F.col("first_block") + F.col("blocks") - 1)
    )
    tile_keys = [
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
    ]
    return nodes.withColumn("other", other_block).select(
        *tile_keys, "block", "node", "codes", "scale", "error"
    )


def _find_candidate_pairs(
    threshold: float, tile: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the pairs in a tile whose similarity upper bound reaches the threshold."""
    low_range, high_range = tiles.get_block_ranges(tile)
    if not low_range or not high_range:
        return
    codes = arrays.from_binary(tile["codes"], np.int8)[0].reshape(len(tile), -1)
    # BLAS has no integer matrix product, but float arithmetic on integers is exact while the sums fit in the mantissa.
    codes = codes.astype(
        np.float32 if codes.shape[1] * _MAX_QUANTISED_VALUE**2 < 1 << 24 else np.float64
    )
    scale = tile["scale"].to_numpy()
    error = tile["error"].to_numpy()

    # Per-row cutoff: a smaller dot product cannot reach the threshold with any other row.
    margin = threshold - _ROUNDING_TOLERANCE - error - (1 + error) * error.max()
    min_products = np.floor(
        margin / (scale * np.where(margin > 0, scale.max(), scale.min()))
    ).astype(codes.dtype)

    chunk_starts = (
        (row, col)
        for row in high_range[::_CHUNK_SIDE]
        for col in low_range[: row + _CHUNK_SIDE : _CHUNK_SIDE]
    )
    for row, col in chunk_starts:
        products = (
            codes[row : row + _CHUNK_SIDE]
            @ codes[col : min(col + _CHUNK_SIDE, low_range.stop)].T
        )
        cells = np.flatnonzero(products >= min_products[row : row + _CHUNK_SIDE, None])
        right = row + cells // products.shape[1]
        left = col + cells % products.shape[1]
        error_bound = (
            error[left]
            + error[right]
            + error[left] * error[right]
            + _ROUNDING_TOLERANCE
        )
        is_candidate = (
            products.ravel()[cells] * scale[left] * scale[right] + error_bound
            >= threshold
        ) & (left < right)
        yield left[is_candidate], right[is_candidate]


def _find_candidate_nodes(threshold: float, tile: pa.RecordBatch) -> Iterator[dict]:
    is_candidate = np.zeros(len(tile), bool)
    for left, right in _find_candidate_pairs(threshold, tile):
        is_candidate[left] = is_candidate[right] = True
    yield {
        name: tile[name].to_numpy()[is_candidate] for name in (*tiles.TILE_KEYS, "node")
    }


def _find_similar_pairs(
    threshold: float, tile: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    vectors = tile["vector"].flatten().to_numpy().reshape(len(tile), -1)
    # Scaling by a power of two is exact, and avoids overflow and underflow when squaring extreme components.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    sq_norms = np.einsum("ij,ij->i", vectors, vectors)
    batch_size = max(_CHUNK_CELLS // vectors.shape[1], 1)
    for left_indices, right_indices in _find_candidate_pairs(threshold, tile):
        for start in range(0, len(left_indices), batch_size):
            left = left_indices[start : start + batch_size]
            right = right_indices[start : start + batch_size]
            cosine = np.einsum("ij,ij->i", vectors[left], vectors[right]) / np.sqrt(
                sq_norms[left] * sq_norms[right]
            )
            is_similar = cosine >= threshold
            yield left[is_similar], right[is_similar], cosine[is_similar]
