"""Second stage of a similarity join: cluster rows into connected components using the links found in each tile.

Exact duplicates are first collapsed into one *node*. Nodes are partitioned into size-bounded blocks, and a *tile*
is a pair of blocks, so each pair of nodes belongs to exactly one tile. A tile emits one row per linked node
rather than one per link, so a cluster of thousands of near duplicates never expands to millions of rows.

Tile rows have ``low`` and ``high`` (the tile's two blocks), their own ``block``, a unique ``node``, the node's
minimum row ``id`` and its row count, ``copies``. The original rows, before deduplication, have a unique
``row`` and their node's ``digest``, which is null for rows that cannot be linked.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changestream.llm import tasks
from changestream.operators.graph import connected_components
from changestream.operators.skew import salted_lookup_join
from changestream.workspace import Steps

TILE_KEYS = ("low", "high")

# Yields a tile's links in chunks of (left row indices, right row indices, similarities).
LinkFinder = Callable[
    [pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]
]


def map_tiles(
    tiles_df: DataFrame, func: Callable[[pa.RecordBatch], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each tile, with the rows of the low block sorted first."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return tasks.coalesce_batches(
            chunk
            for tile in tasks.iter_sorted_groups(batches, TILE_KEYS)
            for chunk in func(tile)
        )

    # Use an explicit partition count, or AQE would coalesce partitions that are small but expensive to process.
    num_partitions = int(tiles_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return tasks.map_batches(
        tiles_df.repartition(num_partitions, *TILE_KEYS).sortWithinPartitions(
            *TILE_KEYS, "block"
        ),
        process_partition,
        schema,
    )


def get_block_ranges(tile: pa.RecordBatch) -> tuple[range, range]:
    """Return the row ranges of a tile's low and high blocks. They are equal if a block is paired with itself."""
    blocks = tile["block"].to_numpy()
    low, high = (tile[key][0].as_py() for key in TILE_KEYS)
    return range(np.searchsorted(blocks, low, "right")), range(
        np.searchsorted(blocks, high), len(blocks)
    )


def find_linked_pairs(tiles_df: DataFrame, find_links: LinkFinder) -> DataFrame:
    """Return every linked pair, with ``id_a <= id_b``, and its ``similarity``."""

    def iter_links(tile: pa.RecordBatch) -> Iterator[dict]:
        ids = tile["id"].to_numpy()
        for left, right, similarity in find_links(tile):
            endpoints = ids[left], ids[right]
            yield {
                "id_a": np.minimum(*endpoints),
                "id_b": np.maximum(*endpoints),
                "similarity": similarity,
            }

    return map_tiles(tiles_df, iter_links, "id_a long, id_b long, similarity double")


def find_linked_components(
    nodes_df: DataFrame, tiles_df: DataFrame, find_links: LinkFinder, steps: Steps
) -> DataFrame:
    """Return each node's ``digest`` and ``copies``, with the ``n_links`` and ``component_id`` shared by its rows."""

    def build_forest(tile: pa.RecordBatch) -> Iterator[dict]:
        ids = tile["id"].to_numpy()
        row_counts = tile["copies"].to_numpy()
        roots = np.arange(len(ids))
        degrees = np.zeros(len(ids), np.int64)
        for left, right, _ in find_links(tile):
            np.add.at(degrees, left, row_counts[right])
            np.add.at(degrees, right, row_counts[left])
            roots = _union_pairs(roots, left, right)
        columns = {
            "node": tile["node"].to_numpy(),
            "a": ids,
            "b": ids[roots],
            "partners": degrees,
        }
        yield {name: column[degrees > 0] for name, column in columns.items()}

    forests_df = steps.save(
        map_tiles(tiles_df, build_forest, "node long, a long, b long, partners long")
    )
    degrees_df = forests_df.groupBy("node", F.col("a").alias("id")).agg(
        F.sum("partners").alias("partners")
    )
    components_df = connected_components(forests_df, steps).withColumnRenamed(
        "node", "id"
    )
    output_cols = {
        "n_links": F.col("copies") - 1 + F.coalesce("partners", F.lit(0)),
        "component_id": F.coalesce("component", "id"),
    }
    node_stats_df = degrees_df.join(components_df, "id", "left").drop("id")
    return steps.save(
        nodes_df.join(node_stats_df, "node", "left")
        .withColumns(output_cols)
        .select("digest", "copies", *output_cols)
    )


def join_node_columns(
    df: DataFrame, nodes_df: DataFrame, **defaults: Column
) -> DataFrame:
    """Join the named node columns onto ``df``. Rows without a node get the ``defaults`` and are not shuffled."""
    has_node = F.col("digest").isNotNull()
    lookup_df = nodes_df.select("digest", "copies", *defaults)
    joined_df = salted_lookup_join(
        df.filter(has_node), lookup_df, "digest", uses="copies", spread_by="row"
    )
    return joined_df.drop("copies").unionByName(
        df.filter(~has_node).withColumns(defaults)
    )


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge pairs using vectorized union-find. On entry and on return, every row points directly to its root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
