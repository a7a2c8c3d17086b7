"""An exact Jaccard self-join on word shingles, using prefix filtering.

The filters follow Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).

1. Count every shingle across the corpus and sort each set rarest first. Similar sets must share a prefix
   shingle, so sets whose prefix shingles occur nowhere else are pruned. This eliminates most sets.
2. Deduplicate identical sets into one node, and group nodes likely to be similar into blocks of bounded size.
3. Join blocks on their prefix shingles, applying the length and positional filters. A set is replicated
   only to the tiles in which it could have a match.
4. Within each tile, join sets on prefix shingles, apply the length, positional and suffix filters, and compute
   the overlap of the remaining candidates. Each pair belongs to one tile, so none is verified twice.

Shingles are compared by 56-bit hashes. For a cluster of *distinct* but mutually similar texts, the work grows
with the number of links, but it is distributed across tiles and uses bounded memory.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changestream.llm import arrays, tiles, words
from changestream.llm.lookups import SHARD_BYTES, LookupRequest, Shards
from changestream.operators.skew import salted_many_to_many_join
from changestream.workspace import Steps

_SHINGLE_SET_SCHEMA = (
    "doc_id long, size long, digest binary, anchor long, "
    "prefix array<struct<token: long, reach: long>>, tokens binary"
)

# Each set counts as at least this many shingles when sizing blocks, which also bounds the number of sets per block.
_MIN_LOAD = 500

# The suffix filter splits a set at these fractions of its length.
_PIVOTS = np.arange(1, 8) / 8


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``percent`` / 100.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A text with fewer than ``width`` words is
    one shingle. Null or blank texts have no shingles and are never linked; neither are rows with a null id.
    Repeated rows count as duplicates of each other. Columns other than ``doc_id`` and ``text`` are ignored.
    ``shard_bytes`` and ``block_shingles`` control task size and do not affect the result.
    """

    width: int = 5
    percent: int = 75
    shard_bytes: int = SHARD_BYTES
    block_shingles: int = 250_000

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "width must be at least 1, and percent above 0 and at most 100"
            )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles``, smallest id in its connected component, and direct link count."""
        with Steps(docs.sparkSession) as steps:
            shingle_sets, nodes, tile_rows = self._tiles(docs, steps)
            components = tiles.find_linked_components(
                nodes, tile_rows, partial(_find_similar_pairs, self.percent), steps
            )
            members = tiles.join_node_columns(
                shingle_sets, components, component_id=F.col("doc_id"), n_links=F.lit(0)
            )
            n_shingles = F.col("size").alias("n_shingles")
            return steps.keep(
                steps.save(
                    members.select("doc_id", n_shingles, "component_id", "n_links")
                )
            )

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the links between distinct sets, and a mapping from each ``doc_id`` to its set's ``representative``."""
        with Steps(docs.sparkSession) as steps:
            shingle_sets, nodes, tile_rows = self._tiles(docs, steps)
            links = tiles.find_linked_pairs(
                tile_rows, partial(_find_similar_pairs, self.percent)
            )
            members = tiles.join_node_columns(shingle_sets, nodes, id=F.col("doc_id"))
            membership = members.select("doc_id", F.col("id").alias("representative"))
            return steps.keep(steps.save(links)), steps.keep(steps.save(membership))

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep one full row per connected component, the one with the smallest id. Rows with a null id are all kept."""
        representatives = (
            self.classes(docs)
            .filter(F.col("doc_id") == F.col("component_id"))
            .select("doc_id")
        )
        deduplicated = docs.join(representatives, "doc_id", "left_semi").dropDuplicates(
            ["doc_id"]
        )
        return docs.filter(F.col("doc_id").isNull()).unionByName(deduplicated)

    def _tiles(
        self, docs: DataFrame, steps: Steps
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return each row's shingle set, one node per distinct candidate set, and the rows of all tiles."""
        shingle_sets = steps.save(
            self._ordered_sets(docs).withColumn("row", F.monotonically_increasing_id())
        )
        candidates = shingle_sets.filter(F.col("digest").isNotNull())
        nodes = steps.save(
            candidates.groupBy("digest", "anchor", "size").agg(
                F.min("row").alias("node"),
                F.min("doc_id").alias("id"),
                F.count("*").alias("copies"),
            )
        )
        blocked_nodes = steps.save(self._in_blocks(nodes, steps))
        prefixes, tokens = (
            candidates.select(F.col("row").alias("node"), column)
            for column in ("prefix", "tokens")
        )
        tile_assignments = _assign_tiles(blocked_nodes.join(prefixes, "node"), steps)
        return (
            shingle_sets,
            nodes,
            tile_assignments.join(blocked_nodes, "node").join(tokens, "node"),
        )

    def _ordered_sets(self, docs: DataFrame) -> DataFrame:
        """Return each document's set size and, if it could have a match, its shared shingles sorted rarest first."""
        shards = Shards.of_texts(docs, self.shard_bytes)
        width = self.width
        percent = self.percent
        n_partitions = shards.count

        # Shingles are counted by truncated hash. A collision inflates a shingle's frequency, which only changes its
        # sort position, and any ordering that is consistent across sets produces the same links.
        def build_request(shard: pa.Table) -> LookupRequest:
            shingles, offsets = words.shingle_sets(shard["text"], width)
            keys = (shingles % (n_partitions << 32)).view(np.int64)
            ranks, first_indices = arrays.dense_ranks(keys)
            distinct_keys = keys[first_indices]
            return LookupRequest(
                distinct_keys >> 32,
                [distinct_keys, np.bincount(ranks)],
                (shingles, offsets, ranks),
            )

        def aggregate_frequencies(
            _partition: int, keys: np.ndarray, counts: np.ndarray
        ) -> list[np.ndarray]:
            ranks, _ = arrays.dense_ranks(keys)
            log_freqs = np.minimum(8 * np.log2(np.bincount(ranks, counts)), 255).astype(
                np.uint8
            )
            return [log_freqs[ranks]]

        def build_result(
            shard: pa.Table, context: tuple, log_freqs: np.ndarray
        ) -> pa.Table:
            shingles, offsets, ranks = context
            return _build_set_table(
                shard["doc_id"], shingles, log_freqs[ranks], offsets, percent
            )

        request_dtypes = {"keys": np.uint32, "counts": np.int64}
        return shards.look_up(
            build_request,
            request_dtypes,
            aggregate_frequencies,
            {"commonness": np.uint8},
            build_result,
            _SHINGLE_SET_SCHEMA,
            n_partitions,
        )

    def _in_blocks(self, nodes: DataFrame, steps: Steps) -> DataFrame:
        """Assign each node a ``block`` by anchor, salting oversized anchors across several blocks."""
        load = F.sum(F.greatest("size", F.lit(_MIN_LOAD)))
        block_counts = nodes.groupBy("anchor").agg(
            F.ceil(load / self.block_shingles).alias("parts")
        )
        skewed_anchors = steps.save(block_counts.filter(F.col("parts") > 1))
        block = F.xxhash64("anchor", F.pmod(F.xxhash64("digest"), "parts")).alias(
            "block"
        )
        return nodes.join(skewed_anchors, "anchor", "left").select(
            block, "node", "id", "copies", "size"
        )


def _max_candidate_size(
    size: np.ndarray, remaining: np.ndarray, percent: int
) -> np.ndarray:
    """Return the maximum size of a similar set, given that only this set's last ``remaining`` shingles can overlap."""
    return remaining * (100 + percent) // percent - size


def _prefix_lengths(
    sizes: np.ndarray, shared_counts: np.ndarray, percent: int
) -> np.ndarray:
    """Count the shared shingles in each set's prefix. The last ``shared_counts`` shingles of a set are the shared ones."""
    min_overlap = (percent * sizes + 99) // 100
    return np.clip(shared_counts - min_overlap + 1, 0, shared_counts)


def _build_set_table(
    doc_ids: pa.ChunkedArray,
    shingles: np.ndarray,
    log_freqs: np.ndarray,
    offsets: np.ndarray,
    percent: int,
) -> pa.Table:
    """Build a ``_SHINGLE_SET_SCHEMA`` table. A token is a shingle hash prefixed by its log frequency, to sort rarest first.

    The ``anchor`` is the minimum hash of a set's common shingles, which near-duplicates usually share.
    """
    sizes = np.diff(offsets)
    shared_counts = arrays.row_sums(log_freqs > 0, offsets)
    lengths = (
        _prefix_lengths(sizes, shared_counts, percent) * doc_ids.is_valid().to_numpy()
    )
    digests, anchors, packed_tokens = ([None] * len(sizes) for _ in range(3))
    prefixes = [np.empty(0, np.uint64)]
    for row in np.flatnonzero(lengths).tolist():
        hashes, row_log_freqs = (
            column[offsets[row] : offsets[row + 1]] for column in (shingles, log_freqs)
        )
        tokens = np.sort(
            (row_log_freqs.astype(np.uint64) << 56 | hashes >> 8)[row_log_freqs > 0]
        )
        digests[row] = hashlib.blake2b(hashes.tobytes(), digest_size=16).digest()
        anchors[row] = int((tokens[lengths[row] - 1 :] << 8).min() >> 8)
        packed_tokens[row] = tokens.tobytes()
        prefixes.append(tokens[: lengths[row]])
    max_sizes = _max_candidate_size(
        np.repeat(sizes, lengths),
        -arrays.concat_ranges(-shared_counts, lengths),
        percent,
    )
    entries = pa.StructArray.from_arrays(
        [np.concatenate(prefixes).view(np.int64), max_sizes], ["token", "reach"]
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "anchor": pa.array(anchors, pa.int64()),
            "prefix": pa.ListArray.from_arrays(
                arrays.lengths_to_offsets(lengths), entries
            ),
            "tokens": pa.array(packed_tokens, pa.binary()),
        }
    )


def _assign_tiles(nodes: DataFrame, steps: Steps) -> DataFrame:
    """Assign each node to the tiles in which it shares a prefix shingle with a set of compatible size."""
    postings = nodes.select("block", "node", "size", F.inline("prefix"))
    posting_lists = steps.save(
        postings.groupBy("token", "block").agg(
            F.collect_list(F.struct("node", "size", "reach")).alias("sets"),
            F.min("size").alias("smallest"),
            F.max("reach").alias("furthest"),
        )
    )
    other_blocks = posting_lists.select(
        "token", F.col("block").alias("other"), "smallest", "furthest"
    )
    block_pairs = salted_many_to_many_join(
        posting_lists.select("token", "block", "sets"),
        other_blocks,
        ["token"],
        F.col("block"),
    )
    has_other_set = (F.col("block") != F.col("other")) | (F.size("sets") > 1)
    is_size_compatible = (F.col("smallest") <= F.col("reach")) & (
        F.col("size") <= F.col("furthest")
    )
    tile_keys = [
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
    ]
    assignments = block_pairs.filter(has_other_set).select(
        *tile_keys, "smallest", "furthest", F.inline("sets")
    )
    return (
        assignments.filter(is_size_compatible)
        .select(*tiles.TILE_KEYS, "node")
        .distinct()
    )


def _find_similar_pairs(
    percent: int, tile: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield a tile's similar pairs, probing one set at a time to keep memory bounded by the tile size."""
    index = PrefixIndex(
        *arrays.from_binary(tile["tokens"], np.uint64), tile["size"].to_numpy(), percent
    )
    low_range, high_range = tiles.get_block_ranges(tile)
    for probe in high_range:
        if stop_row := min(probe, low_range.stop):
            matches, similarity = index.similar(probe, stop_row)
            yield np.full(len(matches), probe), matches, similarity


class PrefixIndex:
    """Ordered sets with an inverted index on their prefixes.

    ``tokens`` omits shingles that are unique to one document. These would sort first, and ``sizes`` includes them.
    """

    def __init__(
        self, tokens: np.ndarray, offsets: np.ndarray, sizes: np.ndarray, percent: int
    ) -> None:
        self._percent = percent
        self._sizes = sizes
        self._starts = offsets[:-1]
        self._ends = offsets[1:]
        distinct_tokens, self._tokens = np.unique(tokens, return_inverse=True)
        self._rows = arrays.offsets_to_row_indices(offsets)
        self._by_row = self._rows << 32 | self._tokens
        self._prefix_lengths = _prefix_lengths(sizes, np.diff(offsets), percent)
        prefix_positions = arrays.concat_ranges(self._starts, self._prefix_lengths)
        self._postings = prefix_positions[
            arrays.stable_argsort(self._tokens[prefix_positions])
        ]
        self._by_token = self._tokens[self._postings] << 32 | self._rows[self._postings]
        self._marks = np.zeros(len(distinct_tokens), bool)

    def similar(self, probe: int, stop_row: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices below ``stop_row`` of the sets similar to set ``probe``, and their similarities."""
        rows, overlap, probe_next, candidate_next = self._prefix_matches(
            probe, stop_row
        )
        probe_size = self._sizes[probe]
        sizes = self._sizes[rows]
        min_overlap = -(-self._percent * (probe_size + sizes) // (100 + self._percent))

        length_mask = np.minimum(probe_size, sizes) >= min_overlap
        position_mask = (
            overlap
            + np.minimum(
                self._ends[probe] - probe_next, self._ends[rows] - candidate_next
            )
            >= min_overlap
        )
        active = np.flatnonzero(length_mask & position_mask)
        max_overlap = overlap[active] + self._suffix_bound(
            probe, rows[active], probe_next[active], candidate_next[active]
        )
        active = active[max_overlap >= min_overlap[active]]

        overlap[active] += self._suffix_overlap(
            probe, rows[active], candidate_next[active]
        )
        active = active[overlap[active] >= min_overlap[active]]
        return rows[active], overlap[active] / (
            probe_size + sizes[active] - overlap[active]
        )

    def _prefix_matches(self, probe: int, stop_row: int) -> tuple[np.ndarray, ...]:
        """Return the distinct sets with a prefix match, their match counts, and both sets' positions after the last match."""
        probe_positions = np.arange(
            self._starts[probe], self._starts[probe] + self._prefix_lengths[probe]
        )
        search_keys = self._tokens[probe_positions] << 32
        posting_starts = np.searchsorted(self._by_token, search_keys)
        counts = (
            np.searchsorted(self._by_token, search_keys | stop_row) - posting_starts
        )
        candidate_positions = self._postings[
            arrays.concat_ranges(posting_starts, counts)
        ]
        matched_rows = self._rows[candidate_positions]
        overlap = np.bincount(matched_rows, minlength=stop_row)
        last_match = np.zeros(stop_row, np.int64)
        np.maximum.at(last_match, matched_rows, candidate_positions)
        rows = np.flatnonzero(overlap)
        probe_next = np.searchsorted(
            self._by_row, probe << 32 | self._tokens[last_match[rows]], "right"
        )
        return rows, overlap[rows], probe_next, last_match[rows] + 1

    def _suffix_bound(
        self,
        probe: int,
        rows: np.ndarray,
        probe_next: np.ndarray,
        candidate_next: np.ndarray,
    ) -> np.ndarray:
        """Upper-bound the suffix overlap: split both at the same pivots and sum the shorter length of each segment pair."""
        start = self._starts[probe]
        end = self._ends[probe]
        pivots = start + (_PIVOTS * (end - start)).astype(np.int64)
        candidate_pivots = np.searchsorted(
            self._by_row, rows << 32 | self._tokens[pivots, None]
        )
        probe_splits = np.maximum(
            np.concatenate([[start], pivots, [end]])[:, None], probe_next
        )
        candidate_splits = np.maximum(
            np.vstack([candidate_next, candidate_pivots, self._ends[rows]]),
            candidate_next,
        )
        return np.minimum(
            np.diff(probe_splits, axis=0), np.diff(candidate_splits, axis=0)
        ).sum(axis=0)

    def _suffix_overlap(
        self, probe: int, rows: np.ndarray, candidate_next: np.ndarray
    ) -> np.ndarray:
        probe_tokens = self._tokens[self._starts[probe] : self._ends[probe]]
        lengths = self._ends[rows] - candidate_next
        self._marks[probe_tokens] = True
        hits = self._marks[self._tokens[arrays.concat_ranges(candidate_next, lengths)]]
        self._marks[probe_tokens] = False
        return arrays.row_sums(hits, arrays.lengths_to_offsets(lengths))
