"""Look up corpus-wide statistics for every token of a text without creating a Spark row per token.

Texts are hash-partitioned into shards of bounded size. A shard sends each *distinct* key once to the task
that owns it, so even a hot key costs its owner only one entry per shard. All entries between two tasks are
shuffled as one row of packed columns. Responses preserve request order, so they do not need to include keys.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from changestream.llm import arrays, tasks
from changestream.workspace import ship_package

# Bytes of text that a task processes at a time. The derived arrays use about 30 times as much memory.
SHARD_BYTES = 6 << 20

# The number of shuffle blocks is quadratic in the task count, so cap it at this value or the session's shuffle
# partition count, whichever is larger. Above the cap, a task processes several shards sequentially.
_MOST_TASKS = 1 << 14

# Names and NumPy types of packed columns. ``np.int64`` denotes non-negative integers encoded as varints.
Fields = Mapping[str, type]


class LookupRequest(NamedTuple):
    """A shard's request: each entry has a receiver and one value per column. ``context`` is not shuffled."""

    receivers: np.ndarray
    columns: Sequence[np.ndarray]
    context: Any = None


@dataclass(frozen=True)
class Shards:
    """A DataFrame whose rows have a ``shard`` id in ``[0, count)``."""

    rows: DataFrame
    count: int

    @classmethod
    def of_texts(
        cls, docs: DataFrame, shard_bytes: int = SHARD_BYTES, *extra_columns: Column
    ) -> "Shards":
        """Assign documents to shards, deriving the shard count from the total text size.

        Hashing both id and text avoids skew from duplicate texts or duplicate ids.
        """
        total_bytes = (
            docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)).first()[
                0
            ]
            or 0
        )
        min_shards = min(
            docs.sparkSession.sparkContext.defaultParallelism, total_bytes // (1 << 18)
        )
        count = max(total_bytes // shard_bytes + 1, min_shards)
        shard = (
            F.pmod(F.xxhash64("doc_id", "text"), F.lit(count))
            .cast("int")
            .alias("shard")
        )
        return cls(
            docs.select(shard, F.col("doc_id").cast("long"), "text", *extra_columns),
            count,
        )

    def waves(self, max_waves: int) -> Iterator["Shards"]:
        """Yield the shards in at most ``max_waves`` batches, sized to give every core several tasks."""
        wave_size = max(
            -(-self.count // max_waves),
            4 * self.rows.sparkSession.sparkContext.defaultParallelism,
        )
        for start in range(0, self.count, wave_size):
            rows = self.rows.withColumn("shard", F.col("shard") - start)
            yield Shards(
                rows.filter(F.col("shard").between(0, wave_size - 1)),
                min(wave_size, self.count - start),
            )

    def look_up(
        self,
        build_request: Callable[[pa.Table], LookupRequest],
        request_fields: Fields,
        build_response: Callable[..., Sequence[np.ndarray]],
        response_fields: Fields,
        build_result: Callable[..., pa.Table],
        schema: str,
        num_receivers: int,
    ) -> DataFrame:
        """Run a distributed lookup, then call ``build_result(shard, context, *responses)`` on each shard.

        ``build_response(receiver, *columns)`` gets a receiver's entries from all shards and returns columns of
        the same length. ``build_request`` runs again before ``build_result``, which is cheaper than shuffling
        its context. Its entries must not depend on row order, so that a retried task builds the same request.
        """

        def handle_requests(key: tuple[pa.Scalar, ...], messages: pa.Table) -> pa.Table:
            columns = build_response(
                key[0].as_py(), *_deserialise_columns(messages, request_fields)
            )
            offsets = arrays.lengths_to_offsets(messages["entries"].to_numpy())
            headers = {
                name: messages[name] for name in ("sender", "receiver", "entries")
            }
            return pa.table(
                headers | _serialise_columns(columns, offsets, response_fields)
            )

        def handle_responses(shard: pa.Table, messages: pa.Table) -> pa.Table:
            receiver_ids, _, context = build_request(shard)
            inverse_order = np.empty(len(receiver_ids), np.int64)
            inverse_order[arrays.stable_argsort(receiver_ids)] = np.arange(
                len(receiver_ids)
            )
            responses = _deserialise_columns(
                messages.sort_by("receiver"), response_fields
            )
            return build_result(
                shard, context, *(column[inverse_order] for column in responses)
            )

        ship_package(self.rows.sparkSession)
        shards = _partition_and_group(self.rows, "shard", self.count)
        requests = shards.applyInArrow(
            lambda shard: _build_request_messages(build_request, request_fields, shard),
            _message_schema(request_fields),
        )
        responses = _partition_and_group(
            requests, "receiver", num_receivers
        ).applyInArrow(handle_requests, _message_schema(response_fields))
        return shards.cogroup(
            _partition_and_group(responses, "sender", self.count)
        ).applyInArrow(handle_responses, schema)


def send_requests(
    shards: DataFrame,
    build_request: Callable[[pa.Table], LookupRequest],
    request_fields: Fields,
    build_result: Callable[..., pa.Table],
    schema: str,
    num_receivers: int,
) -> DataFrame:
    """Run only the request phase of a lookup and return the rows from ``build_result(receiver, *columns)``.

    Each input row holds a whole shard, so the shards themselves are not shuffled.
    """

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield from _build_request_messages(
                    build_request, request_fields, pa.table(batch[row : row + 1])
                ).to_batches()

    def handle_requests(key: tuple[pa.Scalar, ...], messages: pa.Table) -> pa.Table:
        return build_result(
            key[0].as_py(), *_deserialise_columns(messages, request_fields)
        )

    requests = tasks.map_batches(shards, emit_requests, _message_schema(request_fields))
    return _partition_and_group(requests, "receiver", num_receivers).applyInArrow(
        handle_requests, schema
    )


def _build_request_messages(
    build_request: Callable[[pa.Table], LookupRequest],
    request_fields: Fields,
    shard: pa.Table,
) -> pa.Table:
    """Serialise a shard's request into one message per receiver."""
    receiver_ids, columns, _ = build_request(shard)
    receiver_ids, order = arrays.sort_with_indices(receiver_ids)
    offsets = arrays.run_offsets(arrays.mark_run_starts(receiver_ids))
    headers = {
        "sender": pa.repeat(shard["shard"][0], len(offsets) - 1),
        "receiver": receiver_ids[offsets[:-1]].astype(np.int32),
        "entries": np.diff(offsets),
    }
    return pa.table(
        headers
        | _serialise_columns(
            [column[order] for column in columns], offsets, request_fields
        )
    )


def _partition_and_group(rows: DataFrame, number: str, count: int) -> GroupedData:
    max_partitions = max(
        _MOST_TASKS, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return rows.repartitionById(min(count, max_partitions), number).groupBy(number)


def _message_schema(fields: Fields) -> str:
    return "sender int, receiver int, entries long, " + ", ".join(
        f"{name} binary" for name in fields
    )


def _serialise_columns(
    columns: Sequence[np.ndarray], offsets: np.ndarray, fields: Fields
) -> dict[str, pa.Array]:
    return {
        name: (arrays.to_varints if dtype is np.int64 else arrays.to_binary)(
            column.astype(dtype, copy=False), offsets
        )
        for column, (name, dtype) in zip(columns, fields.items(), strict=True)
    }


def _deserialise_columns(messages: pa.Table, fields: Fields) -> list[np.ndarray]:
    return [
        (
            arrays.from_varints(messages[name])
            if dtype is np.int64
            else arrays.from_binary(messages[name], dtype)[0]
        )
        for name, dtype in fields.items()
    ]
