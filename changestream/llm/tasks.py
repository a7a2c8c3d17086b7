"""Helpers for processing rows on Python workers in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changestream.llm import arrays
from changestream.workspace import ship_package

# Bytes or list elements per chunk. NumPy's temporary arrays are tens of times larger.
_CHUNK_SIZE = 1 << 19


def chunked_arrow_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_size: int = _CHUNK_SIZE
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on chunks of about ``chunk_size`` bytes or list elements.

    Size is measured on the first argument, which must be a string, binary or array column. Rows are never
    split, so peak memory depends on the longest row.
    """

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        length_func = (
            pc.list_value_length
            if pa.types.is_nested(columns[0].type)
            else pc.binary_length
        )
        row_ends = np.cumsum(length_func(columns[0]).fill_null(0).to_numpy() + 1)
        offsets = (
            arrays.run_offsets(arrays.mark_run_starts(row_ends // chunk_size)).tolist()
            if len(row_ends)
            else [0, 0]
        )
        return pa.concat_arrays(
            [
                func(*(column[start:end] for column in columns))
                for start, end in zip(offsets, offsets[1:])
            ]
        )

    ship_package(SparkSession.active())
    return F.arrow_udf(apply_in_chunks, return_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Ship this package to the executors and apply ``func`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def with_udf_fields(
    df: DataFrame, udf: Callable[..., Column], *inputs: Column
) -> DataFrame:
    """Apply a struct-returning UDF to ``inputs`` and add its fields as columns, replacing any with the same name.

    The UDF is marked nondeterministic so Spark does not evaluate it again for a filter on its result.
    """
    temp_name = max(df.columns, key=len) + "_"
    result_df = df.withColumn(temp_name, udf.asNondeterministic()(*inputs))
    struct_col = F.col("`" + temp_name.replace("`", "``") + "`")
    return result_df.withColumns(
        {name: struct_col[name] for name in result_df.schema[temp_name].dataType.names}
    ).drop(temp_name)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build the struct array for a UDF that returns multiple columns."""
    return pa.record_batch(fields).to_struct_array()


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group from a partition sorted by numeric ``keys``.

    With many small groups this is much cheaper than ``applyInArrow``, which transfers each group separately.
    """
    current_key, chunks = None, []
    for batch in batches:
        key_columns = [batch[key].to_numpy() for key in keys]
        offsets = arrays.run_offsets(arrays.mark_run_starts(*key_columns)).tolist()
        for start, end in zip(offsets, offsets[1:]):
            key = [column[start] for column in key_columns]
            if chunks and key != current_key:
                yield pa.concat_batches(chunks)
                chunks = []
            current_key = key
            chunks.append(batch[start:end])
    if chunks:
        yield pa.concat_batches(chunks)


def coalesce_batches(
    chunks: Iterable[dict[str, np.ndarray]], target_rows: int = 10_000
) -> Iterator[pa.RecordBatch]:
    """Concatenate small chunks of equal-length columns into batches of about ``target_rows`` rows."""

    def concat_chunks(buffer: list[dict[str, np.ndarray]]) -> pa.RecordBatch:
        return pa.record_batch(
            {
                name: np.concatenate([chunk[name] for chunk in buffer])
                for name in buffer[0]
            }
        )

    buffer, buffer_size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffer_size += 1 + len(next(iter(chunk.values())))
        if buffer_size >= target_rows:
            yield concat_chunks(buffer)
            buffer, buffer_size = [], 0
    if buffer:
        yield concat_chunks(buffer)
