"""Direct file I/O from executor tasks, on any file system that PyArrow supports."""

import posixpath
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs


@contextmanager
def create(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success, so a failed task leaves no partial file at ``uri``."""
    filesystem, path = _resolve_uri(uri)
    parent_dir = posixpath.dirname(path)
    temp_path = posixpath.join(parent_dir, f"_draft-{uuid.uuid4().hex}")
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_random_access(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_uri(uri)
    return filesystem.open_input_file(path)


def save_arrays(uri: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write one-dimensional arrays to a single uncompressed Arrow file."""
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(values)], values)
            for name, values in arrays.items()
        }
    )
    with create(uri) as stream, pa.ipc.new_file(stream, batch.schema) as writer:
        writer.write_batch(batch)


def load_arrays(uri: str) -> dict[str, np.ndarray]:
    """Load arrays written by :func:`save_arrays`. Locally mounted files are memory-mapped; others are read in full."""
    filesystem, path = _resolve_uri(uri)
    with (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    ) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path. Hadoop leaves paths unescaped and uses ``s3a`` for S3."""
    return fs.FileSystem.from_uri(quote(uri, safe=":/@").replace("s3a://", "s3://", 1))
