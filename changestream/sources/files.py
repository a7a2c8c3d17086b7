"""Hadoop file system utilities and atomic writes.

Atomic writes require an atomic directory rename, which HDFS and local file systems provide.
"""

import posixpath
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Lookups in sorted files read whole Parquet pages, so cap pages at a tenth of the default row limit.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "2000"}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves the same way regardless of a process's defaults."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, target)
    if fs.exists(hadoop_path):
        raise FileExistsError(target)
    fs.mkdirs(hadoop_path.getParent())
    if not fs.rename(_resolve_hadoop_path(spark, source)[1], hadoop_path):
        raise OSError(f"Could not move {source} to {target}")


class ManagedFolder:
    """A directory written by this process. These are the only paths that the library can delete."""

    def __init__(self, spark: SparkSession, beside: str) -> None:
        self._spark = spark
        self._path = _new_staging_path(beside)

    @property
    def path(self) -> str:
        """The directory's current path."""
        return self._path

    def move_to(self, target: str) -> None:
        """Rename the directory to its final path, ``target``."""
        move(self._spark, self._path, target)
        self._path = target

    def remove(self) -> None:
        """Delete the directory recursively."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self._path)
        fs.delete(hadoop_path, True)


def write_atomically(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    validate: Callable[[DataFrame], None] | None = None,
) -> ManagedFolder:
    """Write Parquet to a hidden staging directory, run ``validate`` on it if given, then rename it to ``folder``."""
    spark = rows.sparkSession
    staging_dir = ManagedFolder(spark, beside=folder)
    try:
        rows.write.options(**_SMALL_PAGE_OPTIONS).partitionBy(*partition_by).parquet(
            staging_dir.path
        )
        if validate is not None:
            validate(spark.read.schema(rows.schema).parquet(staging_dir.path))
        staging_dir.move_to(folder)
    except Exception:
        staging_dir.remove()
        raise
    return staging_dir


def append_once(rows: DataFrame, folder: str, batch: str) -> bool:
    """Idempotently append ``rows`` to a Parquet directory as ``batch``; return whether they were computed.

    Empty batches are discarded, so an idle stream does not accumulate empty batch directories.
    """
    spark = rows.sparkSession
    target = f"{folder}/batch={batch}"
    if exists(spark, target):
        return False
    staging_dir = ManagedFolder(spark, beside=target)
    try:
        rows.write.parquet(staging_dir.path)
        if not spark.read.schema(rows.schema).parquet(staging_dir.path).isEmpty():
            move(spark, staging_dir.path, target)
    finally:
        staging_dir.remove()
    return True


def read_folder(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read a Parquet directory recursively, or return an empty DataFrame if it does not exist yet."""
    if not exists(spark, folder):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(folder)


def stream_folder(
    spark: SparkSession, path: str, schema: str, **options: str
) -> DataFrame:
    """Stream a Parquet file or directory. All pending files form one micro-batch unless ``options`` limit it."""
    reader = (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .options(**options)
    )
    return reader.parquet(to_stream_path(spark, path))


def to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file ``path`` to a glob, since file stream sources accept globs but not plain file paths."""
    if not is_file(spark, path):
        return path
    parent, name = posixpath.split(path)
    return posixpath.join(parent, f"{{{name}}}")


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    columns = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(1).select(*columns).limit(0)


def read_marker(spark: SparkSession, path: str) -> str:
    """Read the marker file that :func:`get_or_create_marker` wrote at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def get_or_create_marker(
    spark: SparkSession, path: str, default_factory: Callable[[], object]
) -> str:
    """Return the text of the marker file at ``path``, creating it from ``default_factory()`` if it is missing."""
    if exists(spark, path):
        return read_marker(spark, path)
    value = str(default_factory())
    write_bytes(spark, path, value.encode())
    return value


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically."""
    staging_path = _new_staging_path(path)
    fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    move(spark, staging_path, path)


def _new_staging_path(final_path: str) -> str:
    return posixpath.join(
        posixpath.dirname(final_path.rstrip("/")), "_drafts", uuid.uuid4().hex
    )
