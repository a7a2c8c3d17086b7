"""Scratch storage shared by all executors, and helpers for fault-tolerant lineage truncation."""

import functools
import io
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from changestream.session import default_setting
from changestream.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_SESSIONS_WITH_PACKAGE = weakref.WeakSet()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset. It then gets a temporary folder that
    lasts as long as the process.
    """
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    return Path(_get_local_temp_dir().name).as_uri()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Zip this package and distribute it to the executors, so they do not need it installed."""
    if spark.sparkContext in _SESSIONS_WITH_PACKAGE:
        return
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = files.qualify_path(spark, f"{new_scratch_path(spark, package_dir.name)}.zip")
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _SESSIONS_WITH_PACKAGE.add(spark.sparkContext)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint. Use this for results that are read several times."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a Parquet table. Use this for large results and join inputs.

    Spark has accurate size statistics for a written table, so it broadcasts it only when it is small.
    Otherwise the table gets its own shuffle before the join. Adaptive query execution needs that shuffle
    to split a skewed key, which it cannot do when one side is an aggregate on the join key.
    """
    folder = new_scratch_path(df.sparkSession, "step")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


class Steps:
    """Context manager that tracks a job's intermediate tables and deletes them on exit.

    The final result must not depend on the deleted tables, so :meth:`save` it too and then :meth:`keep` it.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: dict[DataFrame, files.ManagedFolder] = {}

    def __enter__(self) -> "Steps":
        return self

    def __exit__(self, *_exc_info) -> None:
        self.free(*self._folders)

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` like :func:`materialize_as_table` and clean up its shuffle files after the write."""
        folder = files.ManagedFolder(
            self._spark, beside=new_scratch_path(self._spark, "step")
        )
        try:
            with default_setting(self._spark, _SHUFFLE_CLEANUP_SETTING, "true"):
                df.write.parquet(folder.path)
        except Exception:
            folder.remove()
            raise
        table = self._spark.read.schema(df.schema).parquet(folder.path)
        self._folders[table] = folder
        return table

    def keep(self, table: DataFrame) -> DataFrame:
        """Exclude a saved table from cleanup and return it."""
        del self._folders[table]
        return table

    def free(self, *tables: DataFrame) -> None:
        """Delete saved tables that are no longer needed."""
        for table in tables:
            self._folders.pop(table).remove()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a batch while it is written to several sinks. Lineage is preserved, so lost blocks are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(
        prefix="changestream-", ignore_cleanup_errors=True
    )
