"""Streaming source for captures of the server-sent events (SSE) feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changestream import schemas
from changestream.sources import files

CAPTURE_FORMATS = ("parquet", "text")


def stream_feed(
    spark: SparkSession, path: str, capture_format: str = "parquet"
) -> DataFrame:
    """Stream captured feed lines.

    A ``parquet`` capture includes ``line_id``. In a ``text`` capture, each file is one connection,
    ``received_at`` is the file modification time, and ``line_id`` is not assigned yet.
    """
    if capture_format not in CAPTURE_FORMATS:
        raise ValueError(
            f"capture_format must be one of {CAPTURE_FORMATS}, not {capture_format!r}"
        )
    if capture_format == "parquet":
        return files.stream_folder(spark, path, schemas.FEED_LINE)
    return spark.readStream.text(files.to_stream_path(spark, path)).select(
        F.xxhash64("_metadata.file_path").alias("connection_id"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        "value",
    )
