"""Access to the named Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from changestream import schemas
from changestream.sources import files


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table as a single micro-batch, so that no rows are treated as late."""
    return files.stream_folder(spark, table_path(data_dir, name), schemas.TABLES[name])


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register each table present in ``data_dir`` as a temporary view of the same name, and return the names."""
    table_names = [
        name
        for name in schemas.TABLES
        if files.exists(spark, table_path(data_dir, name))
    ]
    for name in table_names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return table_names
