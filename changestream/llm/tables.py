"""Schemas and read helpers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from changestream.session import filter_unset_settings
from changestream.sources.tables import table_path

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}

# At Spark's default of 64 MB, a batch and its results would use most of a Python worker's memory.
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with all its columns, which include at least those in ``TABLE_SCHEMAS``."""
    return spark.read.parquet(table_path(data_dir, table_name))


def prepare_for_arrow_udf(df: DataFrame) -> DataFrame:
    """Prepare a text DataFrame for Arrow UDFs that process every row.

    Limit the session's Arrow batch size unless it is already configured. If the input is so small that its
    scan would leave most cores idle, also repartition it across all cores.
    """
    spark = df.sparkSession
    for key, value in filter_unset_settings(spark, _ARROW_BATCH_CONF).items():
        spark.conf.set(key, value)
    num_cores = spark.sparkContext.defaultParallelism
    is_small = (
        len(df.inputFiles()) < num_cores / 2 and df.rdd.getNumPartitions() <= num_cores
    )
    return df.repartition(num_cores) if is_small else df
