"""Read and write the namespace lookup table as CSV."""

from pyspark.sql import DataFrame, SparkSession

from changestream import schemas

# RFC 4180: quotes are escaped by doubling, and backslashes are literal.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# With a null sentinel that never occurs in the data, Spark reads an unquoted empty field as null but preserves "".
_UNUSED_NULL_MARKER = "\x00null\x00"


def write_labels(labels_df: DataFrame, path: str) -> None:
    """Write the lookup table as UTF-8 CSV with a header. ``path`` must not already exist."""
    labels_df.select("namespace", "label", "description", "type").write.options(
        **_CSV_OPTIONS
    ).csv(path)


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    """Read the lookup table, preserving its text. A mismatched header or malformed row fails the job."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        path,
        schema=schemas.LABEL,
        multiLine=True,
        nullValue=_UNUSED_NULL_MARKER,
        enforceSchema=False,
        mode="FAILFAST",
    )
