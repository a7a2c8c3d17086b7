"""External tables over the stored aggregates, and the reports built from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changestream import schemas
from changestream.operators import reports
from changestream.operators.counts import flatten_window, find_window_structs
from changestream.sources import files
from changestream.sources.catalog import Database
from changestream.sources.versioned import VersionedTable

COUNTS_TABLE = "windowed_counts"
FLAGS_TABLE = "anomalies"
ACTIVITY_TABLE = "enriched_activity"
OFFENDERS_TABLE = "anomaly_summary"

# Temp views that keep report inputs queryable from SQL for the rest of the session.
COUNTS_VIEW = "report_counts"
LABELS_VIEW = "report_labels"
FLAGS_VIEW = "report_flags"


def read_aggregate(spark: SparkSession, path: str) -> DataFrame:
    """Read stored counts or flags with flattened window bounds. Files may have nested bounds, flat bounds or both."""
    return flatten_window(_read_with_merged_schema(spark, path))


def register_counts_table(
    database: Database, path: str, flat_copy: str | None = None
) -> DataFrame:
    """Register the counts at ``path`` as an external table and return it.

    The table would read nested window bounds as null, so they are rejected unless a ``flat_copy`` directory is given.
    """
    return _register_external_table(
        database, COUNTS_TABLE, schemas.WINDOW_COUNT, path, flat_copy
    )


def register_flags_table(
    database: Database, path: str, flat_copy: str | None = None
) -> DataFrame:
    """Register the burst flags at ``path`` as an external table. See :func:`register_counts_table`."""
    return _register_external_table(
        database, FLAGS_TABLE, schemas.BURST_FLAG, path, flat_copy
    )


def save_activity_report(
    database: Database, counts: DataFrame, labels: DataFrame, preview: int = 0
) -> DataFrame:
    """Overwrite the table of labelled and ranked counts, show its first ``preview`` rows, and return it."""
    report = reports.enriched_activity(
        _create_temp_view(counts, COUNTS_VIEW), _create_temp_view(labels, LABELS_VIEW)
    )
    saved_report = database.save(ACTIVITY_TABLE, report)
    if preview:
        saved_report.orderBy(*reports.report_order()).show(preview, truncate=False)
    return saved_report


def save_offender_report(
    database: Database, flags: DataFrame, preview: int = 0
) -> DataFrame:
    """Overwrite the top offenders table, show its first ``preview`` rows, and return it."""
    saved_report = database.save(
        OFFENDERS_TABLE, reports.get_top_offenders(_create_temp_view(flags, FLAGS_VIEW))
    )
    if preview:
        saved_report.orderBy(
            F.desc("peak_edits_per_min"), F.asc_nulls_last("user")
        ).show(preview)
    return saved_report


def _register_external_table(
    database: Database, name: str, schema: str, path: str, flat_copy: str | None
) -> DataFrame:
    if flat_copy is not None:
        cast_cols = [
            F.col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(schema)
        ]
        flat_table = VersionedTable(database.spark, flat_copy, schema)
        path = flat_table.folder(
            flat_table.replace(read_aggregate(database.spark, path).select(*cast_cols))
        )
    elif files.read_folder(database.spark, path, schema).inputFiles():
        if find_window_structs(_read_with_merged_schema(database.spark, path)):
            raise ValueError(
                f"{path} has files with nested window bounds; give a folder for a flat copy"
            )
    return database.register(name, schema, path)


def _read_with_merged_schema(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("mergeSchema", True).parquet(path)


def _create_temp_view(df: DataFrame, name: str) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
