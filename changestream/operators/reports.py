"""Reports on window counts and burst flags in the flat layout."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changestream.functions.clock import HOUR, floor_div
from changestream.operators.labels import with_labels
from changestream.operators.ordered import with_running_aggregates

ACTIVITY_COLUMNS = (
    "window_start",
    "window_end",
    "namespace",
    "namespace_label",
    "description",
    "namespace_type",
    "change_count",
    "activity_rank",
)


def report_order() -> list[Column]:
    """Return the report sort order: latest window first, then highest count, then namespace."""
    return [
        F.desc("window_start"),
        F.desc("change_count"),
        F.asc_nulls_last("namespace"),
    ]


def enriched_activity(counts: DataFrame, labels: DataFrame) -> DataFrame:
    """Label every stored count and rank it within its window. Ties share a rank and leave a gap.

    Replays can duplicate a window any number of times, so ranks are computed on each window's
    distinct counts and joined back, instead of sorting all of a window's rows in one task.
    """
    rank_window = Window.partitionBy("window_start").orderBy(F.desc("change_count"))
    preceding_rows = F.sum("count").over(
        rank_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = (F.coalesce(preceding_rows, F.lit(0)) + 1).cast("int")
    frequencies = counts.groupBy("window_start", "change_count").count()
    ranked = counts.join(
        frequencies.withColumn("activity_rank", rank),
        ["window_start", "change_count"],
        "left",
    )
    return with_labels(ranked, labels).select(*ACTIVITY_COLUMNS)


def busiest_namespaces(counts: DataFrame, labels: DataFrame) -> DataFrame:
    """Label and rank counts that have one row per window and namespace, and number them in report order."""
    negated_hour = -floor_div(F.unix_millis("window_start"), HOUR)
    numbered = with_running_aggregates(
        counts, [], report_order(), negated_hour, {"report_position": (F.sum, F.lit(1))}
    )
    rank = F.rank().over(
        Window.partitionBy("window_start").orderBy(F.desc("change_count"))
    )
    ranked = numbered.withColumn("activity_rank", rank)
    return with_labels(ranked, labels).select(*ACTIVITY_COLUMNS, "report_position")


def top_namespaces(counts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the namespaces with the highest total counts. Overlapping windows count a change more than once."""
    totals = counts.groupBy("namespace").agg(F.sum("change_count").alias("total_edits"))
    return totals.orderBy(F.desc("total_edits"), F.asc_nulls_last("namespace")).limit(
        limit
    )


def recent_anomalies(flags: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most recent rows where ``anomaly`` is true."""
    order = [
        F.desc("window_start"),
        F.asc_nulls_last("user"),
        F.desc("user_edit_count"),
        F.desc("window_end"),
    ]
    return flags.filter("anomaly").orderBy(*order).limit(limit)


def flag_history_aggregates() -> list[Column]:
    """Return the aggregate expressions that summarize a user's flag history."""
    return [
        F.max("user_edit_count").alias("peak_edits_per_min"),
        F.count("*").alias("flagged_windows"),
        F.min("window_start").alias("first_flagged"),
        F.max("window_start").alias("last_flagged"),
    ]


def get_top_offenders(flags: DataFrame, limit: int = 20) -> DataFrame:
    """Return flag history for the users with the highest peak edit rates. All rows count, regardless of ``anomaly``."""
    history = flags.groupBy("user").agg(*flag_history_aggregates())
    return history.orderBy(
        F.desc("peak_edits_per_min"), F.asc_nulls_last("user")
    ).limit(limit)
