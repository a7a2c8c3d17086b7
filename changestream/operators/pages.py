"""Page-level analysis: edit wars, trending pages and follow-up edits."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changestream.functions.clock import HOUR, MINUTE, floor_div, floor_to_multiple
from changestream.functions.events import is_bot, page_sort_keys
from changestream.operators.ordered import Lags, build_lag_columns, with_lags
from changestream.operators.ranking import get_top_n_per_group
from changestream.operators.skew import salted_many_to_many_join, split_skewed_keys
from changestream.schemas import PAGE_KEY_COLUMNS

# The time range of a skewed page's history that a single task sorts.
_HISTORY_SLICE_MILLIS = 5 * MINUTE


def edit_wars(
    events: DataFrame, max_span_millis: int = HOUR, min_comebacks: int = 3
) -> DataFrame:
    """Find pages and user pairs with repeated comebacks: consecutive edits by X, Y, X within ``max_span_millis``."""
    edits = _build_page_history(
        events.filter(F.col("type") == "edit"),
        {"rival": ("user", 1), "opener": ("user", 2), "opened": ("timestamp", 2)},
    )
    user, prev_user = F.col("user"), F.col("rival")
    comebacks = edits.filter(
        (user == F.col("opener"))
        & (user != prev_user)
        & (F.col("timestamp") - F.col("opened") <= max_span_millis)
    )
    pairs = comebacks.groupBy(
        *PAGE_KEY_COLUMNS,
        F.least(user, prev_user).alias("user_a"),
        F.greatest(user, prev_user).alias("user_b"),
    )
    return pairs.agg(
        F.count("*").alias("comebacks"),
        F.timestamp_millis(F.min("timestamp")).alias("first_at"),
        F.timestamp_millis(F.max("timestamp")).alias("last_at"),
    ).filter(F.col("comebacks") >= min_comebacks)


def followups(events: DataFrame) -> DataFrame:
    """Build edges whose ``weight`` counts how often ``source`` changed a page immediately after ``target``."""
    changes = _build_page_history(events, {"target": ("user", 1)}).filter(
        F.col("user") != F.col("target")
    )
    return changes.groupBy(F.col("user").alias("source"), "target").agg(
        F.count("*").alias("weight")
    )


def find_edits_after_creation(changes: DataFrame, max_delay_millis: int) -> DataFrame:
    """Join each page creation to other users' edits of that page within ``max_delay_millis``.

    Only pairs with at least one ``fresh`` row are returned. The join key combines the page with a time bucket,
    so an edit is only compared with creations close in time. Buckets that still produce many pairs are salted.
    """
    bucket = floor_div("timestamp", max_delay_millis)

    def build_join_side(event_type: str, bucket_expr: Column) -> DataFrame:
        change = F.struct("arrival_id", "user", "timestamp", "fresh").alias(event_type)
        return changes.filter(F.col("type") == event_type).select(
            *PAGE_KEY_COLUMNS, bucket_expr.alias("slot"), change
        )

    creation, edit = F.col("new"), F.col("edit")
    candidates = salted_many_to_many_join(
        build_join_side("edit", bucket),
        build_join_side("new", F.explode(F.array(bucket, bucket + 1))),
        [*PAGE_KEY_COLUMNS, "slot"],
        edit,
    )
    delay = edit.timestamp - creation.timestamp
    return candidates.filter(
        delay.between(0, max_delay_millis)
        & (creation.user != edit.user)
        & (creation.fresh | edit.fresh)
    ).select(
        creation.arrival_id.alias("new_arrival_id"),
        edit.arrival_id.alias("edit_arrival_id"),
        *PAGE_KEY_COLUMNS,
        creation.user.alias("creator"),
        edit.user.alias("editor"),
        F.timestamp_millis(creation.timestamp).alias("created_at"),
        delay.alias("delay_ms"),
    )


def trending_pages(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return each hour's pages with the largest hour-over-hour increase in distinct human editors."""
    hourly = (
        events.filter(~is_bot())
        .groupBy(*PAGE_KEY_COLUMNS, floor_to_multiple("timestamp", HOUR).alias("hour"))
        .agg(F.count_distinct("user").alias("editors"))
    )
    window_by_page = Window.partitionBy("title", "namespace").orderBy("hour")
    is_consecutive = F.lag("hour").over(window_by_page) == F.col("hour") - HOUR
    lagged = hourly.withColumn(
        "previous_editors",
        F.when(is_consecutive, F.lag("editors").over(window_by_page)).otherwise(0),
    )
    trending = lagged.withColumn(
        "gain", F.col("editors") - F.col("previous_editors")
    ).filter(F.col("gain") > 0)
    return get_top_n_per_group(
        trending, ["hour"], [F.desc("gain"), *page_sort_keys()], limit
    ).select(
        F.timestamp_millis("hour").alias("hour_start"),
        "position",
        *PAGE_KEY_COLUMNS,
        "editors",
        "previous_editors",
        "gain",
    )


def _build_page_history(events: DataFrame, lags: Lags) -> DataFrame:
    """Deduplicate each page's changes and add the ``lags`` columns, ordered by timestamp and user.

    Non-skewed pages need one shuffle and one sort. Skewed pages are sorted per time slice.
    """
    page_keys = ["title", "namespace"]
    order = ["timestamp", "user"]
    non_skewed, skewed = split_skewed_keys(events.select(*page_keys, *order), page_keys)

    window_by_page = Window.partitionBy(*page_keys).orderBy(*order)
    change = F.struct(*order)
    flagged = non_skewed.withColumn(
        "repeated", change.eqNullSafe(F.lag(change).over(window_by_page))
    )
    non_skewed_history = (
        flagged.filter(~F.col("repeated"))
        .drop("repeated")
        .withColumns(build_lag_columns(lags, window_by_page))
    )

    skewed_history = with_lags(
        skewed.distinct(),
        page_keys,
        order,
        floor_div("timestamp", _HISTORY_SLICE_MILLIS),
        lags,
    )
    return non_skewed_history.unionByName(skewed_history)
