"""Forecast each namespace's change count one minute ahead."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changestream.functions.clock import DAY, floor_to_multiple
from changestream.models.linear import fit_linear_predictor
from changestream.operators.counts import minute_counts
from changestream.operators.rates import (
    get_active_days,
    fill_missing_minutes,
    namespace_day_window,
)
from changestream.workspace import materialize

LOOKBACK_MINUTES = (1, 3, 15, 60, 360)


def next_minute_forecast(events: DataFrame) -> DataFrame:
    """Return actual and predicted counts for every minute of the last day, per namespace seen before that day.

    A single ridge regression is fitted on the earlier days of all namespaces. Its features are a namespace's
    trailing mean counts over each ``LOOKBACK_MINUTES`` window before the predicted minute.
    """
    counts_df = materialize(minute_counts(events, "namespace").drop("bot_edits"))
    first_day, last_day = counts_df.agg(
        *(floor_to_multiple(agg_fn("minute"), DAY) for agg_fn in (F.min, F.max))
    ).first()
    test_day = F.lit(last_day).cast("long")

    training_days = get_active_days(counts_df).filter(F.col("day") < test_day)
    days = training_days.withColumn(
        "day", F.explode(F.array("day", test_day))
    ).distinct()
    features = {
        f"mean_of_{window_size}": _trailing_mean(window_size)
        for window_size in LOOKBACK_MINUTES
    }
    features_df = fill_missing_minutes(
        counts_df, days, lead_in=max(LOOKBACK_MINUTES)
    ).withColumns(features)
    examples = materialize(features_df.filter(F.col("minute") >= F.col("day")))

    prediction = F.lit(0.0)
    if first_day != last_day:
        regression = LinearRegression(
            labelCol="change_count", solver="normal", regParam=0.01
        )
        raw_prediction = fit_linear_predictor(
            regression, examples.filter(F.col("day") < test_day), list(features)
        )
        prediction = F.greatest(raw_prediction, prediction)
    return examples.filter(F.col("day") == test_day).select(
        "namespace",
        F.timestamp_millis("minute").alias("minute_start"),
        F.col("change_count").alias("actual_count"),
        prediction.alias("predicted_count"),
    )


def _trailing_mean(window_size: int) -> Column:
    def cumulative_sum(offset: int) -> Column:
        frame = namespace_day_window().rowsBetween(Window.unboundedPreceding, offset)
        return F.coalesce(F.sum("change_count").over(frame), F.lit(0))

    return (cumulative_sum(-1) - cumulative_sum(-1 - window_size)) / window_size
