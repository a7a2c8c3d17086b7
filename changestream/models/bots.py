"""Detect bots using only behavioural features."""

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changestream.functions.clock import MINUTE
from changestream.models.linear import fit_linear_predictor
from changestream.operators import users
from changestream.workspace import materialize

# Longer gaps between events are session breaks and do not reflect a user's editing cadence.
_INACTIVITY_GAP_MILLIS = 30 * MINUTE

# Users are held out of training if the MD5 of their name starts with one of these digits (25% of users).
_HOLDOUT_DIGITS = ("0", "1", "2", "3")

# Round features to this many decimals so that summation order across tasks does not affect results.
_FEATURE_DECIMALS = 4


def bot_scores(events: DataFrame, min_events: int = 5) -> DataFrame:
    """Score each user from 0 to 1 with a logistic regression on volume, timing and diversity features.

    The ``is_bot`` label is the majority bot flag of the user's events. A high ``bot_score`` without that
    label suggests undeclared automation. Use the ``held_out`` users to evaluate the scores, since
    their labels are excluded from training.
    """
    user_stats = (
        _compute_timing_stats(events)
        .filter(F.col("total_events") >= min_events)
        .join(users.reach(events), "user")
    )
    features = {
        name: F.coalesce(F.round(expr, _FEATURE_DECIMALS), F.lit(0.0))
        for name, expr in _build_features().items()
    }
    examples = materialize(
        user_stats.select(
            "user",
            (2 * F.col("bot_edits") > F.col("total_events")).alias("is_bot"),
            F.left(F.md5("user"), F.lit(1)).isin(*_HOLDOUT_DIGITS).alias("held_out"),
            *(expr.alias(name) for name, expr in features.items()),
        )
    )
    scored_df = examples.withColumn(
        "bot_score",
        _fit_score_expression(examples.filter(~F.col("held_out")), list(features)),
    )
    return scored_df.select(
        "user",
        "is_bot",
        "held_out",
        "bot_score",
        (F.col("bot_score") >= 0.5).alias("predicted_bot"),
    )


def _compute_timing_stats(events: DataFrame) -> DataFrame:
    """Compute each user's events per minute and the moments of log inter-event gaps, excluding session breaks.

    Gaps are averaged over the minute in which they end, so the window sorts only one row per user and minute.
    """
    preceding_gap = F.col("earliest") - F.lag("latest").over(
        Window.partitionBy("user").orderBy("minute")
    )
    user_minutes = users.active_minutes(events).withColumn(
        "lead_in", F.when(preceding_gap <= _INACTIVITY_GAP_MILLIS, preceding_gap)
    )
    total_gap_millis = (
        F.col("latest") - F.col("earliest") + F.coalesce("lead_in", F.lit(0))
    )
    gap_count = F.when(
        total_gap_millis > 0, F.col("events") - F.col("lead_in").isNull().cast("int")
    )
    log_gap = F.log(total_gap_millis / gap_count)
    return user_minutes.groupBy("user").agg(
        F.sum("events").alias("total_events"),
        F.sum("by_bot").alias("bot_edits"),
        F.max("events").alias("peak_per_minute"),
        F.avg("events").alias("mean_per_minute"),
        F.sum(gap_count).alias("working_gaps"),
        (F.sum(log_gap * gap_count) / F.sum(gap_count)).alias("log_gap_mean"),
        (F.sum(log_gap * log_gap * gap_count) / F.sum(gap_count)).alias(
            "log_gap_square_mean"
        ),
    )


def _build_features() -> dict[str, Column]:
    total_events = F.col("total_events")
    log_gap_mean = F.col("log_gap_mean")
    return {
        "volume": F.log(total_events),
        "peak": F.log("peak_per_minute"),
        "density": F.log("mean_per_minute"),
        "page_spread": F.col("distinct_pages") / total_events,
        "namespace_spread": F.log("namespaces"),
        "namespace_focus": F.col("main_namespace_events") / total_events,
        "continuity": F.col("working_gaps") / total_events,
        "tempo": log_gap_mean,
        "irregularity": F.sqrt(
            F.abs(F.col("log_gap_square_mean") - log_gap_mean * log_gap_mean)
        ),
    }


def _fit_score_expression(training_df: DataFrame, feature_cols: list[str]) -> Column:
    labelled_df = training_df.withColumn("label", F.col("is_bot").cast("double"))
    bot_fraction = labelled_df.agg(F.avg("label")).first()[0] or 0.0
    if bot_fraction in (0.0, 1.0):
        return F.lit(bot_fraction)
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=0.001, maxIter=10, tol=1e-3
    )
    return 1 / (1 + F.exp(-fit_linear_predictor(regression, labelled_df, feature_cols)))
