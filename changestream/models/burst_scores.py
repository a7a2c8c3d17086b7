"""Unsupervised anomaly scoring of per-minute edit counts against each user's baseline."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changestream.operators.counts import minute_counts
from changestream.workspace import materialize_as_table, materialize

# Lower bound on the prior mean, so that one extra edit never produces an infinite score.
_MIN_MEAN = 1e-3

# Bounds on the weight of the population prior, in equivalent minutes of user history.
_PRIOR_WEIGHT_RANGE = (1.0, 1e6)


class Prior(NamedTuple):
    """Population prior: ``mean`` extra edits per active minute, weighted as ``weight`` minutes of history."""

    mean: float
    weight: float


def burst_scores(events: DataFrame, false_alarm_rate: float = 0.001) -> DataFrame:
    """Score each user's active minutes by how unlikely the edit count is for that user.

    Edits beyond the first in a minute are modelled as geometric. The mean is estimated from the user's
    other minutes and shrunk towards the population prior, so a burst cannot inflate its own baseline and a
    steady bot is not flagged. ``burst_score`` is -log10 of the probability of at least that many
    edits, and a minute is ``unusual`` if that probability is below ``false_alarm_rate``.
    """
    extra_edits = F.col("change_count") - 1
    counts_df = materialize(minute_counts(events, "user").drop("bot_edits"))
    user_stats = materialize_as_table(
        counts_df.groupBy("user").agg(
            F.count("*").alias("minutes"),
            F.sum(extra_edits).alias("extras"),
            F.var_samp(extra_edits).alias("variance"),
        )
    )
    prior = _fit_prior(user_stats)
    mean = (F.col("extras") - extra_edits + prior.weight * prior.mean) / (
        F.col("minutes") - 1 + prior.weight
    )
    score = extra_edits * F.log10(1 + 1 / mean)
    return counts_df.join(user_stats, "user").select(
        "user",
        F.timestamp_millis("minute").alias("window_start"),
        F.col("change_count").alias("user_edit_count"),
        (1 + mean).alias("expected_count"),
        score.alias("burst_score"),
        (score > -F.log10(F.lit(false_alarm_rate))).alias("unusual"),
    )


def _fit_prior(user_stats: DataFrame) -> Prior:
    """Fit the prior by the method of moments. Its weight is the ratio of within-user to between-user variance."""
    user_mean = F.col("extras") / F.col("minutes")
    moments = user_stats.agg(
        F.avg(user_mean),
        F.var_pop(user_mean),
        F.avg("variance"),
        F.avg(1 / F.col("minutes")),
    ).first()
    mean, observed_var, within_var, mean_inverse_minutes = (
        value or 0.0 for value in moments
    )
    between_var = observed_var - within_var * mean_inverse_minutes
    min_weight, max_weight = _PRIOR_WEIGHT_RANGE
    weight = (
        min(max(within_var / between_var, min_weight), max_weight)
        if between_var > 0
        else max_weight
    )
    return Prior(round(max(mean, _MIN_MEAN), 6), round(weight, 3))
