"""Test fitted models for accuracy on held-out data and for data leakage."""

import hashlib
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from changestream.models.behaviour import behaviour_clusters
from changestream.models.bots import bot_scores
from changestream.models.burst_scores import burst_scores
from changestream.models.forecast import next_minute_forecast
from changestream.plans.inputs import timed_events
from changestream.plans.models import queries
from tests.builders import (
    DAY,
    HOUR,
    T0_MILLIS,
    make_burst,
    change,
    millis,
    collect_rows,
    read_stored_events,
    make_timed_event_df,
)


def active_users(data_dir):
    events_by_user = defaultdict(list)
    for event in read_stored_events(data_dir, "timestamp", "user"):
        events_by_user[event["user"]].append(event)
    return {user: events for user, events in events_by_user.items() if len(events) >= 5}


def test_users_are_labelled_by_majority_and_held_out_by_username_hash(spark, data_dir):
    expected = {
        user: (
            2 * sum(event["bot"] == "true" for event in events) > len(events),
            hashlib.md5(user.encode()).hexdigest()[0] in "0123",
        )
        for user, events in active_users(data_dir).items()
    }
    rows = collect_rows(queries.bot_classifier(spark, str(data_dir)))
    assert {
        user: (is_bot, held_out) for user, is_bot, held_out, _, _ in rows
    } == expected
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5) for *_, score, predicted in rows
    )


def test_held_out_bots_score_above_held_out_humans(spark, sample_tables):
    scores_pdf = (
        queries.bot_classifier(spark, str(sample_tables)).where("held_out").toPandas()
    )
    positive_scores, negative_scores = (
        scores_pdf.bot_score[scores_pdf.is_bot == label].to_numpy()
        for label in (True, False)
    )
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.95


def test_held_out_labels_do_not_leak_into_training(spark, sample_tables):
    events_df = timed_events(spark, str(sample_tables), "user")
    relabelled_df = events_df.withColumn(
        "bot", F.when(F.md5("user") < "4", "true").otherwise(F.col("bot"))
    )
    before, after = (
        dict(collect_rows(bot_scores(df), "user", "bot_score"))
        for df in (events_df, relabelled_df)
    )
    assert before == after


def test_predicts_no_bots_when_training_data_has_none(spark):
    events_df = make_timed_event_df(
        spark, [edit for user in "abcdef" for edit in make_burst(0, user=user)]
    )
    assert set(collect_rows(bot_scores(events_df), "bot_score", "predicted_bot")) == {
        (0.0, False)
    }


def test_cluster_features_match_per_user_aggregates(spark, data_dir):
    events_by_user = active_users(data_dir)
    rows = collect_rows(queries.user_behaviour_clusters(spark, str(data_dir)))
    assert sorted(user for user, *_ in rows) == sorted(events_by_user)
    for user, *features, _ in rows:
        events = events_by_user[user]
        peak = max(Counter(event["timestamp"] // 60_000 for event in events).values())
        pages = {
            (event["namespace"], event["title"])
            for event in events
            if event["title"] is not None
        }
        assert features == pytest.approx(
            [math.log(len(events)), math.log(peak), len(pages) / len(events)]
        )


def test_clusters_have_low_inertia_and_are_ordered_by_volume(spark, sample_tables):
    users_pdf = queries.user_behaviour_clusters(spark, str(sample_tables)).toPandas()
    features = users_pdf[["log_events", "log_peak", "page_ratio"]].to_numpy()
    cluster_ids = users_pdf.cluster.to_numpy()
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(cluster_ids) == set(range(5))
    centroids = np.array(
        [
            scaled_features[cluster_ids == cluster_id].mean(axis=0)
            for cluster_id in range(5)
        ]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == cluster_ids).mean() >= 0.95
    assert ((scaled_features - centroids[cluster_ids]) ** 2).sum() <= 0.4 * (
        scaled_features**2
    ).sum()
    assert centroids[:, 0].argmax() == 4


def test_identical_users_share_a_cluster(spark):
    events_df = make_timed_event_df(
        spark, [edit for user in "abc" for edit in make_burst(0, user=user)]
    )
    assert collect_rows(behaviour_clusters(events_df), "cluster") == [(0,)] * 3


def test_forecast_outperforms_naive_baseline(spark, sample_tables):
    counts = Counter(
        (event["namespace"], (event["timestamp"] - T0_MILLIS) // 60_000 * 60)
        for event in read_stored_events(sample_tables, "timestamp", "namespace")
    )
    last_day = max(minute for _, minute in counts) // DAY * DAY
    rows = collect_rows(queries.namespace_activity_forecast(spark, str(sample_tables)))
    assert len(rows) == 1440 * len(
        {namespace for namespace, minute in counts if minute < last_day}
    )
    assert all(
        actual == counts[namespace, minute] and predicted >= 0
        for namespace, minute, actual, predicted in rows
    )
    model_error = sum((actual - predicted) ** 2 for _, _, actual, predicted in rows)
    naive_error = sum(
        (actual - counts[namespace, minute - 60]) ** 2
        for namespace, minute, actual, _ in rows
    )
    assert model_error <= 0.95 * naive_error


def test_future_events_do_not_leak_into_forecast(spark, odd_tables):
    events_df = timed_events(spark, str(odd_tables), "namespace")
    cutoff = DAY + 60

    def forecast_until_cutoff(df):
        forecast = collect_rows(
            next_minute_forecast(df), "namespace", "minute_start", "predicted_count"
        )
        return sorted(row for row in forecast if row[1] <= cutoff)

    assert (
        forecast_until_cutoff(events_df)
        == forecast_until_cutoff(events_df.where(F.col("timestamp") < millis(cutoff)))
        != []
    )


def test_burst_is_anomalous_relative_to_user_baseline(spark):
    low_rate_edits = [
        change(60 * minute, user=user)
        for minute in range(30)
        for user in ("ann", "ben", "cy")
    ]
    steady_bot_edits = [
        edit for minute in range(30) for edit in make_burst(60 * minute, 20, user="bot")
    ]
    scores_df = burst_scores(
        make_timed_event_df(
            spark, low_rate_edits + steady_bot_edits + make_burst(HOUR, 12)
        )
    )
    assert collect_rows(
        scores_df.where("unusual"), "user", "window_start", "user_edit_count"
    ) == [("ann", HOUR, 12)]


def test_every_active_minute_has_finite_score(spark, data_dir):
    user_minutes = {
        (event["user"], event["timestamp"] // 60_000)
        for event in read_stored_events(data_dir, "timestamp", "user")
    }
    scores_pdf = (
        queries.learned_burst_scores(spark, str(data_dir))
        .select("burst_score", "unusual")
        .toPandas()
    )
    assert len(scores_pdf) == len(user_minutes)
    assert (
        np.isfinite(scores_pdf.burst_score).all() and scores_pdf.burst_score.min() == 0
    )
    assert scores_pdf.unusual.mean() < 0.05
