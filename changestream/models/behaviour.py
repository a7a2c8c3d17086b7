"""Cluster users by behaviour."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changestream.models.linear import with_feature_vector
from changestream.operators import users
from changestream.workspace import materialize

_FEATURE_COLUMNS = ("log_events", "log_peak", "page_ratio")
_STANDARDISED_COLUMNS = tuple(f"standard_{name}" for name in _FEATURE_COLUMNS)

# Resolution of the grid used to bin users for training, in cells per standard deviation.
_CELLS_PER_DEVIATION = 10


def behaviour_clusters(
    events: DataFrame, num_clusters: int = 5, min_events: int = 5, num_runs: int = 4
) -> DataFrame:
    """Assign each user a ``cluster`` using k-means on standardised volume, burstiness and page diversity.

    Clusters are numbered from the least to the most active.
    """
    active_users = (
        users.compute_activity_stats(events)
        .filter(F.col("total_events") >= min_events)
        .join(users.reach(events), "user")
    )
    features_df = materialize(
        active_users.select(
            "user",
            F.log("total_events").alias("log_events"),
            F.log("peak_edits_per_min").alias("log_peak"),
            (F.col("distinct_pages") / F.col("total_events")).alias("page_ratio"),
        )
    )
    moments = features_df.agg(*map(_mean_and_stddev, _FEATURE_COLUMNS)).first()
    if not any(stddev for _, stddev in moments):
        return features_df.withColumn("cluster", F.lit(0))

    scaled_cols = [
        (F.col(name) - mean) / (stddev or 1.0)
        for name, (mean, stddev) in zip(_FEATURE_COLUMNS, moments)
    ]
    scaled_df = features_df.withColumns(dict(zip(_STANDARDISED_COLUMNS, scaled_cols)))
    model = _fit_best_model(scaled_df, num_clusters, num_runs)

    volumes = [centroid[0] for centroid in model.clusterCenters()]
    ids_by_volume = sorted(range(len(volumes)), key=volumes.__getitem__)
    cluster = (F.array_position(F.lit(ids_by_volume), F.col("prediction")) - 1).cast(
        "int"
    )
    return model.transform(
        with_feature_vector(scaled_df, _STANDARDISED_COLUMNS)
    ).select("user", *_FEATURE_COLUMNS, cluster.alias("cluster"))


def _mean_and_stddev(feature: str) -> Column:
    """Return a struct of the mean and standard deviation. The latter is null for a constant feature."""
    return F.struct(
        F.avg(feature), F.when(F.min(feature) < F.max(feature), F.stddev_pop(feature))
    )


def _fit_best_model(
    scaled_df: DataFrame, num_clusters: int, num_runs: int
) -> KMeansModel:
    """Return the lowest-cost model of several k-means runs, since one run often ends in a poor local optimum.

    Training uses the weighted cell means of a fine grid, so its runtime does not grow with the number of users.
    """
    cells = scaled_df.groupBy(
        *(F.floor(F.col(name) * _CELLS_PER_DEVIATION) for name in _STANDARDISED_COLUMNS)
    ).agg(
        F.count("*").alias("weight"),
        *(F.avg(name).alias(name) for name in _STANDARDISED_COLUMNS),
    )
    training_df = materialize(
        with_feature_vector(cells, _STANDARDISED_COLUMNS).select("features", "weight")
    )
    estimators = [
        KMeans(k=num_clusters, weightCol="weight", seed=seed, tol=0.02)
        for seed in range(num_runs)
    ]
    with ThreadPoolExecutor(num_runs) as pool:
        models = pool.map(lambda estimator: estimator.fit(training_df), estimators)
    return min(models, key=lambda model: model.summary.trainingCost)
