"""Tests comparing embedding near-duplicate detection with brute-force cosine similarity in double precision."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from changestream.llm import arrays
from changestream.llm.embeddings import near_duplicates, quantise
from changestream.llm.tables import read_table
from tests.llm.corpus import reference_components

SCHEMA = "vec_id long, embedding array<double>"


def assert_clusters(result, ids, vectors, threshold=0.9):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    neighbours = (
        np.flatnonzero(unit_vectors[:i] @ vector >= threshold)
        for i, vector in enumerate(unit_vectors)
    )
    edges = [(ids[i], ids[j]) for i, indices in enumerate(neighbours) for j in indices]
    expected = [
        (vec_id, degree, min_id, vec_id == min_id)
        for vec_id, (min_id, degree) in reference_components(ids, edges).items()
    ]
    assert edges and sorted(result.collect()) == sorted(expected)


def test_sample_clusters_match_brute_force(spark, sample_tables):
    df = read_table(spark, str(sample_tables), "embeddings")
    ids, vectors = zip(*df.select("vec_id", "embedding").collect())
    # Lower the threshold: no pair in the sample reaches the default, which would leave nothing to compare.
    assert_clusters(
        near_duplicates(df, threshold=0.4), ids, np.array(vectors), threshold=0.4
    )


def test_resolves_pairs_within_int8_quantisation_error_of_threshold(spark):
    rng = np.random.default_rng(0)
    vectors = []
    for cosine in 0.9 + rng.choice([-1, 1], 60) * 10 ** rng.uniform(-12, -3, 60):
        base, orthogonal = np.linalg.qr(rng.normal(size=(16, 2)))[0].T
        vectors += [base * 7, cosine * base + np.sqrt(1 - cosine**2) * orthogonal]
    cluster = vectors[0] + rng.normal(scale=0.5, size=(100, 16))
    vectors = np.vstack([vectors, cluster, [cluster[0]] * 30])
    df = spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA)
    assert_clusters(
        near_duplicates(df, block_values=16 * 40), range(len(vectors)), vectors
    )


def test_handles_tiles_spanning_multiple_matrix_products(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(
        size=(1_200 * (int((8 * spark.sparkContext.defaultParallelism) ** 0.5) + 1), 24)
    )
    vectors[-200:] = vectors[:200] + rng.normal(scale=0.45, size=(200, 24))
    df = spark.createDataFrame(
        pa.table({"vec_id": range(len(vectors)), "embedding": list(vectors)})
    )
    assert_clusters(near_duplicates(df), range(len(vectors)), vectors)


def test_quantisation_error_bound_holds_for_all_pairs():
    vectors = np.random.default_rng(1).standard_cauchy((300, 24))
    quantised = quantise(pa.array(vectors.tolist()))
    codes = (
        arrays.from_binary(quantised.field("codes"), np.int8)[0]
        .reshape(vectors.shape)
        .astype(np.int64)
    )
    scale = quantised.field("scale").to_numpy()
    error = quantised.field("error").to_numpy()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    deviation = np.abs(
        codes @ codes.T * np.outer(scale, scale) - unit_vectors @ unit_vectors.T
    )
    assert (
        deviation <= np.add.outer(error, error) + np.outer(error, error)
    ).all() and error.max() < 0.02


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    valid_rows = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (22, [5e-324, 5e-324]),
        (23, [1.0, 1.0, 0.0]),
    ]
    df = spark.createDataFrame(
        [*enumerate(invalid_vectors), *valid_rows, (None, [1.0, 1.0])], SCHEMA
    )
    rows = near_duplicates(
        df.withColumns(dict.fromkeys(["vector", "kept", "block"], F.lit("extra")))
    ).collect()
    cluster_rows = {(20, 3, 20, True), (21, 3, 20, False), (22, 3, 20, False)}
    assert len(rows) == 18 and set(rows) == cluster_rows | {
        (vec_id, 0, vec_id, True) for vec_id in [*range(12), 23, None]
    }


def test_handles_empty_input(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
