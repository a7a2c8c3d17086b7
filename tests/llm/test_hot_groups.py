"""Data skew tests: a dominant source or duplicate group is spread across tasks, even without broadcast joins."""

import pytest
from pyspark.sql import functions as F

from changestream.llm import embeddings, lookups, warc_reader, warc_writer
from changestream.llm.jaccard import JaccardJoin
from changestream.llm.mixing import mix_sources, assign_cyclic_weights
from changestream.llm.ngram_model import NgramTrainer
from changestream.workspace import materialize_as_table
from tests.builders import assert_rows, max_partition_share, collect_rows

ROWS, HOT = 1_500, 1_000


@pytest.fixture
def docs(spark):
    """Synthetic documents where the first ``HOT`` rows are duplicates from a single source."""
    group = F.when(F.col("id") < HOT, 0).otherwise(F.col("id"))
    text = F.md5(group.cast("string"))
    source = (F.sign(group) * (1 + group % 7)).cast("string")
    return spark.range(ROWS).select(
        F.col("id").alias("doc_id"), text.alias("text"), source.alias("source")
    )


def classes():
    return [
        (doc_id, 0, HOT - 1) if doc_id < HOT else (doc_id, doc_id, 0)
        for doc_id in range(ROWS)
    ]


def test_splitting_skewed_source_preserves_mix(docs, request):
    expected = collect_rows(
        mix_sources(docs, assign_cyclic_weights(docs)), "doc_id", "copies"
    )
    request.getfixturevalue("shuffled_joins")
    mixed = mix_sources(docs, assign_cyclic_weights(docs))
    assert_rows(mixed.select("doc_id", "copies"), expected)
    assert max_partition_share(mixed) < 0.4


def test_duplicate_texts_do_not_skew_partitions(docs, shuffled_joins):
    clusters = JaccardJoin().classes(docs)
    assert_rows(clusters.select("doc_id", "component_id", "n_links"), classes())
    assert max_partition_share(clusters, stored=True) < 0.4


def test_duplicate_vectors_do_not_skew_partitions(docs, shuffled_joins):
    vector = F.array(*(F.hash("text", F.lit(dim)).cast("float") for dim in range(48)))
    clusters = embeddings.near_duplicates(
        docs.select(F.col("doc_id").alias("vec_id"), vector.alias("embedding"))
    )
    assert_rows(clusters.select("vec_id", "component_id", "n_links"), classes())
    assert max_partition_share(clusters, stored=True) < 0.4


@pytest.mark.parametrize("repeats, revisits", [(1, 0), (40, HOT - 1)])
def test_small_and_large_duplicate_pages_do_not_skew_partitions(
    docs, shuffled_joins, tmp_path, repeats, revisits
):
    pages = docs.select(
        "doc_id", F.lit("http://a.example/"), F.repeat("text", repeats)
    ).toDF("page_id", "url", "html")
    packages = warc_writer.write_packages(pages, str(tmp_path / "archive"))
    assert packages.agg(F.max("records")).first()[0] < 0.4 * ROWS
    resolved = warc_reader.resolve_revisits(
        materialize_as_table(
            warc_reader.read_records(warc_reader.read_indexes(packages))
        )
    )
    assert_rows(
        resolved.select("page_id", F.col("payload").cast("string")),
        collect_rows(pages, "page_id", "html"),
    )
    assert resolved.filter(F.col("refers_to") == HOT - 1).count() == revisits
    assert max_partition_share(resolved) < 0.4


def test_texts_with_same_id_are_distributed_across_shards(docs):
    shards = lookups.Shards.of_texts(
        docs.filter(F.col("doc_id") >= HOT).withColumn("doc_id", F.lit(7)), 2_000
    )
    assert shards.rows.select("shard").distinct().count() == shards.count > 10


def test_multiple_shards_per_task_preserve_scores(docs, monkeypatch):
    def compute_scores(**options):
        return (
            NgramTrainer(**options)
            .train_and_score(docs, F.lit(True))[1]
            .select("doc_id", "n_known", F.round("score", 6))
        )

    single_shard_scores = collect_rows(compute_scores())
    monkeypatch.setattr(lookups, "_MOST_TASKS", 1)
    assert lookups.Shards.of_texts(docs, 3_000).count > 20
    multi_shard_scores = compute_scores(shard_bytes=3_000)
    assert_rows(multi_shard_scores, single_shard_scores)
    assert len(multi_shard_scores.inputFiles()) <= 16
