"""Tests for the corpus pipeline, running each stage on the output of the previous one."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from changestream.llm import sentence_pieces
from changestream.llm.tables import TABLE_SCHEMAS, read_table
from changestream.workspace import materialize_as_table
from tests.llm.corpus import reference_components, documents
from tests.llm.test_jaccard import make_shingles, reference_similar_pairs


@pytest.fixture(scope="module")
def stages(spark, sample_tables, sample_docs):
    """Each stage's input and output, for the sample plus non-alphabetic, null and duplicate rows and an extra column."""
    edge_cases = documents(
        spark, [(-1, None), (-2, ""), (-3, "12 34", "en", "src0"), (None, None)]
    )
    docs = (
        sample_docs.union(edge_cases)
        .union(sample_docs.filter("doc_id = 2"))
        .withColumn("score", F.lit("extra"))
    )
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs, (
            docs := materialize_as_table(stage(spark, docs, str(sample_tables)))
        )
    return results


def ids(docs):
    return {row.doc_id for row in docs.select("doc_id").collect()}


def test_non_final_stages_return_unmodified_documents(stages, sample_docs):
    for before, after in list(stages.values())[:-1]:
        assert (
            after.dtypes == sample_docs.dtypes
            and after.subtract(before.select(*after.columns)).isEmpty()
        )


def test_toxicity_filter_drops_toxic_and_keeps_clean_documents(
    spark, stages, sample_tables
):
    labels = read_table(spark, str(sample_tables), "labels")
    retained_ids = ids(stages["toxicity"][1])
    toxic_ids = ids(labels.filter("toxic = 1"))
    clean_ids = ids(labels.filter("toxic = 0"))
    assert len(toxic_ids - retained_ids) > 0.9 * len(toxic_ids) and len(
        clean_ids & retained_ids
    ) > 0.98 * len(clean_ids)


def test_language_filter_drops_only_unidentified_documents(stages):
    before, after = stages["language_id"]
    assert ids(before) - ids(after) == {None, -1, -2, -3}


def test_deduplication_keeps_first_document_per_cluster(stages):
    before, after = stages["near_duplicates"]
    shingles = {row.doc_id: make_shingles(row.text) for row in before.collect()}
    first_ids = {
        first_id
        for first_id, _ in reference_components(
            shingles, reference_similar_pairs(shingles)
        ).values()
    }
    assert ids(after) == first_ids and after.count() == len(first_ids) < len(shingles)


def test_source_mix_resamples_documents_and_preserves_word_count(stages):
    before, after = stages["source_mix"]
    word_counts = [
        docs.agg(F.sum(F.regexp_count("text", F.lit(r"\S+")))).first()[0]
        for docs in (before, after)
    ]
    assert word_counts[1] == pytest.approx(word_counts[0], rel=0.01) and ids(
        after
    ) < ids(before)
    assert after.groupBy("doc_id").count().agg(F.max("count")).first()[0] in (2, 3)


def test_copies_get_distinct_lossless_encodings(stages):
    before, after = stages["sentence_pieces"]
    decoded = after.select(
        "doc_id",
        sentence_pieces.decode(F.col("token_ids"), sentence_pieces.load_vocabulary()),
    )
    assert sorted(decoded.collect()) == sorted(
        before.select("doc_id", "text").collect()
    )
    assert after.select("token_ids").distinct().count() > 0.99 * after.count()


@pytest.mark.parametrize("table", ["odd_docs", "no_docs"])
def test_end_to_end_on_edge_case_and_empty_input(spark, tmp_path, request, table):
    docs = request.getfixturevalue(table).withColumn("lang", F.lit("xx"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], TABLE_SCHEMAS["labels"]).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert ids(corpus_pipeline.run(spark, str(tmp_path))) == (
        {3, 5, 6, 8, 9} if table == "odd_docs" else set()
    )
