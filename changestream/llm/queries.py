"""Queries that run the corpus operators with production parameters on the full tables of a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changestream.llm import (
    embeddings,
    language,
    mixing,
    sentence_pieces,
    toxicity,
    warc_reader,
    warc_writer,
)
from changestream.llm.jaccard import JaccardJoin
from changestream.llm.ngram_model import NgramTrainer
from changestream.llm.tables import prepare_for_arrow_udf, read_table
from changestream.workspace import materialize_as_table, new_scratch_path

# Minimum probability to flag a document as toxic. Training on toxic text does more harm than dropping clean text.
TOXICITY_THRESHOLD = 0.3

ARCHIVE_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_copy
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN payload_bytes >= 1000 AND page_id < last_copy THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN payload_bytes >= 1000 AND page_id < last_copy THEN last_copy END AS refers_to
FROM payloads
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a corpus-sized mix, with source weights cycling 1, 2, 3."""
    docs_df = read_table(spark, data_dir, "documents")
    mixed_df = mixing.mix_sources(docs_df, mixing.assign_cyclic_weights(docs_df))
    return mixed_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "copies",
        "inclusion",
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document with BPE dropout and check that the token IDs decode to the original text."""
    vocabulary = sentence_pieces.load_vocabulary()
    token_ids = F.col("token_ids")
    docs_df = prepare_for_arrow_udf(read_table(spark, data_dir, "documents"))
    encoded_df = docs_df.withColumn(
        "token_ids", sentence_pieces.encode(F.col("text"), F.col("doc_id"), vocabulary)
    )
    lossless = sentence_pieces.decode(token_ids, vocabulary).eqNullSafe(F.col("text"))
    return encoded_df.select(
        "doc_id",
        F.array_size(token_ids).alias("n_tokens"),
        token_ids,
        lossless.alias("lossless"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and the probabilities from the classifier chain."""
    docs_df = prepare_for_arrow_udf(read_table(spark, data_dir, "documents"))
    scored_df = fit_toxicity_chain(
        docs_df, read_table(spark, data_dir, "labels")
    ).score(docs_df)
    return scored_df.select(
        "doc_id",
        (F.col("p_toxic") >= TOXICITY_THRESHOLD).alias("toxic"),
        "p_toxic",
        "p_low_quality",
    )


def fit_toxicity_chain(
    docs_df: DataFrame, labels_df: DataFrame
) -> toxicity.ClassifierChain:
    """Fit a classifier chain on the two categories in the ``labels`` table: low quality, then toxic."""
    return toxicity.fit_chain(
        docs_df,
        labels_df.withColumn("low_quality", 1 - F.col("quality")),
        ["low_quality", "toxic"],
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.75."""
    return JaccardJoin().classes(read_table(spark, data_dir, "documents"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings using a cosine similarity threshold of 0.9."""
    return embeddings.near_duplicates(read_table(spark, data_dir, "embeddings"))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in ZIP packages, read them back, and return each page's record and resolved payload metadata."""
    archive_dir = new_scratch_path(spark, "web-archive")
    warc_writer.write_packages(
        prepare_for_arrow_udf(read_table(spark, data_dir, "pages")), archive_dir
    )
    records_df = warc_reader.read_records(
        warc_reader.read_indexes(warc_reader.list_packages(spark, archive_dir))
    )
    payload_cols = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha1("payload"),
    }
    resolved_df = warc_reader.resolve_revisits(
        materialize_as_table(records_df.withColumns(payload_cols).drop("payload")),
        payload_cols,
    )
    return resolved_df.select("page_id", *payload_cols, "record_type", "refers_to")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of five folds from training."""
    docs_df = prepare_for_arrow_udf(read_table(spark, data_dir, "documents"))
    held_out = _fold(5) == 0
    predictions_df = language.fit_identifier(docs_df.filter(~held_out)).identify(
        docs_df
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model, holding out one of seven folds from training."""
    docs_df = read_table(spark, data_dir, "documents")
    held_out = _fold(7) == 2
    model, scores_df = NgramTrainer().train_and_score(docs_df, teaches=~held_out)
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return scores_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def _fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
