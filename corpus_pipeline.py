"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
return the ``documents`` schema. ``sf_dir`` is the data folder, from which the first stage reads its labels.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changestream.llm import language, mixing, sentence_pieces
from changestream.llm.jaccard import JaccardJoin
from changestream.llm.queries import TOXICITY_THRESHOLD, fit_toxicity_chain
from changestream.llm.tables import prepare_for_arrow_udf, read_table
from changestream.session import build_session
from changestream.workspace import Steps

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier chain scores as toxic. If there are no toxic labels, nothing is dropped."""
    docs = prepare_for_arrow_udf(docs)
    scored = fit_toxicity_chain(docs, read_table(spark, sf_dir, "labels")).score(docs)
    return scored.filter(F.col("p_toxic") < TOXICITY_THRESHOLD).select(
        *DOCUMENT_COLUMNS
    )


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the corpus's labelled languages, such as those with no letters."""
    docs = prepare_for_arrow_udf(docs)
    return language.fit_identifier(docs).keep_identified(docs).select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the document with the smallest id in each cluster of near-duplicates."""
    return JaccardJoin().deduplicate(docs.select(*DOCUMENT_COLUMNS))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample sources to match cyclic weights of 1, 2, 3. Repeated documents keep their id."""
    return mixing.explode_copies(
        mixing.mix_sources(docs, mixing.assign_cyclic_weights(docs))
    ).select(*DOCUMENT_COLUMNS)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row with BPE dropout. Each ``copy`` of a document is segmented independently."""
    copy_index = (
        F.row_number().over(
            Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("source", "lang")
        )
        - 1
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (
        prepare_for_arrow_udf(docs)
        .repartition(num_partitions, "doc_id", F.xxhash64("text"))
        .withColumn("copy", copy_index)
    )
    token_ids = sentence_pieces.encode(
        F.col("text"), F.struct("doc_id", "copy"), sentence_pieces.load_vocabulary()
    )
    encoded = numbered.select(
        "doc_id", "copy", "lang", "source", token_ids.alias("token_ids")
    )
    return encoded.withColumn("n_tokens", F.array_size("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_to_weights),
    ("sentence_pieces", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    with Steps(spark) as steps:
        docs, previous_tables = read_table(spark, sf_dir, "documents"), []
        for _, stage in STAGES:
            docs = steps.save(stage(spark, docs, sf_dir))
            steps.free(*previous_tables)
            previous_tables = [docs]
        return steps.keep(docs)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenised training mix."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new Parquet folder for the result")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
