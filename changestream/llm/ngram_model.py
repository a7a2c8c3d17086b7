"""Train an n-gram language model on a full corpus and score documents with it.

N-grams are not pruned, so the model grows with the corpus and is never collected or broadcast. It is stored as
a directory of size-bounded Elias-Fano tries, and the distinct n-grams of each text shard are shuffled to the
task that has memory-mapped their trie. N-grams are partitioned into tries by their leading bigram. Skewed
bigrams are salted with the third word to distribute them across several tries.

A document is tokenized into words, with A-Z lowercased, followed by an end token that also serves as the
context of the first word. Words are identified by 62-bit hashes.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changestream.llm import arrays, lookups, ngram_tries, storage, tasks, words
from changestream.llm.lookups import SHARD_BYTES, LookupRequest, Shards
from changestream.sources import files
from changestream.workspace import Steps, new_scratch_path

_END_TOKEN = 0

# One row per shard: its documents, their dictionary-encoded tokens, and the dictionary.
_TOKEN_STREAM_SCHEMA = (
    "shard int, train_tokens long, doc_ids array<long>, teaches binary, lengths binary, tokens binary, "
    "word_ids binary, counts binary"
)
_WORD_RESPONSE_FIELDS = {"word_ids": np.int64, "counts": np.int64}
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)

# Salt a bigram once it would fill a quarter of a trie. This is estimated from a sample and does not affect results.
_PARTS_PER_TRIE = 4
_SAMPLES_PER_SHARD = 400
_MAX_SKEWED_BIGRAMS = 1 << 16

# Number of scoring waves. Each wave releases its shuffle files before the next one starts.
_WAVES = 2


@dataclass(frozen=True)
class NgramModel:
    """Metadata for a model stored in ``folder``. ``absent`` lists the files not written because they had no entries."""

    folder: str
    order: int
    prior: float
    vocabularies: int
    tries: int
    train_tokens: int = 0
    distinct_tokens: int = 0
    spread_pairs: tuple[tuple[int, int], ...] = ()
    absent: tuple[str, ...] = ()

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "NgramModel":
        """Load a model written by :class:`NgramTrainer`."""
        return cls(
            **json.loads(files.read_marker(spark, f"{model_dir}/model.json"))
            | {"folder": model_dir}
        )

    def score(self, docs_df: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
        """Return each row's ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens) and two log10 probabilities.

        ``score`` uses the full model. ``base_score`` uses only unigrams, with add-one smoothing and a single
        bucket for all out-of-vocabulary tokens. Null text is treated as empty, so it has only the end token.
        Duplicate rows and null IDs are scored normally, and other columns are ignored.
        """

        def look_up_words(
            partition_id: int, hashes: np.ndarray, _counts: np.ndarray
        ) -> list[np.ndarray]:
            return ngram_tries.look_up_words(
                self._mapped(f"words-{partition_id}"), hashes
            )

        shards = Shards.of_texts(docs_df, shard_bytes, F.lit(False).alias("teaches"))
        with Steps(docs_df.sparkSession) as steps:
            streams = _encode_shards(shards, look_up_words, self.vocabularies, steps)
            return self._score_streams(streams, steps)

    def _score_streams(self, streams: Shards, steps: Steps) -> DataFrame:
        def build_request(shard: pa.Table) -> LookupRequest:
            stream = _TokenStream(shard)
            ranks, token_columns = stream.distinct_ngrams(self.order)
            columns = [stream.word_ids[column] for column in token_columns]
            return LookupRequest(self._route(columns)[0], columns, (stream, ranks))

        def look_up_ngrams(partition_id: int, *columns: np.ndarray) -> list[np.ndarray]:
            return ngram_tries.look_up_ngrams(
                self._mapped(f"trie-{partition_id}"), columns
            )

        code_fields = {f"code_{i}": np.uint8 for i in range(2 * self.order - 3)}
        scored_dfs = [
            steps.save(
                wave.look_up(
                    build_request,
                    self._ngram_fields(),
                    look_up_ngrams,
                    code_fields,
                    self._add_up,
                    _SCORE_SCHEMA,
                    self.tries,
                )
            )
            for wave in streams.waves(_WAVES)
        ]
        return reduce(DataFrame.union, map(steps.keep, scored_dfs))

    def _mapped(self, name: str) -> dict[str, np.ndarray] | None:
        return (
            None
            if name in self.absent
            else storage.load_arrays(f"{self.folder}/{name}.arrow")
        )

    def _ngram_fields(self) -> dict[str, type]:
        return {f"word_{i}": np.int64 for i in range(self.order)}

    def _route(self, columns: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        """Return each n-gram's trie ID, plus the row, bigram index and salt of those with a skewed leading bigram."""
        skewed_keys, salt_buckets = (
            np.array(self.spread_pairs, np.int64).reshape(-1, 2).T
        )
        keys = _pair_keys(columns[0], columns[1])
        prefix_filter = np.zeros(1 << 20, bool)
        prefix_filter[skewed_keys >> 42] = True
        candidates = np.flatnonzero(prefix_filter[keys >> 42])
        matches = pd.Index(skewed_keys).get_indexer(keys[candidates])
        skewed_rows = candidates[matches >= 0]
        bigram_indices = matches[matches >= 0]
        salts = (
            columns[min(2, self.order - 1)][skewed_rows] % salt_buckets[bigram_indices]
        )
        keys[skewed_rows] += salts
        return (
            keys - keys // self.tries * self.tries,
            skewed_rows,
            bigram_indices,
            salts,
        )

    def _counted_ngrams(self, shard: pa.Table) -> LookupRequest:
        """Build a request with a shard's training n-grams, their counts and their first word's corpus-wide count."""
        stream = _TokenStream(shard, training_only=True)
        ranks, token_columns = stream.distinct_ngrams(self.order)
        columns, counts = [
            stream.word_ids[column] for column in token_columns
        ], np.bincount(ranks)
        trie_ids, skewed_rows, bigram_indices, salts = self._route(columns)

        # Each salt bucket needs the bigram's total count, so also send it the count routed to the other buckets.
        skewed_keys, salt_buckets = (
            np.array(self.spread_pairs, np.int64).reshape(-1, 2).T
        )
        offsets = arrays.lengths_to_offsets(salt_buckets)
        bigram_to_row = np.full(len(skewed_keys), -1)
        bucket_to_bigram = arrays.offsets_to_row_indices(offsets)
        bigram_to_row[bigram_indices] = skewed_rows
        bucket_counts = np.bincount(
            offsets[bigram_indices] + salts, counts[skewed_rows], offsets[-1]
        ).astype(np.int64)
        targets = np.flatnonzero(bigram_to_row[bucket_to_bigram] >= 0)
        other_counts = (
            arrays.row_sums(bucket_counts, offsets)[bucket_to_bigram] - bucket_counts
        )[targets]
        source_rows = bigram_to_row[bucket_to_bigram[targets]]
        target_trie_ids = (
            arrays.concat_ranges(skewed_keys, salt_buckets)[targets] % self.tries
        )

        columns = [
            np.append(column, column[source_rows] * (i < 2))
            for i, column in enumerate(columns)
        ]
        first_word_counts = stream.counts[
            np.append(token_columns[0], token_columns[0][source_rows])
        ]
        return LookupRequest(
            np.append(trie_ids, target_trie_ids),
            [np.append(counts, other_counts), first_word_counts, *columns],
        )

    def _add_up(self, shard: pa.Table, context: tuple, *codes: np.ndarray) -> pa.Table:
        """Score documents by interpolating token probabilities from unigrams up, capped at 1 for quantisation error.

        The n-gram at a token starts one position earlier, so its higher-order codes apply to the following tokens.
        """
        stream, ranks = context
        unigram_probs = (
            (stream.counts + 1) / (self.train_tokens + self.distinct_tokens + 1)
        )[stream.tokens]
        unigram_backoffs = np.roll(
            ngram_tries.backoff(stream.counts, self.prior)[stream.tokens], 1
        )
        probs = (
            ngram_tries.PROBABILITIES[codes[0][ranks]]
            + unigram_backoffs * unigram_probs
        )
        positions = arrays.concat_ranges(0, np.diff(stream.bounds))
        for lag, level_codes in enumerate(zip(codes[1::2], codes[2::2]), start=1):
            backoffs, discounted_probs = (
                ngram_tries.PROBABILITIES[np.roll(column[ranks], lag)]
                for column in level_codes
            )
            probs = np.where(
                positions >= lag, discounted_probs + backoffs * probs, probs
            )
        return pa.table(
            {
                "doc_id": shard["doc_ids"][0].values,
                "n_tokens": np.diff(stream.bounds),
                "n_known": arrays.row_sums(stream.tokens > 0, stream.bounds),
                "base_score": arrays.row_sums(np.log10(unigram_probs), stream.bounds),
                "score": arrays.row_sums(np.log10(np.minimum(probs, 1)), stream.bounds),
            }
        )


@dataclass(frozen=True)
class NgramTrainer:
    """Trains a model by counting all n-grams of up to ``order`` tokens. A larger ``prior`` increases smoothing.

    The model is written to a new directory accessible to all executors, by default under the session's shared
    directory. Task retries are idempotent. Null text is treated as empty and duplicate rows are counted each time.
    A model trained on no rows assigns probability 1 to every document.
    """

    order: int = 3
    prior: float = 30.0
    shard_bytes: int = SHARD_BYTES

    def __post_init__(self) -> None:
        if self.order < 2 or self.prior <= 0:
            raise ValueError("order must be at least 2 and prior above 0")

    def train(self, docs_df: DataFrame, model_dir: str | None = None) -> NgramModel:
        """Train a model on all rows of ``docs_df``."""
        with Steps(docs_df.sparkSession) as steps:
            return self._train(docs_df, F.lit(True), model_dir, steps)[0]

    def train_and_score(
        self, docs_df: DataFrame, teaches: Column, model_dir: str | None = None
    ) -> tuple[NgramModel, DataFrame]:
        """Train a model on the rows where ``teaches`` is true and score all rows, tokenizing only once."""
        with Steps(docs_df.sparkSession) as steps:
            model, streams = self._train(docs_df, teaches, model_dir, steps)
            return model, model._score_streams(streams, steps)

    def _train(
        self, docs_df: DataFrame, teaches: Column, model_dir: str | None, steps: Steps
    ) -> tuple[NgramModel, Shards]:
        spark = docs_df.sparkSession
        model_dir = files.qualify_path(
            spark, model_dir or new_scratch_path(spark, "ngram-model")
        )
        if files.exists(spark, model_dir):
            raise FileExistsError(model_dir)
        shards = Shards.of_texts(
            docs_df, self.shard_bytes, teaches.eqNullSafe(True).alias("teaches")
        )
        model = NgramModel(
            model_dir,
            self.order,
            self.prior,
            vocabularies=shards.count // 3 + 1,
            tries=shards.count,
        )

        def write_vocabulary(
            partition_id: int, hashes: np.ndarray, counts: np.ndarray
        ) -> list[np.ndarray]:
            vocabulary = ngram_tries.build_vocabulary(
                hashes[counts > 0], counts[counts > 0], partition_id, model.vocabularies
            )
            storage.save_arrays(f"{model_dir}/words-{partition_id}.arrow", vocabulary)
            return ngram_tries.look_up_words(vocabulary, hashes)

        def write_trie(
            partition_id: int,
            counts: np.ndarray,
            first_word_counts: np.ndarray,
            *columns: np.ndarray,
        ) -> pa.Table:
            trie = ngram_tries.build_trie(
                columns, counts, first_word_counts, self.prior
            )
            storage.save_arrays(f"{model_dir}/trie-{partition_id}.arrow", trie)
            return pa.table({"number": [partition_id]})

        streams = _encode_shards(shards, write_vocabulary, model.vocabularies, steps)
        model = replace(
            model,
            spread_pairs=(
                _find_skewed_bigrams(streams)
                if self.order > 2 and model.tries > 1
                else ()
            ),
        )
        fields = {"counts": np.int64, "first_counts": np.int64, **model._ngram_fields()}
        steps.save(
            lookups.send_requests(
                streams.rows,
                model._counted_ngrams,
                fields,
                write_trie,
                "number long",
                model.tries,
            )
        )

        expected_names = [
            f"words-{partition_id}" for partition_id in range(model.vocabularies)
        ]
        expected_names += [
            f"trie-{partition_id}" for partition_id in range(model.tries)
        ]
        written_files = set(files.children(spark, model_dir))
        model = replace(
            model,
            absent=tuple(
                name for name in expected_names if f"{name}.arrow" not in written_files
            ),
        )
        train_tokens = streams.rows.agg(F.sum("train_tokens")).first()[0] or 0
        model = replace(
            model,
            train_tokens=train_tokens,
            distinct_tokens=_vocabulary_size(spark, model),
        )
        files.write_bytes(
            spark, f"{model_dir}/model.json", json.dumps(asdict(model)).encode()
        )
        return model, streams


class _TokenStream:
    """A decoded ``_TOKEN_STREAM_SCHEMA`` row. The dictionary is sorted by word ID; index 0 means out of vocabulary."""

    def __init__(self, shard: pa.Table, training_only: bool = False) -> None:
        is_training, lengths, self.tokens, self.word_ids, self.counts = (
            arrays.from_varints(shard[name])
            for name in ("teaches", "lengths", "tokens", "word_ids", "counts")
        )
        if training_only:
            self.tokens = self.tokens[np.repeat(is_training > 0, lengths)]
            lengths = lengths[is_training > 0]
        self.bounds = arrays.lengths_to_offsets(lengths)

    def distinct_ngrams(self, order: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each token's n-gram index and the distinct n-grams.

        A token's n-gram starts one position before it and is truncated at the end of the document.
        """
        columns = [np.roll(self.tokens, 1), self.tokens]
        while len(columns) < order:
            columns.append(np.roll(columns[-1], -1))
            columns[-1][self.bounds[1:] - 1] = 0
        ranks = columns[0]
        for column in columns[1:]:
            ranks, first_indices = arrays.dense_ranks(
                ranks * len(self.word_ids) + column
            )
        return ranks, [column[first_indices] for column in columns]


def _encode_shards(
    shards: Shards, look_up_words: Callable, num_partitions: int, steps: Steps
) -> Shards:
    """Encode each text shard as one ``_TOKEN_STREAM_SCHEMA`` row."""

    def build_request(shard: pa.Table) -> LookupRequest:
        hashes, offsets = words.word_hashes(shard["text"])
        unique_hashes, inverse = arrays.factorize(
            np.insert(arrays.mix64(hashes) >> 2, offsets[1:], _END_TOKEN)
        )
        is_training = shard["teaches"].to_numpy()
        lengths = np.diff(offsets) + 1
        counts = np.bincount(
            inverse[np.repeat(is_training, lengths)], minlength=len(unique_hashes)
        )
        return LookupRequest(
            unique_hashes % num_partitions,
            [unique_hashes, counts],
            (is_training, lengths, inverse),
        )

    def build_row(
        shard: pa.Table, context: tuple, word_ids: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        is_training, lengths, inverse = context
        word_ids = np.append(word_ids, 0)
        counts = np.append(counts, 0)
        ranks, first_indices = arrays.dense_ranks(word_ids)
        columns = {"teaches": is_training, "lengths": lengths, "tokens": ranks[inverse]}
        columns |= {
            "word_ids": word_ids[first_indices],
            "counts": counts[first_indices],
        }
        doc_ids = pa.ListArray.from_arrays(
            [0, len(shard)], shard["doc_id"].combine_chunks()
        )
        encoded = {
            name: arrays.to_varints(values, np.array([0, len(values)]))
            for name, values in columns.items()
        }
        metadata = {
            "shard": shard["shard"][:1],
            "train_tokens": [lengths[is_training].sum()],
            "doc_ids": doc_ids,
        }
        return pa.table(metadata | encoded)

    request_fields = {"hashes": np.uint64, "counts": np.int64}
    encoded_df = shards.look_up(
        build_request,
        request_fields,
        look_up_words,
        _WORD_RESPONSE_FIELDS,
        build_row,
        _TOKEN_STREAM_SCHEMA,
        num_partitions,
    )
    return Shards(steps.save(encoded_df), shards.count)


def _pair_keys(first_ids: np.ndarray, second_ids: np.ndarray) -> np.ndarray:
    return (
        arrays.mix64(arrays.mix64(first_ids) + second_ids.view(np.uint64)) >> 2
    ).view(np.int64)


def _sample_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            stream = _TokenStream(batch[row : row + 1])
            sample_indices = (
                arrays.mix64(np.arange(_SAMPLES_PER_SHARD)) % len(stream.tokens)
            ).view(np.int64)
            columns = (
                stream.word_ids[stream.tokens[indices]]
                for indices in (sample_indices - 1, sample_indices)
            )
            yield pa.record_batch({"pair": _pair_keys(*columns)})


def _find_skewed_bigrams(streams: Shards) -> tuple[tuple[int, int], ...]:
    """Return the keys of the most frequent bigrams, each with its number of salt buckets."""
    counts_df = (
        tasks.map_batches(streams.rows, _sample_bigrams, "pair long")
        .groupBy("pair")
        .count()
    )
    salt_buckets = F.least(
        F.ceil(F.col("count") * _PARTS_PER_TRIE / _SAMPLES_PER_SHARD),
        F.lit(streams.count),
    )
    skewed_df = counts_df.select("pair", salt_buckets.alias("parts")).where(
        F.col("parts") > 1
    )
    return tuple(
        map(tuple, skewed_df.orderBy(F.desc("parts"), "pair").take(_MAX_SKEWED_BIGRAMS))
    )


def _vocabulary_size(spark: SparkSession, model: NgramModel) -> int:
    def count_words(partition_ids: pa.Array) -> pa.Array:
        vocabularies = (
            model._mapped(f"words-{partition_id}")
            for partition_id in partition_ids.to_pylist()
        )
        return pa.array(
            [
                len(vocabulary["ranks"]) if vocabulary else 0
                for vocabulary in vocabularies
            ],
            pa.int64(),
        )

    return (
        spark.range(model.vocabularies)
        .agg(F.sum(F.arrow_udf(count_words, "long")("id")))
        .first()[0]
    )
