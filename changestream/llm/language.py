"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest context
in which it was observed. Each longer context adds an escape cost (Moffat's method C), and the bytes that
it could have predicted are excluded from the shorter contexts. Counts are not updated during scoring.
The predicted language is the one that encodes the whole text in the fewest bits.

An n-gram of up to seven bytes is packed into an integer, with a leading 1 bit that marks its length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changestream.llm import arrays, tasks
from changestream.workspace import Steps

UNDETERMINED = "und"

# This byte never occurs in valid UTF-8, so it can safely pad the context at the start of a text.
_START_PADDING_BYTE = 0xFF

_CHUNK_BYTES = 1 << 21
_GRAMS_PER_FLUSH = 1 << 21


class ContextTree:
    """Static PPM model for one language. ``ngrams`` must include every suffix of each n-gram."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int) -> None:
        self._order = order
        self._grams = pd.Index(arrays.mix64(ngrams))
        self._counts = counts
        contexts, context_idx = arrays.factorize(ngrams >> 8)
        self._contexts = pd.Index(arrays.mix64(contexts))
        self._escapes = np.bincount(context_idx)
        self._totals = np.bincount(context_idx, counts) + self._escapes
        # Precompute the total count that an escape from each context excludes from the next shorter context.
        lengths = np.searchsorted(1 << 8 * np.arange(1, 8), ngrams, "right")
        suffix_counts = counts[
            self._grams.get_indexer(arrays.mix64(_ngram_suffix(ngrams, lengths - 1)))
        ]
        self._excluded = np.bincount(
            context_idx, np.where(lengths > 1, suffix_counts, 1)
        )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each full-length n-gram's last byte, given the preceding bytes."""
        bits = np.zeros(len(ngrams))
        excluded = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length in range(self._order + 1, 0, -1):
            suffixes = _ngram_suffix(ngrams[pending], length)
            context_idx = self._contexts.get_indexer(arrays.mix64(suffixes >> 8))
            ngram_idx = self._grams.get_indexer(arrays.mix64(suffixes))
            is_known = context_idx >= 0
            scored_idx = pending[is_known]
            context_idx = context_idx[is_known]
            mass = np.where(
                ngram_idx[is_known] >= 0,
                self._counts[ngram_idx[is_known]],
                self._escapes[context_idx],
            )
            bits[scored_idx] += np.log2(
                (self._totals[context_idx] - excluded[scored_idx]) / mass
            )
            excluded[scored_idx] = self._excluded[context_idx]
            pending = pending[ngram_idx < 0]
        bits[pending] += np.log2(256 - excluded[pending])
        return bits


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier with one context tree per language, sorted by language name."""

    trees: dict[str, ContextTree]
    order: int

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, its posterior probability ``score`` and its ``bits_per_byte``, using only ``text``.

        Existing columns with those names are replaced. Ties go to the first language by name. Texts that are
        null or contain no letters get ``und``, score 0 and null bits, as do all texts if the model is empty.
        """
        schema = "lang_pred string, score double, bits_per_byte double"
        predict_udf = tasks.chunked_arrow_udf(
            partial(_predict_languages, self.trees, self.order), schema, _CHUNK_BYTES
        )
        return tasks.with_udf_fields(
            docs, predict_udf, F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
        )

    def keep_identified(
        self, docs: DataFrame, min_score: float = 0.5, max_bits_per_byte: float = 8.0
    ) -> DataFrame:
        """Run :meth:`identify` and keep the rows that pass both the score and bits-per-byte thresholds."""
        return self.identify(docs).where(
            (F.col("score") >= min_score) & (F.col("bits_per_byte") < max_bits_per_byte)
        )


def fit_identifier(
    docs: DataFrame, order: int = 3, max_nodes: int = 1_000_000
) -> LanguageIdentifier:
    """Fit one model per ``lang`` on the full text of all documents, with contexts of up to ``order`` bytes.

    Rows with a null text or language are ignored, and duplicate rows are each counted. The trees are sent to
    every task, so they are capped at ``max_nodes`` n-grams in total: those rarest within their language are
    pruned and encoded through escapes. Counts are pre-aggregated in each task before the shuffle.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must lie between 0 and 6")
    labelled = docs.select(F.col("lang").cast("string"), "text").dropna()
    partial_counts = tasks.map_batches(
        labelled, partial(_count_grams, order), "lang string, gram long, count long"
    )
    with Steps(docs.sparkSession) as steps:
        counts = steps.save(
            partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
        )
        totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
        # A suffix is at least as frequent as its n-gram and is numerically smaller, so it is never pruned first.
        ranked = counts.join(totals, "lang").orderBy(
            F.desc(F.col("count") / F.col("total")), "gram", "lang"
        )
        nodes = ranked.limit(max_nodes).drop("total").toArrow()
    trees = {
        lang: ContextTree(group["gram"].to_numpy(), group["count"].to_numpy(), order)
        for lang, group in _group_by_language(nodes)
    }
    return LanguageIdentifier(trees, order)


def _group_by_language(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[str, pa.Table | pa.RecordBatch]]:
    for lang in sorted(rows["lang"].unique().to_pylist()):
        yield lang, rows.filter(pc.equal(rows["lang"], lang))


def _ngram_suffix(ngrams: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    marker = 1 << 8 * length
    return ngrams & marker - 1 | marker


def _extract_byte_ngrams(
    data: np.ndarray, offsets: np.ndarray, order: int
) -> np.ndarray:
    """Pack each byte and the preceding ``order`` bytes of the same text into an integer."""
    windows = data.astype(np.uint32 if order < 4 else np.uint64)
    lagged = data
    text_starts = offsets[:-1][offsets[:-1] < len(data)]
    for lag in range(1, order + 1):
        lagged = np.roll(lagged, 1)
        lagged[text_starts] = _START_PADDING_BYTE
        windows |= lagged.astype(windows.dtype) << 8 * lag
    return windows


def _count_grams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def flush(buffer: dict[str, list]) -> Iterator[pa.RecordBatch]:
        for lang, parts in buffer.items():
            ngrams, counts = (
                np.concatenate(column).astype(np.int64) for column in zip(*parts)
            )
            for length in range(order + 1, 0, -1):
                ngrams, inverse = arrays.factorize(_ngram_suffix(ngrams, length))
                counts = np.bincount(inverse, counts).astype(np.int64)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(ngrams)),
                        "gram": ngrams,
                        "count": counts,
                    }
                )

    buffer, buffer_size = {}, 0
    for batch in batches:
        for lang, group in _group_by_language(batch):
            windows = _extract_byte_ngrams(*arrays.from_binary(group["text"]), order)
            windows.sort()
            offsets = arrays.run_offsets(arrays.mark_run_starts(windows))
            buffer.setdefault(lang, []).append(
                (windows[offsets[:-1]], np.diff(offsets))
            )
            buffer_size += len(offsets)
        if buffer_size > _GRAMS_PER_FLUSH:
            yield from flush(buffer)
            buffer, buffer_size = {}, 0
    yield from flush(buffer)


def _predict_languages(
    trees: dict[str, ContextTree], order: int, texts: pa.Array
) -> pa.StructArray:
    data, offsets = arrays.from_binary(texts)
    unique_ngrams, inverse = arrays.factorize(
        _extract_byte_ngrams(data, offsets, order)
    )
    bits = np.zeros((max(len(trees), 1), len(texts)))
    for lang_idx, tree in enumerate(trees.values()):
        bits[lang_idx] = arrays.row_sums(
            tree.code_lengths(unique_ngrams.astype(np.int64))[inverse], offsets
        )
    min_bits = bits.min(axis=0)
    sizes = np.diff(offsets)
    undetermined = (sizes == 0) | (not trees)
    return tasks.make_struct_array(
        lang_pred=pa.array([*trees, UNDETERMINED]).take(
            np.where(undetermined, len(trees), bits.argmin(axis=0))
        ),
        score=np.where(undetermined, 0.0, 1 / np.exp2(min_bits - bits).sum(axis=0)),
        bits_per_byte=pa.array(min_bits / np.maximum(sizes, 1), mask=undetermined),
    )
