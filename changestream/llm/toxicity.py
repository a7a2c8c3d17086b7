"""Toxicity scoring with a classifier chain (Read et al., 2011).

Categories are predicted sequentially by sparse logistic regression models. Each model uses the text features
and the predicted probabilities of the preceding categories. Training uses out-of-fold probabilities, so later
models learn how reliable those predictions are on unseen text.

Spark draws and featurises a labelled sample of bounded size, and scores each full text without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changestream.llm import arrays, tasks, words
from changestream.llm.lasso import BinaryMatrix, LinearModel, fit_logistic, sigmoid
from changestream.workspace import Steps

# A feature hash and a row index are packed into one 63-bit integer.
_ROW_BITS = 20
_FEATURE_BITS = 43

_STEM_BYTES = 4
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])

# Non-ASCII punctuation and whitespace, which would otherwise be tokenised as part of the adjacent word.
_UNICODE_SEPARATOR_PATTERN = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"


@dataclass(frozen=True)
class ClassifierChain:
    """One fitted model per category, in prediction order."""

    models: dict[str, LinearModel]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace a ``p_<category>`` probability column for each category.

        Null and empty texts have no features and get the models' base rates. Identical texts get identical scores.
        """
        schema = ", ".join(f"`p_{category}` double" for category in self.models)
        score_udf = tasks.chunked_arrow_udf(
            partial(_predict_probabilities, self.models), schema
        )
        return tasks.with_udf_fields(docs, score_udf, F.make_valid_utf8("text"))


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    folds: int = 3,
    penalty: float = 0.5,
    max_rows: int = 30_000,
    max_entries: int = 8_000_000,
    seed: int = 0,
) -> ClassifierChain:
    """Fit a chain for ``categories``, which are 0/1 columns of ``labels``, joined to ``docs`` on ``doc_id``.

    Documents are sampled by a hash of the id and ``seed``. The sample has at most ``max_rows`` full documents
    and ``max_entries`` features in total, at eight bytes each. Nothing else is collected to the driver.
    A null label excludes the row from that category only. Duplicate labels resolve to their maximum, and
    documents are deduplicated by id. A category with no labels is predicted as negative.
    """
    if not categories or folds < 2 or not 0 < max_rows <= 1 << _ROW_BITS:
        raise ValueError(
            f"a chain needs a category, two folds or more, and 1 to {1 << _ROW_BITS} rows"
        )
    entries, targets = _sample_training_data(
        docs, labels, categories, max_rows, max_entries, seed
    )
    matrix = BinaryMatrix(entries, _ROW_BITS, least_rows=2)
    fold_ids = np.arange(len(targets)) % folds
    dense_inputs = np.ones((len(targets), 1))
    models = {}
    for category, target in zip(categories, targets.T):
        has_label = ~np.isnan(target)
        models[category], _ = fit_logistic(
            matrix, dense_inputs, target, has_label, penalty
        )
        if len(models) < len(categories):
            out_of_fold = np.zeros(len(target))
            for held_out in (fold_ids == fold for fold in range(folds)):
                out_of_fold[held_out] = fit_logistic(
                    matrix, dense_inputs, target, has_label & ~held_out, penalty
                )[1][held_out]
            dense_inputs = np.column_stack([dense_inputs, out_of_fold])
    return ClassifierChain(models)


def _sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int,
    max_entries: int,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed feature matrix entries and labels of a training sample, with NaN for null labels."""
    max_labels = (
        F.max((F.col(name).cast("double") > 0).cast("double")) for name in categories
    )
    doc_labels = labels.groupBy("doc_id").agg(F.array(*max_labels).alias("targets"))
    sort_keys = [F.xxhash64(F.lit(seed), "doc_id"), "doc_id"]
    sampled_labels = (
        doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*sort_keys)
        .limit(max_rows)
    )
    features = tasks.chunked_arrow_udf(_extract_feature_lists, "array<long>")(
        F.make_valid_utf8("text")
    ).alias("features")
    with Steps(docs.sparkSession) as steps:
        texts = docs.select("doc_id", "text").join(
            F.broadcast(sampled_labels), "doc_id"
        )
        sample = steps.save(
            texts.select("doc_id", "targets", features).withColumn(
                "mark", F.xxhash64("features")
            )
        )
        sizes = sample.groupBy("doc_id").agg(
            F.min(F.struct("mark", F.size("features").alias("size"))).alias("first")
        )
        running_total = F.sum("first.size").over(Window.orderBy(*sort_keys))
        within_limit = sizes.select(
            "doc_id", "first.mark", running_total.alias("so_far")
        ).where(F.col("so_far") <= max_entries)
        training_df = sample.join(
            F.broadcast(within_limit), ["doc_id", "mark"]
        ).dropDuplicates(["doc_id"])
        table = training_df.select(
            sort_keys[0].alias("lot"), "targets", "features"
        ).toArrow()

    order = np.argsort(table["lot"].to_numpy())
    row_indices = np.argsort(order)
    offsets = arrays.lengths_to_offsets(
        pc.list_value_length(table["features"]).to_numpy()
    )
    entries = np.empty(offsets[-1], np.int64)
    for i, doc_features in enumerate(table["features"]):
        entries[offsets[i] : offsets[i + 1]] = (
            doc_features.values.to_numpy() << _ROW_BITS | row_indices[i]
        )
    return (
        entries,
        pc.list_flatten(table["targets"])
        .to_numpy()
        .reshape(-1, len(categories))[order],
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and hashes of each text's distinct features.

    The features are words, stems, punctuation runs, and binned word count and repetition ratio.
    """
    data, offsets = arrays.from_binary(
        pc.utf8_lower(
            pc.replace_substring_regex(texts, _UNICODE_SEPARATOR_PATTERN, " ")
        )
    )
    word_mask = _IS_WORD_BYTE[data]

    def pack_features(
        feature_type: int, hashes: np.ndarray, row_offsets: np.ndarray
    ) -> np.ndarray:
        features = (arrays.mix64(hashes + feature_type) >> 64 - _FEATURE_BITS).view(
            np.int64
        )
        return arrays.sorted_distinct(
            arrays.offsets_to_row_indices(row_offsets) << _FEATURE_BITS | features
        )

    def thermometer_encode(feature_type: int, levels: np.ndarray) -> np.ndarray:
        levels = levels.astype(np.int64)
        return pack_features(
            feature_type,
            arrays.concat_ranges(0, levels) << 8,
            arrays.lengths_to_offsets(levels),
        )

    starts, lengths, word_offsets = words.find_spans(word_mask, offsets)
    punct_starts, punct_lengths, punct_offsets = words.find_spans(
        ~word_mask & (data > 0x20), offsets
    )
    word_entries = pack_features(
        0, words.span_hashes(data, starts, lengths), word_offsets
    )
    stem_starts = starts[lengths > _STEM_BYTES]
    word_counts = np.diff(word_offsets)
    distinct_counts = np.bincount(word_entries >> _FEATURE_BITS, minlength=len(texts))
    entries = np.concatenate(
        [
            word_entries,
            pack_features(
                1,
                words.span_hashes(
                    data, stem_starts, np.full(len(stem_starts), _STEM_BYTES)
                ),
                np.searchsorted(stem_starts, offsets),
            ),
            pack_features(
                2, words.span_hashes(data, punct_starts, punct_lengths), punct_offsets
            ),
            thermometer_encode(3, 2 * np.log2(word_counts + 1)),
            thermometer_encode(
                4, 10 * (word_counts - distinct_counts) / np.maximum(word_counts, 1)
            ),
        ]
    )
    return entries >> _FEATURE_BITS, entries & (1 << _FEATURE_BITS) - 1


def _extract_feature_lists(texts: pa.Array) -> pa.ListArray:
    row_indices, features = _extract_features(texts)
    offsets = arrays.lengths_to_offsets(np.bincount(row_indices, minlength=len(texts)))
    return pa.ListArray.from_arrays(
        offsets, features[arrays.stable_argsort(row_indices)]
    )


def _predict_probabilities(
    models: dict[str, LinearModel], texts: pa.Array
) -> pa.StructArray:
    row_indices, features = _extract_features(texts)
    dense_inputs = np.ones((len(texts), 1))
    for model in models.values():
        weight_indices = pd.Index(model.features).get_indexer(features)
        matched = np.flatnonzero(weight_indices >= 0)
        margins = np.bincount(
            row_indices[matched], model.weights[weight_indices[matched]], len(texts)
        )
        dense_inputs = np.column_stack(
            [
                dense_inputs,
                sigmoid(margins + (dense_inputs * model.dense_weights).sum(axis=1)),
            ]
        )
    return tasks.make_struct_array(
        **{f"p_{category}": dense_inputs[:, i + 1] for i, category in enumerate(models)}
    )
