"""Sparse logistic regression for a training sample of bounded size."""

from dataclasses import dataclass

import numpy as np

from changestream.llm import arrays

_PASSES = 10
_SWEEPS = 6
_NEW_FEATURES_PER_PASS = 100
_MAX_STEP_SIZE = 2.0
_SMOOTHING_ROWS = 4
_CHUNK_ENTRIES = 1 << 20


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


class BinaryMatrix:
    """Sparse binary matrix in CSC layout. ``entries`` holds ``feature << row_bits | row`` and is modified in place."""

    def __init__(self, entries: np.ndarray, row_bits: int, least_rows: int) -> None:
        entries.sort()
        rows = entries.astype(np.int32)
        rows &= (1 << row_bits) - 1
        entries >>= row_bits
        offsets = arrays.run_offsets(arrays.mark_run_starts(entries))
        counts = np.diff(offsets)
        is_frequent = counts >= least_rows
        self.features = entries[offsets[:-1][is_frequent]]
        self._rows = rows[np.repeat(is_frequent, counts)]
        self._bounds = arrays.lengths_to_offsets(counts[is_frequent])

    def rows(self, column: int) -> np.ndarray:
        """Return the indices of the nonzero rows in a feature column."""
        return self._rows[self._bounds[column] : self._bounds[column + 1]].astype(
            np.intp
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the nonzero rows of each feature column."""
        splits = arrays.run_offsets(
            arrays.mark_run_starts(self._bounds[:-1] // _CHUNK_ENTRIES)
        )
        chunks = (
            self._bounds[start : end + 1] for start, end in zip(splits, splits[1:])
        )
        sums = [
            arrays.row_sums(
                values.take(self._rows[chunk[0] : chunk[-1]]), chunk - chunk[0]
            )
            for chunk in chunks
        ]
        return np.concatenate([np.empty(0), *sums])


@dataclass(frozen=True)
class LinearModel:
    """Weights for sparse ``features`` and dense inputs. The first dense weight is the intercept."""

    features: np.ndarray
    weights: np.ndarray
    dense_weights: np.ndarray


def _log_odds_ratios(
    matrix: BinaryMatrix, labels: np.ndarray, train_mask: np.ndarray
) -> np.ndarray:
    """Return each feature's absolute log-odds ratio, smoothed with pseudocounts at the base rate."""
    base_rate = (labels.sum() + 1) / (train_mask.sum() + 2)
    positives = matrix.sums(labels) / base_rate + _SMOOTHING_ROWS
    negatives = matrix.sums(train_mask - labels) / (1 - base_rate) + _SMOOTHING_ROWS
    return np.abs(np.log(positives / negatives)) + 1e-9


def fit_logistic(
    matrix: BinaryMatrix,
    dense: np.ndarray,
    labels: np.ndarray,
    train_mask: np.ndarray,
    penalty: float,
) -> tuple[LinearModel, np.ndarray]:
    """Fit on the ``train_mask`` rows with an L1 ``penalty``; return the model and its probabilities for all rows.

    Each feature is scaled by its naive Bayes log-ratio (Wang and Manning, 2012), which is equivalent to
    dividing its penalty by that ratio. Discriminative words then get weights large enough to decide a
    prediction alone, and uninformative ones get zero. Coordinate descent runs on a working set, which each
    pass extends with the features that have the highest estimated gain.
    """
    labels, margins = np.where(train_mask, labels, 0.0), np.zeros(len(labels))
    weights: dict[int, float] = {}
    dense_weights = np.zeros(dense.shape[1])
    dense_weights[0] = margins[:] = np.log(
        (labels.sum() + 0.01) / (train_mask.sum() - labels.sum() + 1)
    )
    penalties = penalty / _log_odds_ratios(matrix, labels, train_mask)

    def update_weight(
        weight: float,
        rows: np.ndarray | slice,
        inputs: np.ndarray | float,
        l1_penalty: float,
    ) -> float:
        probs = sigmoid(margins[rows])
        masked_inputs = train_mask[rows] * inputs
        gradient = masked_inputs @ (labels[rows] - probs)
        hessian = (masked_inputs * inputs) @ (probs * (1 - probs)) + 1e-6
        numerator = weight * hessian + gradient
        optimum = np.sign(numerator) * max(abs(numerator) - l1_penalty, 0.0) / hessian
        new_weight = min(max(optimum, weight - _MAX_STEP_SIZE), weight + _MAX_STEP_SIZE)
        margins[rows] += (new_weight - weight) * inputs
        return new_weight

    for _ in range(_PASSES):
        probs = sigmoid(margins)
        kkt_violations = np.maximum(
            np.abs(matrix.sums(train_mask * (labels - probs))) - penalties, 0
        )
        gains = kkt_violations**2 / (matrix.sums(train_mask * probs * (1 - probs)) + 1)
        gains[list(weights)] = 0
        candidates = np.flatnonzero(gains)
        selected = candidates[
            np.argsort(-gains[candidates], kind="stable")[:_NEW_FEATURES_PER_PASS]
        ]
        weights |= dict.fromkeys(selected.tolist(), 0.0)
        for _ in range(_SWEEPS):
            for column, weight in weights.items():
                weights[column] = update_weight(
                    weight, matrix.rows(column), 1.0, penalties[column]
                )
            for column, weight in enumerate(dense_weights):
                dense_weights[column] = update_weight(
                    weight, slice(None), dense[:, column], penalty if column else 0.0
                )
            weights = {column: weight for column, weight in weights.items() if weight}
    columns = sorted(weights)
    model = LinearModel(
        matrix.features[columns],
        np.array([weights[column] for column in columns]),
        dense_weights,
    )
    return model, sigmoid(margins)
