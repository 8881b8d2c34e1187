"""Cross-validated binary logistic regression, with all models fitted in shared passes.

Fitting the models separately would read, scale and cache the examples once per model and scan them
on each of its iterations. Here the examples are cached once, and a single pass accumulates the
gradients of all trials, where a trial is a (penalty, held-out fold) pair. Each trial uses MLlib's
loss on its own training rows, with the features standardised on those rows only.
"""

from collections.abc import Iterable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.functions.vectors import sparse_entries
from reelsift.operators.tagging.softmax import Block, minimize, one_pass, stored_blocks
from reelsift.operators.tuning import FOLD_COL


class _TrainingStats(NamedTuple):
    """Row count, positive rate, and feature means and scale factors of a training split."""

    size: int
    share: float
    means: np.ndarray
    scales: np.ndarray


def with_out_of_fold_scores(
    examples: DataFrame,
    n_folds: int,
    reg_params: Sequence[float],
    max_steps: int,
    tolerance: float,
) -> DataFrame:
    """Add ``scores``: for each L2 penalty, the log odds from the model fitted on the other folds.

    ``examples`` needs ``fold_no``, ``features`` and a 0/1 ``label``, and at least two folds.
    """
    # Each task returns a full gradient on every pass, so use at most one partition per core.
    examples = examples.coalesce(examples.sparkSession.sparkContext.defaultParallelism)
    coefficients = _fit_trials(examples, n_folds, reg_params, max_steps, tolerance)
    weights_by_penalty = coefficients.T.reshape(len(reg_params), n_folds, -1)

    @F.arrow_udf("array<double>")
    def log_odds(fold_nos: pa.Array, features: pa.Array) -> pa.Array:
        folds = fold_nos.to_numpy()
        rows = features.field("slots").value_parent_indices().to_numpy()
        indices, values = (child.flatten().to_numpy() for child in features.flatten())
        scores = [
            np.bincount(rows, values * weights[folds[rows], indices], len(folds))
            + weights[folds, -1]
            for weights in weights_by_penalty
        ]
        offsets = np.arange(len(folds) + 1) * len(scores)
        return pa.ListArray.from_arrays(offsets, np.column_stack(scores).ravel())

    return examples.withColumn("scores", log_odds(FOLD_COL, sparse_entries("features")))


def _fit_trials(
    examples: DataFrame,
    n_folds: int,
    reg_params: Sequence[float],
    max_steps: int,
    tolerance: float,
) -> np.ndarray:
    """Return fitted coefficients: a row per feature plus an intercept row, a column per trial."""
    trial_stats = _compute_training_stats(examples, n_folds) * len(reg_params)
    sizes, positive_rates, means, scales = (
        np.array(stat).T.copy() for stat in zip(*trial_stats)
    )
    scaled_means, scales = (means * scales).astype(np.float32), scales.astype(
        np.float32
    )
    penalties = np.repeat(reg_params, n_folds).astype(np.float32)
    # A single-class trial has no optimum. It keeps its initial weights, so all its scores tie.
    has_both_classes = (0 < positive_rates) & (positive_rates < 1)
    sample_weights = (
        np.tile(1 - np.eye(n_folds), len(reg_params)) * has_both_classes / sizes
    ).astype(np.float32)
    encoded_df = examples.withColumn("label", 2 * F.col(FOLD_COL) + F.col("label"))
    blocks = stored_blocks(encoded_df, np.ones(len(scales)))

    def to_original_scale(weights: np.ndarray) -> np.ndarray:
        intercept_shifts = (scaled_means * weights[:-1]).sum(axis=0, dtype=np.float64)
        return np.vstack(
            [weights[:-1] * scales, weights[-1] - intercept_shifts], dtype=np.float32
        )

    def evaluate_objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = one_pass(
            blocks, partial(_log_loss, parts=sample_weights), to_original_scale(weights)
        )
        l2_gradient = penalties * weights[:-1]
        gradient[:-1] = (
            gradient[:-1] * scales - scaled_means * gradient[-1] + l2_gradient
        )
        return (
            loss + float((l2_gradient * weights[:-1]).sum(dtype=np.float64)) / 2,
            gradient,
        )

    positive_rates = np.where(has_both_classes, positive_rates, 0.5)
    initial_weights = np.zeros((len(scales) + 1, len(positive_rates)), np.float32)
    initial_weights[-1] = np.log(positive_rates / (1 - positive_rates))
    hessian_diag = np.tile(
        positive_rates * (1 - positive_rates), (len(initial_weights), 1)
    ).astype(np.float32)
    hessian_diag[:-1] += penalties
    try:
        return to_original_scale(
            minimize(
                evaluate_objective, initial_weights, hessian_diag, max_steps, tolerance
            )
        )
    finally:
        blocks.unpersist()


def _compute_training_stats(examples: DataFrame, n_folds: int) -> list[_TrainingStats]:
    moments = Summarizer.metrics("mean", "variance").summary(F.col("features"))
    fold_stats = (
        examples.groupBy(FOLD_COL).agg(F.count("*"), F.avg("label"), moments).collect()
    )
    rows = sorted(
        (*row[:3], *[vector.toArray() for vector in row[3]]) for row in fold_stats
    )
    fold_nos, sizes, positive_rates, means, variances = map(np.array, zip(*rows))
    if not np.isfinite(variances).all():
        raise ValueError("the features of a logistic regression must be finite numbers")

    def pool_other_folds(fold_no: int) -> _TrainingStats:
        counts = sizes * (fold_nos != fold_no)
        size = counts.sum()
        mean = counts @ means / counts.sum()
        sum_of_squares = (counts - 1).clip(min=0) @ variances + counts @ (
            means - mean
        ) ** 2
        std = np.sqrt(sum_of_squares / max(size - 1, 1))
        # Ignore features that are constant up to rounding error by giving them a scale of zero.
        scale = np.divide(1, std, out=np.zeros_like(std), where=std > 1e-12 * abs(mean))
        return _TrainingStats(
            size, np.rint(counts @ positive_rates) / size, mean, scale
        )

    return [pool_other_folds(fold_no) for fold_no in range(n_folds)]


def _log_loss(
    blocks: Iterable[Block], weights: np.ndarray, parts: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the total loss and its gradient. ``parts`` holds sample weights by fold and trial."""
    loss, gradient = 0.0, np.zeros_like(weights)
    for encoded_labels, features, features_transposed in blocks:
        folds, labels = np.divmod(encoded_labels, 2)
        scores = np.tile(weights[-1], (len(encoded_labels), 1))
        features.add_product(weights, scores)
        signs = (1 - 2 * labels[:, None]).astype(np.float32)
        losses = np.logaddexp(0, signs * scores)
        residuals = signs * np.exp(signs * scores - losses) * parts[folds]
        loss += float((losses * parts[folds]).sum(dtype=np.float64))
        features_transposed.add_product(residuals, gradient)
        gradient[-1] += residuals.sum(axis=0, dtype=np.float64)
    return loss, gradient
