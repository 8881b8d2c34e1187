"""Ridge regression on a few features, cross-validated in a single pass over the data.

The Gram matrix of ``[1, features..., label]`` determines both the fit and its error. Spark
aggregates it once per fold, so each fit in a grid search only solves a small linear system.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsift.operators.tuning import FOLD_COL, NothingToLearn, GridSearchResult

# A feature with variance below this fraction of its mean square is constant up to rounding error.
_CONSTANT_FEATURE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one coefficient per feature."""

    intercept: float
    coefficients: np.ndarray

    def predict(self, features: Column) -> Column:
        """Return the prediction for an array column of features."""
        terms = F.zip_with(
            features, F.lit(self.coefficients), lambda value, coef: value * coef
        )
        return F.aggregate(terms, F.lit(self.intercept), lambda acc, term: acc + term)

    def rmse(self, moments: np.ndarray) -> float:
        """Return the root mean squared error on the rows summarised by ``moments``."""
        weights = np.array([self.intercept, *self.coefficients, -1.0])
        return float(np.sqrt(max(weights @ moments @ weights, 0.0) / moments[0, 0]))


def compute_fold_moments(groups: DataFrame, n_features: int) -> list[np.ndarray]:
    """Return the Gram matrix (sums of products) for each non-empty fold.

    Each row of ``groups`` represents ``n_rows`` examples with the same ``fold_no`` and
    ``features``, whose labels have the given ``mean`` and population ``variance``.
    """

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums_by_fold = {}
        for batch in batches:
            folds = batch[FOLD_COL].to_numpy()
            n_rows = batch["n_rows"].to_numpy()
            features = batch["features"].flatten().to_numpy().reshape(-1, n_features)
            values = np.column_stack(
                [np.ones(len(batch)), features, batch["mean"].to_numpy()]
            )
            for fold_no in np.unique(folds).tolist():
                in_fold = folds == fold_no
                moments = (values[in_fold].T * n_rows[in_fold]) @ values[in_fold]
                moments[-1, -1] += (
                    n_rows[in_fold] @ batch["variance"].to_numpy()[in_fold]
                )
                sums_by_fold[fold_no] = sums_by_fold.get(fold_no, 0.0) + moments.ravel()
        for fold_no, cells in sums_by_fold.items():
            yield pa.record_batch(
                {
                    FOLD_COL: np.full(len(cells), fold_no),
                    "cell": np.arange(len(cells)),
                    "total": cells,
                }
            )

    partial_sums = groups.select(
        FOLD_COL, "features", "n_rows", "mean", "variance"
    ).mapInArrow(accumulate_moments, f"{FOLD_COL} bigint, cell bigint, total double")
    cells = (
        partial_sums.groupBy(FOLD_COL, "cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    totals = cells.sort_by([(FOLD_COL, "ascending"), ("cell", "ascending")])[
        "total"
    ].to_numpy()
    return list(totals.reshape(-1, n_features + 2, n_features + 2))


def fit_ridge(fold_moments: Sequence[np.ndarray], reg_param: float) -> LinearModel:
    """Minimise mean squared error plus ``reg_param`` times the sum of squared coefficients.

    Features are scaled to unit variance for the penalty, constant features are ignored, and the
    intercept is not regularised.
    """
    if not fold_moments:
        raise NothingToLearn("there are no rows to fit the regression on")
    moments = np.sum(fold_moments, axis=0)
    moments /= moments[0, 0]
    means = moments[0, 1:]
    covariance = moments[1:, 1:] - np.outer(means, means)
    variances = np.diag(covariance)[:-1]
    non_constant = np.flatnonzero(
        variances > _CONSTANT_FEATURE_TOLERANCE * np.diag(moments)[1:-1]
    )

    penalized = covariance[np.ix_(non_constant, non_constant)] + reg_param * np.diag(
        variances[non_constant]
    )
    coefficients = np.zeros(len(variances))
    coefficients[non_constant] = np.linalg.solve(
        penalized, covariance[non_constant, -1]
    )
    return LinearModel(float(means[-1] - means[:-1] @ coefficients), coefficients)


def cross_validate_ridge(
    fold_moments: list[np.ndarray], reg_params: Sequence[float]
) -> GridSearchResult:
    """Run k-fold cross-validation and return the per-fold RMSE for each of ``reg_params``."""
    fold_rmses = {(reg_param,): [] for reg_param in reg_params}
    for i, validation in enumerate(fold_moments):
        if training := fold_moments[:i] + fold_moments[i + 1 :]:
            for reg_param in reg_params:
                fold_rmses[(reg_param,)].append(
                    fit_ridge(training, reg_param).rmse(validation)
                )
    return GridSearchResult(fold_rmses)
