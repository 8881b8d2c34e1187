"""Hyperparameter tuning by cross-validation, with deterministic folds hashed from each row's key.

MLlib's ``CrossValidator`` processes the folds sequentially and keeps only the mean score. Here all
fits run concurrently and every fold's score is reported.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.concurrency import map_concurrently
from reelsift.functions.sampling import hash_bucket
from reelsift.sources.tables import create_local_df

FOLD_COL = "fold_no"


class NothingToLearn(ValueError):
    """Raised when there are no training rows. ``unscored`` holds any rows left to be scored."""

    unscored: DataFrame | None = None


@dataclass(frozen=True)
class GridSearchResult:
    """Per-fold scores for each grid point, keyed by its tuple of hyperparameter values."""

    fold_scores: dict[tuple, list[float]]
    higher_is_better: bool = False

    @property
    def best(self) -> tuple:
        """The grid point with the best mean score. The first wins ties, or if none was scored."""
        scored_params = [
            params for params, scores in self.fold_scores.items() if scores
        ]
        select_best = max if self.higher_is_better else min
        return select_best(
            scored_params, key=self.mean_score, default=next(iter(self.fold_scores))
        )

    def mean_score(self, params: tuple) -> float | None:
        """Return the mean over the scored folds, or None if there are none."""
        return fmean(self.fold_scores[params]) if self.fold_scores[params] else None

    def to_table(
        self, spark: SparkSession, params_schema: str, metric: str
    ) -> DataFrame:
        """Return a row per grid point with ``fold_<metric>s``, ``mean_<metric>``, ``is_best``."""
        rows = [
            (*params, scores, self.mean_score(params), params == self.best)
            for params, scores in self.fold_scores.items()
        ]
        scores_schema = (
            f"fold_{metric}s array<double>, mean_{metric} double, is_best boolean"
        )
        return create_local_df(spark, rows, f"{params_schema}, {scores_schema}")


def with_folds(df: DataFrame, keys: Sequence[str], n_folds: int) -> DataFrame:
    """Add a deterministic ``fold_no`` by hashing the key columns."""
    return df.withColumn(FOLD_COL, hash_bucket(keys, n_folds))


def cross_validate(
    df: DataFrame,
    keys: Sequence[str],
    n_folds: int,
    param_grid: Sequence[tuple],
    evaluate: Callable[[tuple, DataFrame, DataFrame], object],
) -> dict[tuple, list]:
    """Call ``evaluate(params, train_df, validation_df)`` for every grid point and fold.

    A fold is skipped if its training or validation set is empty, or if ``evaluate`` returns None.
    """
    spark = df.sparkSession
    folds_df = with_folds(df, keys, n_folds)
    fold_sizes = dict(folds_df.groupBy(FOLD_COL).count().collect())
    trials = list(
        product(param_grid, sorted(fold_sizes) if len(fold_sizes) > 1 else [])
    )

    def run_trial(trial: tuple[tuple, int]) -> object:
        params, fold_no = trial
        is_validation = F.col(FOLD_COL) == fold_no
        return evaluate(
            params, folds_df.where(~is_validation), folds_df.where(is_validation)
        )

    results = {params: [] for params in param_grid}
    for (params, _), result in zip(trials, map_concurrently(spark, run_trial, trials)):
        if result is not None:
            results[params].append(result)
    return results
