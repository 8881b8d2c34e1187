"""Evaluation metrics as aggregations, so that many models or groups are evaluated in one pass."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.operators.ordered import with_preceding_sum


def regression_metrics(
    df: DataFrame,
    label: str = "rating",
    prediction: str = "prediction",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n_total``, ``n_scored`` (rows with a prediction), ``mse`` and ``rmse``."""
    error = F.col(label) - F.col(prediction)
    return df.groupBy(*by).agg(
        F.count("*").alias("n_total"),
        F.count(prediction).alias("n_scored"),
        F.avg(error * error).alias("mse"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
    )


def recall_by_label(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_true``, ``n_predicted``, ``n_correct`` and ``recall`` per true label.

    ``confused_with`` is the most frequent wrong prediction (the lowest on ties), or null if none.
    """
    confusion = df.groupBy(
        *by, F.col(label).alias("truth"), F.col(prediction).alias("guess")
    )
    # Each cell of the confusion matrix counts once for its row and once for its column.
    cells = confusion.count().select(
        "*", F.posexplode(F.array("truth", "guess")).alias("role", "subject")
    )
    is_true_label = F.col("role") == 0
    is_correct = F.col("truth").eqNullSafe(F.col("guess"))
    count = F.col("count")
    misclassification = F.when(is_true_label & ~is_correct, F.struct(-count, "guess"))
    label_counts = cells.groupBy(*by, F.col("subject").alias(label)).agg(
        F.sum(F.when(is_true_label, count).otherwise(0)).alias("n_true"),
        F.sum(F.when(~is_true_label, count).otherwise(0)).alias("n_predicted"),
        F.sum(F.when(is_true_label & is_correct, count).otherwise(0)).alias(
            "n_correct"
        ),
        F.min(misclassification)["guess"].alias("confused_with"),
    )
    return label_counts.where(F.col("n_true") > 0).select(
        *by,
        label,
        "n_true",
        "n_predicted",
        "n_correct",
        (F.col("n_correct") / F.col("n_true")).alias("recall"),
        "confused_with",
    )


def classification_metrics(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows``, ``accuracy``, and support-weighted precision, recall and F1.

    A label that is never predicted has precision 0.
    """
    n_true = F.col("n_true")
    n_predicted = F.col("n_predicted")
    n_correct = F.col("n_correct")
    label_metrics = {
        "weighted_precision": F.zeroifnull(F.try_divide(n_correct, n_predicted)),
        "weighted_recall": F.col("recall"),
        "weighted_f1": 2 * n_correct / (n_true + n_predicted),
    }
    n_rows = F.sum(n_true)
    label_stats = recall_by_label(df, label, prediction, by)
    return label_stats.groupBy(*by).agg(
        n_rows.alias("n_rows"),
        (F.sum(n_correct) / n_rows).alias("accuracy"),
        *[
            (F.sum(metric * n_true) / n_rows).alias(name)
            for name, metric in label_metrics.items()
        ],
    )


def roc_auc(score_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC per group, counting ties as half; null if a class is missing.

    ``score_counts`` has the columns ``score``, ``n_positive`` and ``n_negative``. The result has
    the totals of the last two, and ``auc``.
    """
    n_positive = F.col("n_positive")
    n_negative = F.col("n_negative")
    totals = [
        F.sum(n_positive).alias("n_positive"),
        F.sum(n_negative).alias("n_negative"),
    ]
    per_score = score_counts.groupBy(*by, "score").agg(*totals)
    cumulative = with_preceding_sum(per_score, by, ["score"], n_negative, "n_lower")
    u_statistic = F.sum(n_positive * (F.col("n_lower") + n_negative / 2))
    n_pairs = F.sum(n_positive).cast("double") * F.sum(n_negative)
    return cumulative.groupBy(*by).agg(
        *totals, F.try_divide(u_statistic, n_pairs).alias("auc")
    )
