"""Test metrics against MLlib evaluators and plain Python reference implementations."""

import random

import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
    RegressionEvaluator,
)
from pyspark.sql import functions as F

from reelsift.functions.ranking import (
    average_precision,
    majority_vote,
    prefix_precision,
)
from reelsift.operators.metrics import (
    classification_metrics,
    recall_by_label,
    regression_metrics,
    roc_auc,
)


@pytest.fixture(scope="module")
def guesses(spark):
    """Return random predictions where class 0 is never predicted and class 4 is never a true label."""
    rng = random.Random(5)
    rows = [(float(rng.randrange(4)), float(rng.randrange(1, 5))) for _ in range(200)]
    return spark.createDataFrame(rows, "label double, prediction double")


def test_classification_metrics(guesses):
    metrics = classification_metrics(guesses, "label", "prediction").first()
    metric_names = ["accuracy", "weightedPrecision", "weightedRecall", "f1"]
    expected = [
        MulticlassClassificationEvaluator(metricName=name).evaluate(guesses)
        for name in metric_names
    ]
    assert list(metrics) == pytest.approx([200, *expected])


def test_recall_is_reported_for_true_labels_only(guesses):
    recall_df = recall_by_label(guesses, "label", "prediction")
    recalls = dict(recall_df.select("label", "recall").collect())
    evaluator = MulticlassClassificationEvaluator(metricName="recallByLabel")
    expected = {
        label: evaluator.setMetricLabel(label).evaluate(guesses) for label in range(4)
    }
    assert recalls == pytest.approx(expected)


def test_regression_metrics_skip_null_predictions(spark, guesses):
    with_null_df = guesses.union(spark.createDataFrame([(9.0, None)], guesses.schema))
    rmse = RegressionEvaluator().evaluate(guesses)
    metrics = regression_metrics(with_null_df, "label").first()
    assert list(metrics) == pytest.approx([201, 200, rmse**2, rmse])


def test_roc_auc_gives_ties_half_credit(guesses, many_slices):
    scored_df = guesses.select(
        (F.col("label") > 1).cast("int").alias("label"), "prediction"
    )
    counts_df = scored_df.selectExpr(
        "0 AS model",
        "prediction AS score",
        "label AS n_positive",
        "1 - label AS n_negative",
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="prediction", numBins=0)
    assert roc_auc(counts_df, ["model"]).first().auc == pytest.approx(
        evaluator.evaluate(scored_df)
    )


def test_prefix_and_average_precision(spark):
    cases = [
        ([], 1),
        ([1, 3], 3),
        ([1], 2),
        ([2, 39, 40, 41, 100], 40),
        ([1, 50, 100], 30_000),
    ]
    rankings_df = spark.createDataFrame(cases, "hits array<bigint>, n bigint")
    columns = rankings_df.hits, rankings_df.n
    scores_df = rankings_df.select(
        prefix_precision(*columns), average_precision(*columns)
    )
    for (hits, n), score in zip(cases, scores_df.collect()):
        precision_at_k = [
            sum(hit <= k for hit in hits) / k for k in range(1, max(n, 100) + 1)
        ]
        expected = (
            sum(precision_at_k[:n]) / n,
            sum(precision_at_k[hit - 1] for hit in hits) / n,
        )
        assert tuple(score) == pytest.approx(expected, rel=1e-12)


def test_majority_vote_falls_back_to_first_vote(spark):
    votes_df = spark.createDataFrame(
        [(1, 1, 2), (1, 2, 2), (2, 1, 2), (3, 1, 2)], ["a", "b", "c"]
    )
    winners = votes_df.select(
        majority_vote(votes_df.a, votes_df.b, votes_df.c)
    ).collect()
    assert [winner for (winner,) in winners] == [1, 2, 2, 3]
