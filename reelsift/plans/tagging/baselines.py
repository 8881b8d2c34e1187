"""Keyword-matching baselines for benchmarking trained taggers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.functions.ranking import majority_vote
from reelsift.operators.metrics import classification_metrics, recall_by_label
from reelsift.operators.tagging.keywords import (
    keyword_auc,
    keyword_densities,
    predict_by_keyword,
    label_array,
)
from reelsift.operators.tagging.tags import (
    MIN_FREQUENT_COUNT,
    collect_labels,
    filter_high_score,
)
from reelsift.operators.tagging.terms import FIELDS
from reelsift.plans.tagging.inputs import load_labelling
from reelsift.sources.tables import read_table

MAX_KEYWORDS = 100_000


def tag_majority_vote(
    spark: SparkSession, data_dir: str, min_tag_count: int = MIN_FREQUENT_COUNT
) -> DataFrame:
    """Predict tags by majority vote of the first title match and the first and last body matches."""
    questions = _LabelledQuestions(spark, data_dir, min_tag_count)
    votes = questions.select(
        predict_by_keyword("title", questions.labels).alias("vote_a"),
        predict_by_keyword("body", questions.labels).alias("vote_b"),
        predict_by_keyword("body", questions.labels, last=True).alias("vote_c"),
    )
    predicted_tag = majority_vote(F.col("vote_a"), F.col("vote_b"), F.col("vote_c"))
    label_index = F.array_position(label_array(questions.labels), predicted_tag) - 1
    return votes.withColumns(
        {"predicted_tag": predicted_tag, "predicted_index": label_index.cast("int")}
    )


def tag_classification_metrics(
    spark: SparkSession, data_dir: str, min_tag_count: int = MIN_FREQUENT_COUNT
) -> DataFrame:
    """Compute classification metrics for the title and body first-match keyword baselines."""
    questions = _LabelledQuestions(spark, data_dir, min_tag_count)
    prediction_cols = [
        predict_by_keyword(field, questions.labels).alias(field) for field in FIELDS
    ]
    predictions = questions.select(*prediction_cols).unpivot(
        "true_tag", list(FIELDS), "predictor", "guess"
    )
    metrics = classification_metrics(predictions, "true_tag", "guess", by=["predictor"])
    return metrics.withColumnRenamed("n_rows", "n_questions")


def tag_recall_by_label(
    spark: SparkSession, data_dir: str, min_tag_count: int = MIN_FREQUENT_COUNT
) -> DataFrame:
    """Compute each label's recall and top misclassification for the body first-match baseline."""
    questions = _LabelledQuestions(spark, data_dir, min_tag_count)
    predictions = questions.select(
        predict_by_keyword("body", questions.labels).alias("guess")
    )
    return recall_by_label(
        predictions.withColumnRenamed("true_tag", "tag"), "tag", "guess"
    )


def tag_roc_auc(
    spark: SparkSession, data_dir: str, min_tag_count: int = MIN_FREQUENT_COUNT
) -> DataFrame:
    """Compute one-vs-rest ROC AUC per tag, using its keyword density in the body as the score."""
    questions = _LabelledQuestions(spark, data_dir, min_tag_count)
    scored = questions.select(
        keyword_densities("body", questions.labels).alias("densities")
    )
    return keyword_auc(scored, questions.labels)


class _LabelledQuestions:
    def __init__(self, spark: SparkSession, data_dir: str, min_tag_count: int):
        self._labelling = load_labelling(spark, data_dir, min_tag_count)
        self._questions = filter_high_score(read_table(spark, data_dir, "questions"))
        self.labels = collect_labels(self._labelling.frequent, MAX_KEYWORDS)

    def select(self, *cols: Column) -> DataFrame:
        """Return ``question_id``, ``true_tag`` and ``cols`` without shuffling the raw text."""
        projected = self._questions.select("question_id", *cols).distinct()
        true_tags = self._labelling.uses.groupBy("question_id").agg(
            F.min("tag").alias("true_tag")
        )
        return true_tags.join(projected, "question_id")
