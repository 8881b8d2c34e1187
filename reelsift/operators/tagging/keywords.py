"""Keyword baselines that predict a question's tag from the tags mentioned in its raw text.

The labels are embedded in the query plan, as they would be in a classifier, so matching needs no
shuffle. Matching is case-sensitive, and ``labels`` must be in code-point order.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsift.operators.metrics import roc_auc
from reelsift.sources.tables import create_local_df
from reelsift.workspace import materialize


def label_array(labels: Sequence[str]) -> Column:
    """Return the labels as an array column built from a single literal, however many there are."""
    return F.from_json(F.lit(json.dumps(labels)), "array<string>")


def predict_by_keyword(field: str, labels: Sequence[str], last: bool = False) -> Column:
    """Return the first (or last) of ``labels`` found in ``field``, defaulting to ``labels[0]``."""
    matched_label = F.try_element_at(
        _mentioned_labels(field, labels), F.lit(-1 if last else 1)
    )
    return F.coalesce(matched_label, F.get(label_array(labels), 0))


def keyword_densities(field: str, labels: Sequence[str]) -> Column:
    """Return each mentioned ``tag`` and its ``score``: non-overlapping matches per character."""

    def score_tag(tag: Column) -> Column:
        n_matches = F.try_divide(
            F.length(field) - F.length(F.replace(field, tag)), F.length(tag)
        )
        density = F.zeroifnull(F.try_divide(n_matches, F.length(field)))
        return F.struct(tag.alias("tag"), density.alias("score"))

    return F.transform(_mentioned_labels(field, labels), score_tag)


def keyword_auc(questions: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Compute the one-vs-rest ROC AUC of each label, using keyword density as the score.

    ``questions`` needs ``true_tag`` and ``densities``. Only mentions are exploded into rows; the
    questions that score 0 for a label are counted by subtraction.
    """
    questions = materialize(questions)
    n_positive = (F.col("tag") == F.col("true_tag")).cast("bigint")
    mentions = questions.select("true_tag", F.inline("densities")).select(
        "tag",
        "score",
        n_positive.alias("n_positive"),
        (1 - n_positive).alias("n_negative"),
    )
    tags = create_local_df(
        questions.sparkSession, [(label,) for label in labels], "tag string"
    )
    label_counts = questions.groupBy(F.col("true_tag").alias("tag")).count()
    n_labelled = F.zeroifnull("count")
    zero_score_totals = tags.join(label_counts, "tag", "left").select(
        "tag", F.lit(0.0), n_labelled, questions.count() - n_labelled
    )
    zero_score_corrections = mentions.selectExpr(
        "tag", "0D", "-n_positive", "-n_negative"
    )
    return roc_auc(
        mentions.union(zero_score_totals).union(zero_score_corrections), by=["tag"]
    )


def _mentioned_labels(field: str, labels: Sequence[str]) -> Column:
    return F.filter(label_array(labels), lambda tag: F.contains(field, tag))
