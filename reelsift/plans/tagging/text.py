"""Text preprocessing and feature extraction jobs that run on all questions."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from reelsift.functions.ranking import array_argmax
from reelsift.operators.tagging.features import fit_features, in_fixed_order
from reelsift.operators.tagging.terms import (
    Vocabulary,
    build_vocabulary,
    tfidf_entries,
    tokenize_questions,
    with_clean_text,
    with_words,
)
from reelsift.plans.guards import handle_empty_training_set
from reelsift.plans.tagging.inputs import load_stop_words, load_texts
from reelsift.sources.outputs import Outputs
from reelsift.workspace import materialize


def question_clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip markup from question bodies, and punctuation from titles and bodies."""
    cleaned = with_clean_text(load_texts(spark, data_dir))
    return cleaned.select("question_id", "clean_title", "plain_body", "clean_body")


def question_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split titles and bodies into lower-case ASCII tokens and remove stop words."""
    return tokenize_questions(
        load_texts(spark, data_dir), load_stop_words(spark, data_dir)
    )


def question_tokens_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split titles and bodies into Unicode tokens, preserving accents and non-Latin scripts."""
    stop_words = load_stop_words(spark, data_dir)
    return tokenize_questions(load_texts(spark, data_dir), stop_words, unicode=True)


def term_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the 5,000 most frequent terms per field (title and body), with counts and IDF.

    Writes ``vocabulary``, which ``Vocabulary.from_table`` loads for use on new questions.
    """
    vocabulary = build_vocabulary(materialize(question_tokens(spark, data_dir)))
    return Outputs(spark, output_dir).table("vocabulary", vocabulary)


def question_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each question's sparse TF-IDF vector, one row per feature, title terms first."""
    tokens = materialize(question_tokens(spark, data_dir))
    return tfidf_entries(tokens, Vocabulary.from_table(build_vocabulary(tokens)))


@handle_empty_training_set(
    "question_id bigint, topic_weights array<double>, top_topic int"
)
def question_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each question's distribution over ten topics learned from TF-IDF weights."""
    words = _load_words(spark, data_dir)
    features = fit_features(words, load_stop_words(spark, data_dir), store_weights=True)
    topic_distributions = features.transform_fitted()
    weights = topic_distributions.select(
        "question_id", vector_to_array("topics").alias("topic_weights")
    )
    return weights.withColumn("top_topic", array_argmax("topic_weights"))


@handle_empty_training_set(
    "topic_no int, field string, rank_no int, term string, weight double, score double"
)
def topic_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten title and body terms for each topic in ``question_topics``."""
    words = _load_words(spark, data_dir)
    return fit_features(words, load_stop_words(spark, data_dir)).topic_terms(spark)


def _load_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return in_fixed_order(materialize(with_words(load_texts(spark, data_dir))))
