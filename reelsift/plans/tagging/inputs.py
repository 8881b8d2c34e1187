"""Input loaders for the tagging jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelsift.operators.partitioning import repartition_small_scan
from reelsift.operators.tagging.tagger import (
    Tagger,
    TrainingSet,
    build_training_set,
    fit_tagger,
)
from reelsift.operators.tagging.tags import (
    MIN_FREQUENT_COUNT,
    Labelling,
    select_labels,
    distinct_question_texts,
)
from reelsift.operators.tagging.terms import with_words
from reelsift.sources.files import exists
from reelsift.sources.tables import collect_bounded, read_table
from reelsift.workspace import materialize

MAX_STOP_WORDS = 100_000


def load_stop_words(spark: SparkSession, data_dir: str) -> list[str] | None:
    """Return the words in ``stop_words``, or None (use Spark's defaults) if the table is missing."""
    try:
        stop_words = read_table(spark, data_dir, "stop_words")
    except FileNotFoundError:
        return None
    return [
        row.word for row in collect_bounded(stop_words, MAX_STOP_WORDS, "stop words")
    ]


def load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the title and body of each distinct question, regardless of score."""
    return distinct_question_texts(
        repartition_small_scan(read_table(spark, data_dir, "questions"))
    )


def load_labelling(
    spark: SparkSession, data_dir: str, min_tag_count: int = MIN_FREQUENT_COUNT
) -> Labelling:
    """Load the frequent tags and the questions labelled with them."""
    questions = read_table(spark, data_dir, "questions")
    return select_labels(
        questions, read_table(spark, data_dir, "question_tags"), min_tag_count
    )


def load_labelled_words(
    spark: SparkSession, data_dir: str, labelling: Labelling, all_tags: bool = False
) -> DataFrame:
    """Load the words and ``true_tags`` of the labelled questions, materialized for reuse."""
    examples = labelling.examples(read_table(spark, data_dir, "questions"), all_tags)
    return materialize(with_words(examples))


def load_training_set(
    spark: SparkSession, data_dir: str, labelling: Labelling | None = None
) -> TrainingSet:
    """Build features and training examples from all labelled questions."""
    words = load_labelled_words(
        spark, data_dir, labelling or load_labelling(spark, data_dir)
    )
    return build_training_set(words, load_stop_words(spark, data_dir))


def load_tagger(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    classifier_names: Sequence[str],
    min_tag_count: int = MIN_FREQUENT_COUNT,
    labelling: Labelling | None = None,
) -> Tagger:
    """Load the tagger from ``model_dir``, training and saving it first if it does not exist.

    Pass an existing ``labelling`` to avoid recomputing it.
    """
    if not exists(spark, model_dir):
        labelling = labelling or load_labelling(spark, data_dir, min_tag_count)
        fit_tagger(
            load_training_set(spark, data_dir, labelling), classifier_names
        ).save(spark, model_dir)
    return Tagger.load(model_dir)
