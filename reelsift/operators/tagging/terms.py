"""Tokenize question titles and HTML bodies, build vocabularies and compute TF-IDF weights."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    SQLTransformer,
    StopWordsRemover,
    Tokenizer,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelsift.functions.text import (
    null_to_empty,
    strip_markup,
    strip_punctuation,
    split_unicode_words,
)

FIELDS = ("title", "body")
VOCABULARY_SIZE = 5_000
MIN_DOC_FREQUENCY = 3


def with_clean_text(questions: DataFrame, unicode: bool = False) -> DataFrame:
    """Add ``plain_body`` (no markup), and ``clean_title`` and ``clean_body`` (no punctuation)."""
    return questions.withColumn(
        "plain_body", strip_markup(null_to_empty("body"))
    ).withColumns(
        {
            "clean_title": strip_punctuation(null_to_empty("title"), unicode),
            "clean_body": strip_punctuation("plain_body", unicode),
        }
    )


def with_words(questions: DataFrame, unicode: bool = False) -> DataFrame:
    """Replace ``title`` and ``body`` with the lowercase ``title_words`` and ``body_words``.

    ASCII mode splits on every whitespace character and keeps empty strings, except trailing ones.
    Empty text yields one empty string. With ``unicode``, there are no empty strings.
    """
    words_df = with_clean_text(questions, unicode)
    for field in FIELDS:
        if unicode:
            words_df = words_df.withColumn(
                f"{field}_words", split_unicode_words(f"clean_{field}")
            )
        else:
            tokenizer = Tokenizer(inputCol=f"clean_{field}", outputCol=f"{field}_words")
            words_df = tokenizer.transform(words_df)
    return words_df.select(
        *questions.drop(*FIELDS).columns, *[f"{field}_words" for field in FIELDS]
    )


def build_stop_word_remover(
    stop_words: Sequence[str] | None = None,
) -> StopWordsRemover:
    """Build a ``<field>_words`` to ``<field>_tokens`` remover; defaults to Spark's English list."""
    if stop_words is None:
        stop_words = StopWordsRemover.loadDefaultStopWords("english")
    return StopWordsRemover(
        inputCols=[f"{field}_words" for field in FIELDS],
        outputCols=[f"{field}_tokens" for field in FIELDS],
        stopWords=list(stop_words),
        caseSensitive=True,
    )


def tokenize_questions(
    questions: DataFrame, stop_words: Sequence[str] | None = None, unicode: bool = False
) -> DataFrame:
    """Return ``question_id``, ``title_tokens`` and ``body_tokens``; keeps order and duplicates."""
    remover = build_stop_word_remover(stop_words)
    tokens = remover.transform(with_words(questions, unicode))
    return tokens.select("question_id", *remover.getOutputCols())


def build_vocabulary(
    tokens: DataFrame,
    size: int = VOCABULARY_SIZE,
    min_questions: int = MIN_DOC_FREQUENCY,
) -> DataFrame:
    """Return the top ``size`` terms per ``field`` found in at least ``min_questions`` questions.

    ``term_index`` is assigned by descending ``total_count``, with ties broken in code-point order
    so that it is deterministic. ``idf`` is ``ln((N + 1) / (doc_count + 1))``.
    """
    sort_cols = [F.desc("total_count"), "term"]
    candidate_dfs = [
        _term_counts(tokens, field).where(F.col("doc_count") >= min_questions)
        for field in FIELDS
    ]
    top_terms = reduce(
        DataFrame.union, [df.orderBy(sort_cols).limit(size) for df in candidate_dfs]
    )
    return top_terms.select(
        "field",
        (F.row_number().over(Window.partitionBy("field").orderBy(sort_cols)) - 1).alias(
            "term_index"
        ),
        "term",
        "total_count",
        "doc_count",
        F.log((tokens.count() + 1) / (F.col("doc_count") + 1)).alias("idf"),
    )


@dataclass(frozen=True)
class Vocabulary:
    """TF-IDF feature names (``field:term``, title terms first) and their ``idf`` weights."""

    names: list[str]
    idf: list[float]

    @classmethod
    def from_table(cls, df: DataFrame) -> "Vocabulary":
        """Collect the output of ``build_vocabulary``, which is bounded by its ``size`` argument."""
        rows = sorted(
            df.collect(), key=lambda row: (FIELDS.index(row.field), row.term_index)
        )
        return cls(
            [f"{row.field}:{row.term}" for row in rows], [row.idf for row in rows]
        )

    def vectorizer(self) -> PipelineModel:
        """Build a pipeline that adds sparse ``term_counts`` and ``tfidf`` vectors to token rows."""
        prefix_exprs = [
            f"transform({field}_tokens, term -> '{field}:' || term)" for field in FIELDS
        ]
        # MLlib needs at least one feature, so an empty vocabulary gets a dummy that never matches.
        names, idf = (self.names, self.idf) if self.names else ([":"], [0.0])
        stages = [
            SQLTransformer(
                statement=f"SELECT *, concat({', '.join(prefix_exprs)}) terms FROM __THIS__"
            ),
            _build_count_vectorizer(names)
            .setInputCol("terms")
            .setOutputCol("term_counts"),
            ElementwiseProduct(
                scalingVec=Vectors.dense(idf), inputCol="term_counts", outputCol="tfidf"
            ),
        ]
        return PipelineModel(stages)


def tfidf_entries(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``feature_no``, ``term_count`` and ``weight`` for each feature found in a question."""
    counts = F.unwrap_udt("term_counts")
    weights = F.unwrap_udt("tfidf")
    entries = F.arrays_zip(
        counts["indices"].alias("feature_no"),
        counts["values"].cast("array<int>").alias("term_count"),
        weights["values"].alias("weight"),
    )
    return (
        vocabulary.vectorizer()
        .transform(tokens)
        .select("question_id", F.inline(entries))
    )


def _build_count_vectorizer(names: list[str]) -> CountVectorizerModel:
    """Send the space-free terms to the JVM in one call; ``from_vocabulary`` makes one per term."""
    jvm = SparkSession.active()._jvm
    terms = jvm.java.util.regex.Pattern.compile(" ").split(" ".join(names))
    return CountVectorizerModel(
        jvm.org.apache.spark.ml.feature.CountVectorizerModel(terms)
    )


def _term_counts(tokens: DataFrame, field: str) -> DataFrame:
    # Append each question's distinct terms to its tokens so one aggregation yields both counts.
    column = f"{field}_tokens"
    term_arrays = tokens.select(
        F.size(column).alias("n_tokens"),
        F.concat(column, F.array_distinct(column)).alias("terms"),
    )
    # With a non-outer explode, Spark would evaluate each array twice to filter out the empty ones.
    exploded_df = term_arrays.select(
        "n_tokens", F.posexplode_outer("terms").alias("position", "term")
    )
    terms = exploded_df.where(F.col("position").isNotNull())
    counts = terms.groupBy("term").agg(
        F.count_if(F.col("position") < F.col("n_tokens")).alias("total_count"),
        F.count_if(F.col("position") >= F.col("n_tokens")).alias("doc_count"),
    )
    return counts.withColumn("field", F.lit(field))
