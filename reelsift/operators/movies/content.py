"""Content-based rating prediction from hashed TF-IDF features of a movie's genres and title.

Features depend only on the movie, so text is hashed once per movie and ratings are aggregated to
a count, mean and variance per movie. This gives the same model as training on one row per rating.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import HashingTF, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsift.functions.text import null_to_empty
from reelsift.operators.movies.ratings import PAIR_KEYS
from reelsift.operators.ridge import (
    LinearModel,
    fit_ridge,
    compute_fold_moments,
    cross_validate_ridge,
)
from reelsift.operators.tuning import FOLD_COL, GridSearchResult, with_folds
from reelsift.workspace import materialize

TEXT_COLUMNS = ("genres", "title")
BUCKETS_PER_TEXT = 20
CONTENT_REG_PARAMS = (0.01, 0.1, 1.0)
CONTENT_FOLDS = 10


@dataclass(frozen=True)
class ContentModel:
    """IDF weights, the fitted ridge regression, and the grid search over its regularization."""

    idf: np.ndarray
    regression: LinearModel
    search: GridSearchResult

    def score_movies(self, movies: DataFrame) -> DataFrame:
        """Add ``prediction`` to rows that have ``genres`` and ``title``."""
        prediction = self.regression.predict(tfidf(self.idf))
        return with_term_counts(movies).select(
            *movies.columns, prediction.alias("prediction")
        )

    def predict(self, pairs: DataFrame, movies: DataFrame) -> DataFrame:
        """Add ``prediction`` to every pair. A movie not in ``movies`` is scored as empty text."""
        movie_texts = (
            pairs.select("movie_id").distinct().join(movies, "movie_id", "left")
        )
        scores = materialize(
            self.score_movies(movie_texts).select("movie_id", "prediction")
        )
        return pairs.join(scores, "movie_id").select(*pairs.columns, "prediction")


def with_term_counts(movies: DataFrame) -> DataFrame:
    """Add ``term_counts``: the hashed term frequencies of the genres, followed by the title's."""
    hashed = movies
    for column in TEXT_COLUMNS:
        text_col = f"{column}_text"
        words_col = f"{column}_words"
        tokenizer = Tokenizer(inputCol=text_col, outputCol=words_col)
        hashing_tf = HashingTF(
            numFeatures=BUCKETS_PER_TEXT, inputCol=words_col, outputCol=f"{column}_tf"
        )
        hashed = hashing_tf.transform(
            tokenizer.transform(hashed.withColumn(text_col, null_to_empty(column)))
        )
    term_counts = F.concat(
        *[vector_to_array(F.col(f"{column}_tf")) for column in TEXT_COLUMNS]
    )
    return hashed.select(*movies.columns, term_counts.alias("term_counts"))


def rated_movie_terms(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ``n_ratings`` and ``term_counts`` for every ``movie_id`` in ``ratings``."""
    rating_counts = ratings.groupBy("movie_id").agg(F.count("*").alias("n_ratings"))
    movie_terms = with_term_counts(rating_counts.join(movies, "movie_id", "left"))
    return materialize(movie_terms.select("movie_id", "n_ratings", "term_counts"))


def inverse_document_frequencies(movie_terms: DataFrame) -> np.ndarray:
    """Compute ``ln((N + 1) / (d + 1))`` per feature, treating each rating as one document."""
    term_counts = movie_terms.select(
        "n_ratings", F.posexplode("term_counts").alias("feature_no", "n")
    )
    doc_freq = F.sum(F.when(F.col("n") > 0, F.col("n_ratings")).otherwise(0))
    ratios = term_counts.groupBy("feature_no").agg(
        (F.sum("n_ratings") + 1) / (doc_freq + 1)
    )
    return np.log([ratio for _, ratio in sorted(ratios.collect())])


def tfidf(idf: np.ndarray) -> Column:
    """Return ``term_counts`` weighted by ``idf``."""
    return F.zip_with("term_counts", F.lit(idf), lambda count, weight: count * weight)


def fit_content_model(
    pairs: DataFrame,
    movies: DataFrame,
    reg_params: Sequence[float] = CONTENT_REG_PARAMS,
    n_folds: int = CONTENT_FOLDS,
) -> ContentModel:
    """Select the ridge regularization parameter by cross-validated RMSE and refit on all pairs."""
    movie_terms = rated_movie_terms(pairs, movies)
    idf = inverse_document_frequencies(movie_terms)
    by_movie_and_fold = with_folds(pairs, PAIR_KEYS, n_folds).groupBy(
        "movie_id", FOLD_COL
    )
    rating_stats = by_movie_and_fold.agg(
        F.count("*").alias("n_rows"),
        F.avg("rating").alias("mean"),
        F.var_pop("rating").alias("variance"),
    )
    features = movie_terms.select("movie_id", tfidf(idf).alias("features"))
    fold_moments = compute_fold_moments(
        rating_stats.join(features, "movie_id"), len(idf)
    )
    search = cross_validate_ridge(fold_moments, reg_params)
    return ContentModel(idf, fit_ridge(fold_moments, *search.best), search)
