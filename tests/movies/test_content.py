"""Test the content-based recommender against a reference regression fitted on one row per rating."""

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, HashingTF, Tokenizer, VectorAssembler

from reelsift.operators.movies.content import fit_content_model
from reelsift.operators.movies.ratings import PAIR_KEYS, rating_pairs
from reelsift.operators.tuning import with_folds
from reelsift.plans.movies import content
from reelsift.sources.tables import read_table
from tests.support.compare import assert_same_rows, to_sorted_rows
from tests.support.tables import hash_bucket, read_rows


def mllib_features(df):
    """Fit a reference MLlib TF-IDF pipeline on a DataFrame with one row per rating."""
    stages = []
    for column in ("genres", "title"):
        stages.append(Tokenizer(inputCol=column, outputCol=f"{column}_words"))
        stages.append(
            HashingTF(
                numFeatures=20, inputCol=f"{column}_words", outputCol=f"{column}_tf"
            )
        )
    stages.append(
        VectorAssembler(inputCols=["genres_tf", "title_tf"], outputCol="counts")
    )
    return Pipeline(stages=[*stages, IDF(inputCol="counts", outputCol="weights")]).fit(
        df
    )


def with_movie_text(spark, df, data_dir):
    return df.join(read_table(spark, data_dir, "movies"), "movie_id", "left").fillna("")


def fit_reference_ridge(rows, reg_param):
    """Fit a ridge regression on standardised features and return a per-row prediction function."""
    x = np.array([row.weights.toArray() for row in rows])
    y = np.array([row.rating for row in rows])
    mean = x.mean(axis=0)
    std = np.where(x.std(axis=0) > 1e-9, x.std(axis=0), np.inf)
    design = np.vstack([(x - mean) / std, np.sqrt(reg_param * len(y)) * np.eye(40)])
    coefficients = np.linalg.lstsq(design, np.append(y - y.mean(), np.zeros(40)))[0]
    return lambda row: y.mean() + (row.weights.toArray() - mean) / std @ coefficients


def test_hashed_features_match_mllib(spark, odd_dir):
    ratings_df = read_table(spark, odd_dir, "ratings").dropna(subset="movie_id")
    rated_df = with_movie_text(spark, ratings_df, odd_dir)
    movies = (
        mllib_features(rated_df)
        .transform(rated_df.dropDuplicates(["movie_id"]))
        .collect()
    )
    expected = [
        (movie.movie_id, feature_index, int(count), float(movie.weights[feature_index]))
        for movie in movies
        for feature_index, count in enumerate(movie.counts.toArray())
        if count
    ]
    assert_same_rows(
        to_sorted_rows(content.movie_hashed_features(spark, odd_dir)), expected
    )


def test_cold_start_scores_match_reference_ridge(spark, odd_dir):
    pairs_df = with_movie_text(
        spark, rating_pairs(read_table(spark, odd_dir, "ratings")), odd_dir
    )
    feature_model = mllib_features(pairs_df)
    predict = fit_reference_ridge(feature_model.transform(pairs_df).collect(), 0.1)
    unrated_df = (
        read_table(spark, odd_dir, "movies")
        .join(pairs_df, "movie_id", "left_anti")
        .fillna("")
    )
    expected = {
        row.movie_id: predict(row)
        for row in feature_model.transform(unrated_df).collect()
    }
    scores_df = content.content_cold_start_scores(spark, odd_dir).select(
        "movie_id", "prediction"
    )
    assert dict(scores_df.collect()) == pytest.approx(expected)


def test_single_pass_cross_validation_matches_per_fold_fits(spark, odd_dir):
    pairs_df = rating_pairs(read_table(spark, odd_dir, "ratings"))
    model = fit_content_model(
        pairs_df, read_table(spark, odd_dir, "movies"), [0.01, 1.0], n_folds=3
    )
    folds_df = with_movie_text(spark, with_folds(pairs_df, PAIR_KEYS, 3), odd_dir)
    rows = mllib_features(folds_df).transform(folds_df).collect()
    for (reg_param,), fold_rmses in model.search.fold_scores.items():
        for fold_no, fold_rmse in enumerate(fold_rmses):
            predict = fit_reference_ridge(
                [row for row in rows if row.fold_no != fold_no], reg_param
            )
            errors = [
                row.rating - predict(row) for row in rows if row.fold_no == fold_no
            ]
            assert fold_rmse == pytest.approx(np.sqrt(np.mean(np.square(errors))))


def test_regression_job_beats_mean_baseline(spark, medium_dir, pairs, tmp_path):
    scored = content.content_regression_job(spark, medium_dir, str(tmp_path)).toPandas()
    is_train = np.array(
        [hash_bucket(1234, *ids) < 80 for ids in zip(pairs.user_id, pairs.movie_id)]
    )
    assert len(scored) == len(scored.merge(pairs[~is_train])) == (~is_train).sum()
    baseline_mse = np.square(scored.rating - pairs[is_train].rating.mean()).mean()
    assert np.square(scored.rating - scored.prediction).mean() < baseline_mse
    search_results = read_rows(tmp_path, "search").to_pandas()
    assert set(scored.reg_param) == set(
        search_results[search_results.is_best].reg_param
    )
    assert [len(rmses) for rmses in search_results.fold_rmses] == [10] * 3


def test_hashed_features_are_empty_without_ratings(spark, empty_dir):
    assert content.movie_hashed_features(spark, empty_dir).collect() == []
