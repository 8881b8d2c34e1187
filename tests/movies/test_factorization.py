"""Test the ALS recommender against baselines, and its top-k lists against a brute-force ranking."""

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS

from reelsift.operators.metrics import regression_metrics
from reelsift.operators.movies.factorization import AlsParams, AlsFactors, RatingMatrix
from reelsift.operators.movies.least_squares import solve_non_negative
from reelsift.operators.movies.top_lists import recommend_top_k
from reelsift.operators.partitioning import PieceSizeLimits
from reelsift.operators.tuning import with_folds
from reelsift.plans.movies import factorization
from reelsift.plans.movies.evaluation import recommender_comparison_job
from reelsift.plans.movies.inputs import load_split
from reelsift.plans.movies.preparation import ratings_split_folds
from reelsift.sources.tables import create_local_df
from tests.support.compare import to_sorted_rows
from tests.support.settings import parallelism
from tests.support.tables import read_rows


def movies_by_user(pairs):
    return pairs.groupby("user_id")["movie_id"].agg(set).to_dict()


def assert_competitive_with_popularity_baseline(recommendations, pairs):
    held_out = movies_by_user(pairs[~pairs.trains])
    popular_movies = set(pairs[pairs.trains].movie_id.value_counts().index[:100])
    hits = sum(
        len(held_out.get(user, set()) & set(movies))
        for user, movies in recommendations.items()
    )
    assert hits >= 0.9 * sum(
        len(held_out.get(user, set()) & popular_movies) for user in recommendations
    )
    assert (
        len({tuple(movies) for movies in recommendations.values()})
        > len(recommendations) / 2
    )


def rmse(errors):
    return np.sqrt(np.mean(np.square(errors)))


def implicit_loss(users, movies, pairs):
    user_vectors = np.stack(users[pairs.user_id])
    movie_vectors = np.stack(movies[pairs.movie_id])
    scores = (user_vectors * movie_vectors).sum(axis=1)
    is_positive = (pairs.rating > 0).to_numpy()
    unrated_loss = (
        np.square(np.stack(users) @ np.stack(movies).T).sum() - np.square(scores).sum()
    )
    rated_loss = ((1 + pairs.rating) * (is_positive - scores) ** 2).sum()
    return (
        unrated_loss
        + rated_loss
        + 0.1 * np.square([user_vectors[is_positive], movie_vectors[is_positive]]).sum()
    )


def solve_optimal_factors(fixed_factors, pairs, key, fixed_key):
    """Return the user or movie factors that minimise the implicit loss with the other side fixed."""
    fixed_matrix = np.stack(fixed_factors).astype(float)

    def solve_group(group):
        vectors = np.stack(fixed_factors[group[fixed_key]])
        ratings = group.rating.to_numpy()
        penalty = 0.1 * np.count_nonzero(ratings) * np.eye(5)
        normal_matrix = (
            fixed_matrix.T @ fixed_matrix + vectors.T * ratings @ vectors + penalty
        )
        return solve_non_negative(
            normal_matrix[None], ((1 + ratings) * (ratings > 0) @ vectors)[None]
        )[0]

    return pairs.groupby(key)[[fixed_key, "rating"]].apply(solve_group)


@pytest.mark.parametrize("movies_per_block", [1_000, 60])
def test_top_k_matches_brute_force_ranking(spark, movies_per_block):
    rng = np.random.default_rng(6)
    users = rng.random((40, 3), np.float32) ** 3
    movies = rng.random((200, 3), np.float32) ** 3
    factors = AlsFactors(
        create_local_df(
            spark, list(enumerate(users)), "user_id bigint, factors array<float>"
        ),
        create_local_df(
            spark, list(enumerate(movies)), "movie_id bigint, factors array<float>"
        ),
    )
    seen = {0: range(200), 1: range(197), 2: [4, 999], 3: range(0, 200, 2)}
    rated_pairs = [
        (user, movie) for user, seen_movies in seen.items() for movie in seen_movies
    ]
    exclude_df = create_local_df(spark, rated_pairs, "user_id bigint, movie_id bigint")

    recommendations = recommend_top_k(
        factors, 5, exclude_df, movies_per_block
    ).collect()
    assert len(recommendations) == len(users)
    for user, movie_ids, scores in recommendations:
        ranking = [
            m for m in np.argsort(-movies @ users[user]) if m not in seen.get(user, [])
        ]
        assert movie_ids == ranking[:5]
        assert scores == pytest.approx(list(movies[movie_ids] @ users[user]))


def test_train_test_split_and_fold_assignment(spark, medium_dir, pairs, tmp_path):
    assignments = ratings_split_folds(spark, medium_dir, str(tmp_path)).toPandas()
    merged = pairs.merge(assignments, validate="1:1")
    assert len(merged) == len(assignments) == len(pairs)
    assert (merged.subset == merged.trains.map({True: "train", False: "test"})).all()
    assert (merged.fold_no.notna() == merged.trains).all()
    assert merged.fold_no.value_counts(normalize=True).between(0.31, 0.36).all()
    assert len(read_rows(tmp_path, "test")) == (~pairs.trains).sum()


def test_factors_reduce_implicit_loss(spark, medium_dir, pairs):
    rows = (
        factorization.als_factors(spark, medium_dir)
        .toPandas()
        .set_index(["side", "entity_id"])
    )
    users = rows.loc["user"].factors
    movies = rows.loc["movie"].factors
    assert set(users.index) == set(pairs.user_id) and set(movies.index) == set(
        pairs.movie_id
    )
    assert np.stack(rows.factors).shape[1] == 5 and np.stack(rows.factors).min() >= 0
    assert implicit_loss(users, movies, pairs) < 0.9 * implicit_loss(
        0 * users, 0 * movies, pairs
    )

    min_loss = 0.95 * implicit_loss(users, movies, pairs)
    assert (
        implicit_loss(
            solve_optimal_factors(movies, pairs, "user_id", "movie_id"), movies, pairs
        )
        > min_loss
    )
    assert (
        implicit_loss(
            users, solve_optimal_factors(users, pairs, "movie_id", "user_id"), pairs
        )
        > min_loss
    )


def test_loss_matches_mllib_when_movies_span_many_chunks(spark, medium_dir, pairs):
    train = pairs[pairs.trains]
    factors = RatingMatrix(
        load_split(spark, medium_dir).train, True, PieceSizeLimits(100, 4_000)
    ).fit()
    users = factors.users.toPandas().set_index("user_id").factors
    movies = factors.movies.toPandas().set_index("movie_id").factors

    indexed = train.assign(
        **{key: train[key].factorize()[0] for key in ("user_id", "movie_id")}
    )
    mllib_als = ALS(
        rank=5, maxIter=5, implicitPrefs=True, nonnegative=True, seed=1
    ).setNumBlocks(2)
    mllib_model = (
        mllib_als.setUserCol("user_id")
        .setItemCol("movie_id")
        .fit(spark.createDataFrame(indexed))
    )
    factor_dfs = mllib_model.userFactors, mllib_model.itemFactors
    mllib_loss = implicit_loss(
        *(df.toPandas().set_index("id").features for df in factor_dfs), indexed
    )
    assert implicit_loss(users, movies, train) == pytest.approx(mllib_loss, rel=0.03)


def test_batched_trials_match_separate_fits(spark, small_dir):
    train_df = load_split(spark, small_dir).train
    params = AlsParams(3, 0.1)
    search, _ = RatingMatrix(train_df, implicit=False).tune()
    folds_df = with_folds(train_df, ["user_id", "movie_id"], 3)
    fold_model = RatingMatrix(folds_df.where("fold_no != 1"), implicit=False).fit(
        params
    )
    expected = (
        regression_metrics(fold_model.predict(folds_df.where("fold_no = 1")))
        .first()
        .rmse
    )
    assert search.fold_scores[params][1] == pytest.approx(expected, rel=1e-4)


def test_recommendations_are_independent_of_parallelism(spark, small_dir):
    def recommend(n_cores):
        with parallelism(spark, n_cores):
            matrix = RatingMatrix(
                load_split(spark, small_dir).train, True, PieceSizeLimits(500, 9_000)
            )
            return to_sorted_rows(recommend_top_k(matrix.fit()).drop("scores"))

    assert recommend(1) == recommend(4)


def test_non_negative_solutions_satisfy_kkt_conditions():
    rng = np.random.default_rng(10)
    factors = rng.normal(size=(500, 6, 3))
    rhs = rng.normal(size=(500, 6))
    matrices = factors @ factors.transpose(0, 2, 1) + 0.01 * np.eye(6)
    solutions = solve_non_negative(matrices, rhs)
    gradients = np.einsum("nij,nj->ni", matrices, solutions) - rhs
    assert (
        solutions.min() == 0
        and gradients.min() > -1e-8
        and np.abs(gradients * solutions).max() < 1e-8
    )


def test_unseen_recommendations(spark, medium_dir, pairs):
    rows = factorization.als_unseen_recommendations(spark, medium_dir).collect()
    seen = movies_by_user(pairs[pairs.trains])
    assert {row.user_id for row in rows} == seen.keys()
    for row in rows:
        assert row.n_movies == len(set(row.movie_ids) - seen[row.user_id]) == 100
        assert row.scores == sorted(row.scores, reverse=True) and row.scores[-1] >= 0
    assert_competitive_with_popularity_baseline(
        {row.user_id: row.movie_ids for row in rows}, pairs
    )


def test_explicit_predictions_beat_mean_baseline(spark, medium_dir, pairs, tmp_path):
    scored = factorization.als_explicit_predictions(
        spark, medium_dir, str(tmp_path)
    ).toPandas()
    train = pairs[pairs.trains]
    held_out = pairs[~pairs.trains]
    is_known = held_out.user_id.isin(train.user_id) & held_out.movie_id.isin(
        train.movie_id
    )
    assert len(scored) == len(scored.merge(held_out[is_known])) == is_known.sum()
    (metrics,) = read_rows(tmp_path, "errors").to_pylist()
    assert metrics["n_dropped"] == (~is_known).sum()
    assert metrics["rmse"] == pytest.approx(rmse(scored.rating - scored.prediction))
    assert metrics["rmse"] < rmse(scored.rating - train.rating.mean())


def test_grid_search(spark, medium_dir, pairs, tmp_path):
    results = factorization.als_grid_search(spark, medium_dir, str(tmp_path)).collect()
    (best,) = [result for result in results if result.is_best]
    assert [len(result.fold_rmses) for result in results] == [3] * 4
    assert (
        best.mean_rmse
        == min(result.mean_rmse for result in results)
        < pairs.rating.std()
    )
    assert len(read_rows(tmp_path, "movie_factors")["factors"][0]) == best.factor_rank


def test_recommender_job(spark, medium_dir, pairs, tmp_path):
    rows = factorization.als_recommender_job(spark, medium_dir, str(tmp_path)).collect()
    seen = movies_by_user(pairs[pairs.trains])
    held_out = movies_by_user(pairs[~pairs.trains])
    assert {row.user_id for row in rows} == seen.keys() & held_out.keys()
    for row in rows:
        relevant = held_out[row.user_id]
        precisions = [
            len(relevant & set(row.top_movies[:k])) / k
            for k in range(1, len(relevant) + 1)
        ]
        assert row.n_actual == len(relevant)
        assert row.prefix_precision == pytest.approx(np.mean(precisions))
    assert_competitive_with_popularity_baseline(
        {row.user_id: row.top_movies for row in rows}, pairs
    )
    assert len(read_rows(tmp_path, "recommendations")) == len(seen)
    assert read_rows(tmp_path, "ranking")["n_users"].to_pylist() == [len(rows)]


def test_recommender_comparison_job(spark, medium_dir, pairs, tmp_path):
    comparison_df = recommender_comparison_job(spark, medium_dir, str(tmp_path))
    metrics_by_model = {row.model: row for row in comparison_df.collect()}
    held_out = pairs[~pairs.trains].rating
    for name, row in metrics_by_model.items():
        scored = read_rows(tmp_path, f"{name}_predictions").to_pandas().dropna()
        expected = len(held_out), len(scored), rmse(scored.rating - scored.prediction)
        assert (row.n_total, row.n_scored, row.rmse) == pytest.approx(expected)
    baseline_rmse = rmse(held_out - pairs[pairs.trains].rating.mean())
    assert (
        max(metrics_by_model["item_cf"].rmse, metrics_by_model["content"].rmse)
        < baseline_rmse
    )
    assert abs(metrics_by_model["als"].rmse - rmse(held_out)) < 1
