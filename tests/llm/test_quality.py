"""Tests that the quality classifier trains on positive labels only, without held-out leakage."""

import zlib
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from reelsift.llm import quality
from reelsift.llm.pu_learning import (
    estimate_class_prior,
    fit_non_negative,
    fit_logistic_regression,
    sigmoid,
)
from reelsift.llm.quality import fit_quality_model, score_quality
from reelsift.llm.queries import quality_scores
from reelsift.llm.text_features import text_features
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, random_prose
from tests.support.tables import append_rows, read_rows


@pytest.fixture(scope="module")
def scores(spark, medium_dir):
    return quality_scores(spark, medium_dir).toPandas().set_index("doc_id").sort_index()


@pytest.mark.parametrize("prior", [0.2, 0.5, 0.85])
def test_pu_learning_estimates_prior_and_separates_classes(prior):
    rng = np.random.default_rng(5)

    def sample_features(is_positive):
        points = rng.normal(size=(len(is_positive), 4)) + 2.5 * (
            is_positive[:, None] - 0.5
        )
        return np.column_stack([points, np.ones(len(points))])

    y_true = np.arange(4_000) < prior * 4_000
    positives = sample_features(np.ones(2_000))
    unlabelled = sample_features(y_true)
    ranker = fit_logistic_regression(
        sample_features(np.ones(1_000)), sample_features(y_true[::2]), penalty=1e-3
    )
    probabilities = (sigmoid(features @ ranker) for features in (positives, unlabelled))
    estimated_prior = estimate_class_prior(
        *(np.histogram(values, 1_000, (0, 1))[0] for values in probabilities)
    )
    weights = fit_non_negative(positives, unlabelled, estimated_prior, penalty=1e-3)
    assert estimated_prior == pytest.approx(prior, abs=0.03)
    assert np.mean((unlabelled @ weights > 0) == y_true) > 0.97


def test_held_out_accuracy(scores, medium_dir):
    labels = read_rows(medium_dir, "labels").to_pandas().set_index("doc_id")
    held_out = scores[scores.held_out].join(labels, how="inner")
    assert held_out.groupby("quality").predicted.mean().tolist() == pytest.approx(
        [0, 1], abs=0.1
    )
    assert (scores.predicted == (scores.score >= 0.3)).all() and scores.score.between(
        0, 1
    ).all()
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scores.index
    ]


def test_scores_depend_only_on_text_and_positive_training_labels(
    spark, scores, medium_dir, tmp_path
):
    labels = read_rows(medium_dir, "labels").to_pandas()
    is_held_out = scores.held_out[labels.doc_id].to_numpy()
    labels.loc[is_held_out, "quality"] = 1 - labels.quality[is_held_out]
    append_rows(tmp_path, "labels", pa.table(labels[labels.quality == 1]))
    docs = read_rows(medium_dir, "documents").select(["doc_id", "text"])
    for batch in (docs[600:], docs[:600]):
        append_rows(tmp_path, "documents", batch)
    rescored = (
        quality_scores(spark, str(tmp_path)).toPandas().set_index("doc_id").sort_index()
    )
    np.testing.assert_allclose(rescored.score, scores.score, atol=1e-6)


def test_learns_lexical_quality_signal_from_sample(spark):
    def make_text(doc_id):
        return random_prose(doc_id, 6).replace(
            ".", " fine." if doc_id % 3 else " spam."
        )

    docs_df = make_documents_df(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(1_500)]
    )
    model = fit_quality_model(docs_df, docs_df.where("doc_id % 3 = 1"), sample_size=400)
    correct_df = score_quality(docs_df, model).where(
        "(predicted = 1) = (doc_id % 3 > 0)"
    )
    assert correct_df.count() > 0.95 * 1_500 and model.prior == pytest.approx(
        2 / 3, abs=0.08
    )


def test_feature_scaling_uses_full_corpus_statistics_when_sampling(spark):
    # The last text is a synthetic low-quality outlier.
    texts = [*(random_prose(doc_id, 3) for doc_id in range(99)), "#$% 1234 {}|" * 20]
    docs_df = make_documents_df(spark, list(enumerate(texts))).repartition(3)
    with (
        patch.object(quality, "_scales", wraps=quality._scales) as scales_spy,
        patch.object(quality, "fit_non_negative", wraps=fit_non_negative) as fit_spy,
    ):
        fit_quality_model(docs_df, docs_df.where("doc_id < 40"), sample_size=5)

    features = text_features(pa.array(texts)).astype(np.float64)
    centred = features - features.mean(axis=0)
    stddevs, mean_diffs, *_ = scales_spy.call_args.args
    np.testing.assert_allclose(stddevs, features.std(axis=0), atol=1e-6)
    np.testing.assert_allclose(mean_diffs, centred[:40].mean(axis=0), atol=1e-6)
    expected = centred / quality._scales(*scales_spy.call_args.args)
    unlabelled = fit_spy.call_args.args[1][:, :-1]
    assert all(np.abs(expected - row).max(axis=1).min() < 1e-4 for row in unlabelled)


def test_handles_edge_cases(odd_docs, no_docs):
    rows = score_quality(odd_docs, fit_quality_model(odd_docs, odd_docs)).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 <= row.score <= 1 for row in rows)
    assert len({(row.text or "", row.score) for row in rows}) == len(
        {r.text or "" for r in rows}
    )

    untrained_model = fit_quality_model(odd_docs, no_docs)
    assert set(odd_docs.select(untrained_model.score("text")).collect()) == {(0.5,)}
    assert score_quality(no_docs, fit_quality_model(no_docs, odd_docs)).collect() == []
