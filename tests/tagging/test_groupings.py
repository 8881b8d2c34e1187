"""Test that topics and tag clusters reflect the underlying structure of the tags."""

import numpy as np
import pandas as pd
import pytest

from reelsift.plans.tagging import families, text
from tests.support.tables import read_rows


@pytest.fixture(scope="module")
def has_tag(medium_dir):
    """Return a question-by-tag indicator matrix."""
    question_tags = (
        read_rows(medium_dir, "question_tags").drop_null().to_pandas().drop_duplicates()
    )
    return pd.crosstab(question_tags.question_id, question_tags.tag).astype(float)


@pytest.fixture(scope="module")
def vectors(has_tag):
    cooccurrence = has_tag.T @ has_tag * (1 - np.eye(has_tag.shape[1]))
    cooccurrence = cooccurrence.loc[cooccurrence.any(), cooccurrence.any()]
    tfidf = cooccurrence * np.log(
        (len(cooccurrence) + 1) / ((cooccurrence > 0).sum() + 1)
    )
    return tfidf.div(np.linalg.norm(tfidf, axis=1), axis=0)


def assert_is_a_local_optimum(vectors, labels):
    centroids = vectors.groupby(labels).mean()
    distances = (
        np.square(centroids).sum(axis=1) - 2 * vectors @ centroids.T
    ).to_numpy()
    assigned_distances = distances[
        np.arange(len(vectors)), centroids.index.get_indexer(labels[vectors.index])
    ]
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.95


def silhouette(vectors, labels):
    labels = labels[vectors.index].to_numpy()
    distances = 2 - 2 * (vectors @ vectors.T).to_numpy()
    scores = []
    for row, label in zip(distances, labels):
        n_other_members = (labels == label).sum() - 1
        intra_distance = row[labels == label].sum() / max(n_other_members, 1)
        inter_distance = min(
            row[labels == other_label].mean() for other_label in set(labels) - {label}
        )
        scores.append(
            (inter_distance - intra_distance) / max(inter_distance, intra_distance)
            if n_other_members
            else 0
        )
    return np.mean(scores)


def test_groups_tags_into_three_clusters(spark, medium_dir, vectors):
    tags = families.tag_clusters(spark, medium_dir).toPandas().set_index("tag")
    assert tags.n_partners.to_dict() == (vectors > 0).sum(axis=1).to_dict()
    assert set(tags.cluster_no) == {0, 1, 2}
    assert_is_a_local_optimum(vectors, tags.cluster_no)


def test_cluster_count_search_selects_best_silhouette(spark, medium_dir, vectors):
    results = (
        families.tag_cluster_count_search(spark, medium_dir).toPandas().set_index("tag")
    )
    assert set(results.k) == set(range(2, 10))
    assert set(results[results.is_best].k) == {
        results[results.silhouette == results.silhouette.max()].k.min()
    }
    for _, tags in results.groupby("k"):
        assert_is_a_local_optimum(vectors, tags.cluster_no)
        assert tags.silhouette.iloc[0] == pytest.approx(
            silhouette(vectors, tags.cluster_no)
        )


def test_questions_sharing_a_tag_have_more_similar_topics(spark, medium_dir, has_tag):
    topics = text.question_topics(spark, medium_dir).toPandas().set_index("question_id")
    weights = np.stack(topics.topic_weights)
    assert len(topics) == len(
        read_rows(medium_dir, "questions")["question_id"].unique()
    )
    assert weights.min() >= 0 and set(weights.sum(axis=1).round(9)) <= {0, 1}
    assert (weights.argmax(axis=1) == topics.top_topic).all()

    unit_vectors = weights / np.linalg.norm(weights, axis=1, keepdims=True).clip(
        min=1e-12
    )
    tag_matrix = has_tag.reindex(topics.index, fill_value=0).to_numpy()
    similarities = unit_vectors @ unit_vectors.T
    has_shared_tag = tag_matrix @ tag_matrix.T > 0
    assert (
        similarities[np.triu(has_shared_tag, 1)].mean()
        > 1.1 * similarities[np.triu(~has_shared_tag, 1)].mean()
    )


def test_topics_have_mostly_distinct_top_terms(spark, medium_dir):
    terms = text.topic_terms(spark, medium_dir).toPandas()
    ranks = terms.groupby(["topic_no", "field"]).rank_no.agg(sorted)
    assert ranks.tolist() == [[*range(1, 11)]] * 20
    assert terms[terms.field == "body"].term.nunique() >= 80
