"""Test that every exact query matches its reference SQL on edge-case and empty inputs."""

import pytest

from reelsift.plans.camera import frames, overlays, tensors, timing
from reelsift.plans.camera import sql as camera_sql
from reelsift.plans.ingest import csv_loads, deliveries, profiling
from reelsift.plans.ingest import sql as ingest_sql
from reelsift.plans.movies import evaluation, neighborhood, preparation, refresh
from reelsift.plans.movies import sql as movies_sql
from reelsift.plans.tagging import baselines, families, text
from reelsift.plans.tagging import sql as tagging_sql
from reelsift.streaming import detection, monitoring, ratings
from reelsift.streaming import sql as streaming_sql
from tests.support.compare import assert_matches_sql

REFERENCE_SQL = {
    csv_loads.ratings_csv_load: ingest_sql.RATING_RECORDS,
    csv_loads.movies_csv_merge: ingest_sql.MERGED_CATALOGUE,
    csv_loads.questions_csv_load: ingest_sql.QUESTION_RECORDS,
    csv_loads.tags_csv_load: ingest_sql.DELIVERED_TAG_LISTS,
    deliveries.csv_delivery_load_job: ingest_sql.DELIVERY_ACCOUNTS,
    profiling.csv_schema_inference: ingest_sql.INFERRED_COLUMN_TYPES,
    preparation.ratings_sample: movies_sql.RATINGS_SAMPLE,
    preparation.ratings_with_movies: movies_sql.RATINGS_WITH_MOVIES,
    preparation.movie_rating_vectors: movies_sql.MOVIE_RATING_VECTORS,
    neighborhood.movie_pair_similarity: movies_sql.MOVIE_PAIR_SIMILARITY,
    neighborhood.movie_nearest_neighbors: movies_sql.MOVIE_NEAREST_NEIGHBORS,
    neighborhood.item_cf_evidence: movies_sql.ITEM_CF_EVIDENCE,
    neighborhood.item_cf_user_predictions: movies_sql.ITEM_CF_USER_PREDICTIONS,
    neighborhood.item_cf_recommendations: movies_sql.ITEM_CF_RECOMMENDATIONS,
    neighborhood.item_cf_job: movies_sql.ITEM_CF_POOLED_PREDICTIONS,
    refresh.movie_neighbors_refresh: movies_sql.MOVIE_NEIGHBORS_REFRESH,
    evaluation.rating_errors_by_genre: movies_sql.RATING_ERRORS_BY_GENRE,
    evaluation.ranking_precision_per_user: movies_sql.RANKING_PRECISION_PER_USER,
    evaluation.ranking_metrics_summary: movies_sql.RANKING_METRICS_SUMMARY,
    text.question_clean_text: tagging_sql.QUESTION_CLEAN_TEXT,
    text.question_tokens: tagging_sql.QUESTION_TOKENS,
    text.question_tokens_unicode: tagging_sql.QUESTION_TOKENS_UNICODE,
    text.term_vocabulary: tagging_sql.TERM_VOCABULARY,
    text.question_tfidf: tagging_sql.QUESTION_TFIDF,
    families.tag_cooccurrence: tagging_sql.TAG_COOCCURRENCE,
    baselines.tag_majority_vote: tagging_sql.TAG_MAJORITY_VOTE,
    baselines.tag_classification_metrics: tagging_sql.TAG_CLASSIFICATION_METRICS,
    baselines.tag_recall_by_label: tagging_sql.TAG_RECALL_BY_LABEL,
    baselines.tag_roc_auc: tagging_sql.TAG_ROC_AUC,
    frames.frame_intake: camera_sql.FRAME_INTAKE,
    frames.frame_throttle: camera_sql.FRAME_THROTTLE,
    frames.frame_model_inputs: camera_sql.FRAME_MODEL_INPUTS,
    frames.frame_model_scores: camera_sql.FRAME_MODEL_SCORES,
    tensors.confident_detections: camera_sql.CONFIDENT_DETECTIONS,
    tensors.detection_replies: camera_sql.DETECTION_REPLIES,
    tensors.best_detection_center_layout: camera_sql.BEST_DETECTION_CENTER_LAYOUT,
    tensors.class_sightings_per_camera: camera_sql.CLASS_SIGHTINGS_PER_CAMERA,
    overlays.reply_overlay_job: camera_sql.REPLY_OVERLAYS,
    overlays.overlay_episodes: camera_sql.OVERLAY_EPISODES,
    timing.frame_round_trips: camera_sql.FRAME_ROUND_TRIPS,
    timing.first_reply_latency: camera_sql.FIRST_REPLY_LATENCY,
    ratings.ratings_upsert_stream: streaming_sql.CURRENT_RATINGS,
    detection.frame_detection_stream_job: streaming_sql.FRAME_DETECTIONS,
    detection.frame_throttle_stream_job: streaming_sql.KEPT_FRAMES,
    detection.camera_to_overlay_job: streaming_sql.FRAME_OVERLAYS,
    monitoring.frame_latency_stream: streaming_sql.FRAME_LATENCIES,
    monitoring.class_counts_stream: streaming_sql.HOURLY_CLASS_COUNTS,
    monitoring.camera_sessions_stream: streaming_sql.CAMERA_SESSIONS,
}

parametrize_queries = pytest.mark.parametrize(
    "query", REFERENCE_SQL, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_reference_sql_on_edge_cases(spark, odd_dir, many_slices, query):
    assert_matches_sql(query(spark, odd_dir), REFERENCE_SQL[query], odd_dir)


@parametrize_queries
def test_matches_reference_sql_on_empty_input(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), REFERENCE_SQL[query], empty_dir)
