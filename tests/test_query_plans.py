"""Test that physical plans keep the properties needed to scale to large tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from reelsift.operators.movies.item_cf import with_neighbor_ratings
from reelsift.operators.movies.neighbors import nearest_neighbors
from reelsift.operators.overlaps import TilingConfig
from reelsift.plans.camera import tensors, timing
from reelsift.plans.movies.inputs import load_pairs
from reelsift.plans.tagging import baselines, families
from reelsift.workspace import materialize
from tests.support.settings import spark_settings


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        tensors.best_detection_center_layout,
        tensors.class_sightings_per_camera,
        timing.frame_round_trips,
    ],
)
def test_tensors_and_payloads_are_not_shuffled(spark, small_dir, plan_of, query):
    exchange_inputs = re.findall(
        r"\) Exchange\nInput.*", plan_of(query(spark, small_dir))
    )
    assert exchange_inputs and not re.search("tensor|payload", "".join(exchange_inputs))


@pytest.mark.parametrize(
    "query",
    [
        baselines.tag_majority_vote,
        baselines.tag_classification_metrics,
        baselines.tag_recall_by_label,
        baselines.tag_roc_auc,
        families.tag_cooccurrence,
    ],
)
def test_keyword_and_tag_pair_queries_use_no_python_udfs(
    spark, small_dir, plan_of, monkeypatch, query
):
    write_plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        write_plans.append(plan_of(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    all_plans = plan_of(query(spark, small_dir)) + "".join(write_plans)
    assert not re.search("EvalPython|InPandas|InArrow", all_plans)


def test_neighbors_use_partial_top_k_before_shuffle(spark, small_dir, plan_of):
    plan = plan_of(
        nearest_neighbors(load_pairs(spark, small_dir), tiling=TilingConfig(100))
    )
    assert "row_number(), 5, Partial" in plan
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


def test_hot_movie_uses_skew_join_when_neighbors_are_not_broadcast(spark, plan_of):
    user_id = F.col("id")
    movie_id = F.when(user_id % 3 > 0, 0).otherwise(user_id)
    ratings_df = spark.range(30_000, numPartitions=8).select(
        user_id, movie_id, F.lit(3.0)
    )
    pairs_df = materialize(ratings_df.toDF("user_id", "movie_id", "rating"))
    neighbors_df = spark.range(30_000).selectExpr(
        "id AS movie_id", "id + 1 AS neighbor_id"
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.files.maxPartitionBytes": "1m",
    }
    with spark_settings(spark, settings):
        neighbor_ratings_df = with_neighbor_ratings(
            pairs_df, pairs_df, materialize(neighbors_df)
        )
        assert len(neighbor_ratings_df.collect()) == 30_000
        assert "skew=true" in plan_of(neighbor_ratings_df)
