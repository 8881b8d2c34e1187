"""Cluster tags into families by co-occurrence."""

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import Normalizer
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelsift.concurrency import map_concurrently
from reelsift.functions.sampling import hash_bucket
from reelsift.operators.ordered import with_row_number
from reelsift.operators.partitioning import PieceSizeLimits
from reelsift.operators.tuning import NothingToLearn
from reelsift.workspace import checkpoint, materialize

N_CLUSTERS = 3
CANDIDATE_CLUSTER_COUNTS = range(2, 10)
KMEANS_ITERATIONS = 20
KMEANS_SEED = 1
TAGS_PER_SALT = 256

_WEIGHTS_PER_PARTITION = PieceSizeLimits(20_000, 2_000_000)


def count_tag_pairs(
    question_tags: DataFrame, tags_per_salt: int = TAGS_PER_SALT
) -> DataFrame:
    """For each co-occurring ``tag_a`` < ``tag_b``, count questions with both tags and with each.

    The self-join is salted so that no single task generates all pairs of a heavily tagged question.
    """
    assignments = question_tags.where(F.col("tag").isNotNull()).select(
        "question_id", "tag"
    )
    assignments = materialize(assignments.distinct())
    n_salts = F.ceil(F.count("*") / tags_per_salt).cast("int").alias("n_salts")
    skewed_keys = (
        assignments.groupBy("question_id").agg(n_salts).where(F.col("n_salts") > 1)
    )
    salted_df = assignments.join(skewed_keys, "question_id", "left").fillna(
        {"n_salts": 1}
    )
    tag_salt = hash_bucket(["tag"], F.col("n_salts")).alias("salt")
    exploded_salts = F.explode(F.sequence(F.lit(0), F.col("n_salts") - 1)).alias("salt")
    left = salted_df.select("question_id", F.col("tag").alias("tag_a"), tag_salt)
    right = salted_df.select("question_id", F.col("tag").alias("tag_b"), exploded_salts)
    pairs = left.join(right, ["question_id", "salt"]).where("tag_a < tag_b")
    tag_totals = assignments.groupBy("tag").count()
    return (
        pairs.groupBy("tag_a", "tag_b")
        .agg(F.count("*").alias("n_both"))
        .join(tag_totals.toDF("tag_a", "n_a"), "tag_a")
        .join(tag_totals.toDF("tag_b", "n_b"), "tag_b")
        .select("tag_a", "tag_b", "n_both", "n_a", "n_b")
    )


def build_tag_vectors(pairs: DataFrame) -> DataFrame:
    """Return each ``tag`` from ``count_tag_pairs`` with ``n_partners`` and unit-norm ``features``.

    The weights are TF-IDF style: for each co-occurring tag, the number of shared questions times
    that tag's inverse frequency as a partner. Vectors are sparse and never larger than a centroid.
    """
    both_directions = F.expr("stack(2, tag_a, tag_b, tag_b, tag_a) AS (tag, partner)")
    edges = materialize(pairs.select(both_directions, "n_both"))
    partners = materialize(
        with_row_number(edges.groupBy("partner").count(), [], ["partner"], "slot")
    )
    n_tags, n_weights = partners.agg(F.count("*"), F.sum("count")).first()
    if n_tags == 0:
        raise NothingToLearn("no two tags share a question")

    weight = F.col("n_both") * F.log((n_tags + 1) / (F.col("count") + 1))
    entry = F.struct("slot", weight.alias("weight"))
    n_partitions = _WEIGHTS_PER_PARTITION.fixed_count(n_weights)
    by_tag = (
        edges.join(partners, "partner").repartition(n_partitions, "tag").groupBy("tag")
    )
    weights_df = by_tag.agg(
        F.count("*").alias("n_partners"),
        _sparse_vector(n_tags, F.sort_array(F.collect_list(entry))).alias("weights"),
    )
    vectors = Normalizer(inputCol="weights", outputCol="features").transform(weights_df)
    return checkpoint(vectors.drop("weights").sortWithinPartitions("tag"))


def cluster_tags(vectors: DataFrame, k: int = N_CLUSTERS) -> DataFrame:
    """Cluster the tag vectors with k-means and add ``cluster_no``."""
    kmeans = KMeans(
        k=k, maxIter=KMEANS_ITERATIONS, seed=KMEANS_SEED, predictionCol="cluster_no"
    )
    return kmeans.fit(vectors).transform(vectors)


def compare_cluster_counts(
    vectors: DataFrame, k_values: Sequence[int] = CANDIDATE_CLUSTER_COUNTS
) -> DataFrame:
    """Return the clusters and mean ``silhouette`` per ``k``; ``is_best`` flags the top score."""

    def cluster_and_score(k: int) -> tuple[DataFrame, float]:
        clustered_df = cluster_tags(vectors, k)
        min_cluster, max_cluster = clustered_df.agg(
            F.min("cluster_no"), F.max("cluster_no")
        ).first()
        evaluator = ClusteringEvaluator(predictionCol="cluster_no")
        return clustered_df, (
            evaluator.evaluate(clustered_df) if min_cluster < max_cluster else 0.0
        )

    results = dict(
        zip(
            k_values,
            map_concurrently(vectors.sparkSession, cluster_and_score, k_values),
        )
    )
    best_k = max(sorted(results), key=lambda k: results[k][1])
    result_dfs = [
        clustered_df.select(
            F.lit(k).alias("k"),
            "tag",
            "cluster_no",
            F.lit(silhouette).alias("silhouette"),
            F.lit(k == best_k).alias("is_best"),
        )
        for k, (clustered_df, silhouette) in results.items()
    ]
    return reduce(DataFrame.union, result_dfs)


def _sparse_vector(size: int, entries: Column) -> Column:
    """Build a sparse vector column via JSON, since MLlib has no column function for this."""
    vector = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        entries["slot"].alias("indices"),
        entries["weight"].alias("values"),
    )
    vector_json = F.to_json(F.struct(vector.alias("vector")))
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]
