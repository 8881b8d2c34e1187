"""Tag co-occurrence and clustering jobs."""

from pyspark.sql import DataFrame, SparkSession

from reelsift.operators.tagging.families import (
    cluster_tags,
    compare_cluster_counts,
    count_tag_pairs,
    build_tag_vectors,
)
from reelsift.plans.guards import handle_empty_training_set
from reelsift.sources.tables import read_table


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the questions for each co-occurring tag pair, along with each tag's total."""
    return count_tag_pairs(read_table(spark, data_dir, "question_tags"))


@handle_empty_training_set("tag string, n_partners bigint, cluster_no int")
def tag_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tags into three clusters based on their co-occurrence vectors."""
    return cluster_tags(build_tag_vectors(tag_cooccurrence(spark, data_dir))).drop(
        "features"
    )


@handle_empty_training_set(
    "k int, tag string, cluster_no int, silhouette double, is_best boolean"
)
def tag_cluster_count_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tags for each k from 2 to 9, and flag the k with the best silhouette score."""
    return compare_cluster_counts(build_tag_vectors(tag_cooccurrence(spark, data_dir)))
