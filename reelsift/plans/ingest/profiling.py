"""Data profiling jobs: schema inference and approximate distinct counts."""

from pyspark.sql import DataFrame, SparkSession

from reelsift.operators.csv_records import infer_column_types
from reelsift.operators.sketches import estimate_distinct_counts
from reelsift.sources.tables import read_csv_pieces, read_table


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV file, showing where malformed values widen a type."""
    return infer_column_types(read_csv_pieces(spark, data_dir))


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users, movies, user-movie pairs, questions and tags."""
    rating_keys = {
        "users": ["user_id"],
        "movies": ["movie_id"],
        "pairs": ["user_id", "movie_id"],
    }
    tag_keys = {"questions": ["question_id"], "tags": ["tag"]}
    return estimate_distinct_counts(
        read_table(spark, data_dir, "ratings"), rating_keys
    ).union(
        estimate_distinct_counts(read_table(spark, data_dir, "question_tags"), tag_keys)
    )
