"""Streaming upserts of movie ratings."""

from pyspark.sql import DataFrame, SparkSession

from reelsift.operators.movies.ratings import is_complete_rating, latest_ratings
from reelsift.sources.outputs import Outputs
from reelsift.sources.schemas import SCHEMAS
from reelsift.sources.tables import stream_table
from reelsift.streaming.batches import run_batches


def ratings_upsert_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest rating per user and movie. A late, older rating never replaces a newer one.

    Writes ``current_ratings`` and routes incomplete rows to ``rejected_ratings``.
    """
    outputs = Outputs(spark, output_dir)
    current_table = outputs.stored(
        "current_ratings", SCHEMAS["ratings"], latest_ratings
    )
    rejected_table = outputs.stored("rejected_ratings", SCHEMAS["ratings"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rejected_table.write(batch_id, batch_df.where(~is_complete_rating()))
        current_table.write(batch_id, batch_df.where(is_complete_rating()))

    return run_batches(
        stream_table(spark, data_dir, "ratings"), process_batch, current_table, every
    )
