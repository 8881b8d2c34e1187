"""Corpus table readers and the input cleaning rules shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.operators.keyed import deduplicate_by_key


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<name>.parquet`` from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Check whether a row's ``doc_id`` is in the 20% holdout set reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def read_trusted_doc_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids marked as high quality in the ``labels`` table, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.where((F.col("quality") == 1) & ~is_held_out()).select("doc_id")


def sanitize_text(column: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return one row per id.

    Rows with a null id are dropped, since results could not reference them. Among rows that share
    an id, identical or not, the one whose JSON representation sorts first is kept.
    """
    return deduplicate_by_key(
        df.where(F.col(key).isNotNull()), key, F.to_json(F.struct("*"))
    )


def prepare_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, applying ``deduplicate_by_id`` and ``sanitize_text``."""
    deduped = deduplicate_by_id(docs.select(F.col("doc_id").cast("bigint"), "text"))
    return deduped.select("doc_id", sanitize_text("text").alias("text"))
