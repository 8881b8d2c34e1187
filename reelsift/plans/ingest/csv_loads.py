"""Incremental loads of the CSV files in ``csv_exports`` into typed tables.

Runs that share an output directory load each file only once. In that directory, each job tracks
file names in ``loaded_files`` and stores invalid records in ``rejected`` with their file name and
raw text.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.functions.csv_text import as_bigint, as_double, as_epoch_time
from reelsift.operators.csv_records import CsvField, parse_records
from reelsift.operators.tagging.tags import build_tag_lists, count_tag_uses
from reelsift.sources.outputs import Outputs
from reelsift.sources.schemas import SCHEMAS
from reelsift.sources.stored_table import StoredTable, keep_all
from reelsift.sources.tables import read_csv_pieces, read_table
from reelsift.workspace import materialize

# CSV fields of each dataset, in column order. A question's owner and date columns are skipped.
LAYOUTS = {
    "ratings": (
        CsvField("user_id", as_bigint),
        CsvField("movie_id", as_bigint),
        CsvField("rating", as_double),
        CsvField("rated_at", as_epoch_time),
    ),
    "movies": (
        CsvField("movie_id", as_bigint, required=True),
        CsvField("title"),
        CsvField("genres"),
    ),
    "questions": (
        CsvField("question_id", as_bigint),
        None,
        None,
        None,
        CsvField("score", as_bigint),
        CsvField("title"),
        CsvField("body"),
    ),
    "tags": (CsvField("question_id", as_bigint, required=True), CsvField("tag")),
}

_RATINGS_SCHEMA = f"file_name string, {SCHEMAS['ratings']}"
_QUESTIONS_SCHEMA = (
    "file_name string, question_id bigint, score bigint, title string, body string"
)
_CATALOGUE_SCHEMA = f"{SCHEMAS['movies']}, file_name string, was_listed boolean"
_TAG_LISTS_SCHEMA = "question_id bigint, n_records bigint, tags array<string>"


def ratings_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append valid records from new rating files to ``ratings`` and return all records so far."""
    return _load_records(
        Outputs(spark, output_dir), data_dir, "ratings", _RATINGS_SCHEMA
    )


def questions_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append valid records from new question files to ``questions`` and return all records so far.

    Records may span multiple lines. The ID, score, title and body fields are kept.
    """
    return _load_records(
        Outputs(spark, output_dir), data_dir, "questions", _QUESTIONS_SCHEMA
    )


def movies_csv_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected movies into ``catalogue``, a persisted copy of the movies table.

    On conflict, the file whose name sorts last takes precedence, regardless of load order.
    ``origin`` indicates whether a movie was 'inserted', 'updated' or 'kept'.
    """
    outputs = Outputs(spark, output_dir)
    catalogue = outputs.stored("catalogue", _CATALOGUE_SCHEMA, _merge_movie_deliveries)

    def build_upserts(records: DataFrame) -> DataFrame:
        incoming = records.withColumn("was_listed", F.lit(False))
        if catalogue.n_batches() > 0:
            return incoming
        existing = read_table(spark, data_dir, "movies").withColumn(
            "was_listed", F.lit(True)
        )
        return incoming.unionByName(existing, allowMissingColumns=True)

    _load_new_files(outputs, data_dir, "movies", catalogue, build_upserts)
    origin = F.when(F.col("file_name").isNull(), "kept").when(
        F.col("was_listed"), "updated"
    )
    return catalogue.read().select(
        "movie_id", "title", "genres", origin.otherwise("inserted").alias("origin")
    )


def tags_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge records from new tag files into ``tag_lists``, with one sorted list per question."""
    outputs = Outputs(spark, output_dir)
    tag_lists = outputs.stored("tag_lists", _TAG_LISTS_SCHEMA, _merge_tag_lists)
    _load_new_files(
        outputs,
        data_dir,
        "tags",
        tag_lists,
        lambda records: build_tag_lists(count_tag_uses(records)),
    )
    return tag_lists.read()


def _load_records(
    outputs: Outputs, data_dir: str, dataset: str, schema: str
) -> DataFrame:
    table = outputs.stored(dataset, schema)
    rejected = _load_new_files(
        outputs, data_dir, dataset, table, lambda records: records
    )
    valid = table.read()
    data_cols = valid.drop("file_name").columns
    invalid = rejected.read().select("file_name", F.lit(False).alias("is_valid"))
    flagged = valid.select("file_name", F.lit(True).alias("is_valid"), *data_cols)
    return flagged.unionByName(invalid, allowMissingColumns=True)


def _load_new_files(
    outputs: Outputs,
    data_dir: str,
    dataset: str,
    table: StoredTable,
    transform: Callable[[DataFrame], DataFrame],
) -> StoredTable:
    """Load new files into ``table`` as a single batch and return the table of rejected records.

    A batch's file names are written first and ``table`` last. After a crash, the next run can
    therefore replay the incomplete batch with the same files before starting a new one.
    """
    loaded_files = outputs.stored(
        f"loaded_files/{dataset}", "file_name string", keep_all
    )
    rejected = outputs.stored(
        f"rejected/{dataset}", "file_name string, raw_text string"
    )
    files = read_table(outputs.spark, data_dir, "csv_exports").where(
        F.col("dataset") == dataset
    )

    def filter_to_batch(batch_no: int, df: DataFrame) -> DataFrame:
        dataset_rows = df.where(F.col("dataset") == dataset)
        return dataset_rows.join(
            loaded_files.read_batch(batch_no), "file_name", "left_semi"
        )

    def process_pending_batches() -> None:
        for batch_no in range(table.n_batches(), loaded_files.n_batches()):
            batch = read_csv_pieces(
                outputs.spark, data_dir, partial(filter_to_batch, batch_no)
            )
            records = materialize(parse_records(batch, LAYOUTS[dataset]))
            rejected.write(batch_no, records.where("NOT is_valid"))
            table.write(batch_no, transform(records.where("is_valid")))

    process_pending_batches()
    new_files = files.select("file_name")
    if loaded_files.n_batches() > 0:
        new_files = new_files.join(loaded_files.read(), "file_name", "left_anti")
        if new_files.isEmpty():
            return rejected
    loaded_files.write(loaded_files.n_batches(), new_files)
    process_pending_batches()
    return rejected


def _merge_movie_deliveries(movies: DataFrame) -> DataFrame:
    merged = movies.groupBy("movie_id").agg(
        F.max(F.struct("file_name", "title", "genres")).alias("latest"),
        F.bool_or("was_listed").alias("was_listed"),
    )
    return merged.select("movie_id", "latest.*", "was_listed")


def _merge_tag_lists(lists: DataFrame) -> DataFrame:
    return lists.groupBy("question_id").agg(
        F.sum("n_records").alias("n_records"),
        F.sort_array(F.flatten(F.collect_list("tags"))).alias("tags"),
    )
