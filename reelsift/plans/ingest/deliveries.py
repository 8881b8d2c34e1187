"""Ingestion of mixed CSV deliveries, with each file's dataset detected from its header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.concurrency import map_concurrently
from reelsift.functions.csv_text import as_bigint, as_double
from reelsift.operators.csv_headers import (
    UNKNOWN_KIND,
    parse_records_by_header,
    classify_files,
)
from reelsift.operators.csv_records import CsvField
from reelsift.sources.outputs import Outputs
from reelsift.sources.tables import read_csv_pieces
from reelsift.workspace import materialize

# Required header columns per dataset, ID column first. The first matching dataset is used.
FIELDS_BY_DATASET = {
    "ratings": {
        "userId": CsvField("user_id", as_bigint),
        "movieId": CsvField("movie_id", as_bigint),
        "rating": CsvField("rating", as_double),
    },
    "movies": {
        "movieId": CsvField("movie_id", as_bigint),
        "title": CsvField("title"),
        "genres": CsvField("genres"),
    },
    "questions": {
        "Id": CsvField("question_id", as_bigint),
        "Score": CsvField("score", as_bigint),
        "Title": CsvField("title"),
        "Body": CsvField("body"),
    },
    "tags": {"Id": CsvField("question_id", as_bigint), "Tag": CsvField("tag")},
}


def csv_delivery_load_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load CSV files based on their headers and count the valid and invalid records per file.

    Writes ``ratings``, ``movies``, ``questions``, ``tags`` and the ``rejected`` records. Reports
    ``unrecognized`` files, each with its closest matching dataset and the columns it is missing.
    """
    outputs = Outputs(spark, output_dir)
    classified = classify_files(read_csv_pieces(spark, data_dir), FIELDS_BY_DATASET)
    first_chunks = classified.where("piece_no = 0")
    file_metadata = first_chunks.select(
        "file_name", "kind", "closest_kind", "missing_columns"
    )
    files, records = map_concurrently(
        spark,
        materialize,
        [file_metadata, parse_records_by_header(classified, FIELDS_BY_DATASET)],
    )
    tables = {
        kind: records.where(F.col(kind).isNotNull()).select(f"{kind}.*")
        for kind in FIELDS_BY_DATASET
    }
    tables["rejected"] = records.where("NOT is_valid").select("file_name", "raw_text")
    map_concurrently(spark, lambda name: outputs.table(name, tables[name]), tables)
    outputs.report(
        "unrecognized", files.where(F.col("kind") == UNKNOWN_KIND).drop("kind")
    )

    record_id = F.coalesce(
        *[F.col(kind)[tables[kind].columns[0]] for kind in FIELDS_BY_DATASET]
    )
    record_stats = records.groupBy("file_name").agg(
        F.count_if("is_valid").alias("n_valid"),
        F.count_if(~F.col("is_valid")).alias("n_invalid"),
        F.min(record_id).alias("min_id"),
        F.max(record_id).alias("max_id"),
    )
    file_summary = files.select("file_name", "kind").join(
        record_stats, "file_name", "left"
    )
    return file_summary.fillna({"n_valid": 0, "n_invalid": 0})
