"""Readers that load directories of raw files as tables: camera frames and CSV exports."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from reelsift.functions.csv_text import first_record
from reelsift.operators.ordered import with_preceding_sum
from reelsift.workspace import materialize_and_clean_up

Reader = DataFrameReader | DataStreamReader
FileFilter = Callable[[DataFrame], DataFrame]

WHOLE_FILE_BYTES_SETTING = "spark.reelsift.maxWholeFileBytes"
WHOLE_FILE_BYTES = 16 << 20

_RECORDS_PER_PIECE = 2_000
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def read_frame_files(reader: Reader, folder: str) -> DataFrame:
    """Read ``<camera_id>/<frame_id>.jpg`` files as frames.

    The file modification time is used for both ``sent_at`` and ``received_at``. Images whose
    paths do not match the pattern are skipped; ``find_misnamed_frame_files`` lists them.
    """
    frames_df = _read_files(reader, folder, "*.jpg").select(
        *_frame_id_columns(),
        F.col("modificationTime").alias("sent_at"),
        F.col("modificationTime").alias("received_at"),
        F.col("content").alias("payload"),
    )
    return frames_df.dropna(subset=["frame_id", "camera_id"])


def find_misnamed_frame_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` of each image whose camera ID or frame ID cannot be parsed from it."""
    parsed_df = _read_files(spark.read, folder, "*.jpg").select(
        "path", *_frame_id_columns()
    )
    return parsed_df.where("frame_id IS NULL OR camera_id IS NULL").select("path")


def read_csv_deliveries(reader: Reader, folder: str) -> DataFrame:
    """Read ``<dataset>/<file_name>`` CSV files, one whole file per row."""
    return _decode_csv_files(_read_files(reader, folder, "*.csv"))


def read_delivery_pieces(
    spark: SparkSession, folder: str, file_filter: FileFilter
) -> DataFrame:
    """Read the CSV files that pass ``file_filter``, splitting large files into one row per chunk.

    Returns the columns of ``read_csv_deliveries`` plus the chunk index ``piece_no``. A file larger
    than ``spark.reelsift.maxWholeFileBytes`` is read by multiple tasks and split at record
    boundaries. Each chunk starts with the file's header.
    """
    max_bytes = int(spark.conf.get(WHOLE_FILE_BYTES_SETTING, str(WHOLE_FILE_BYTES)))
    files_df = _read_files(spark.read, folder, "*.csv")
    is_large = F.col("length") > max_bytes
    small_files_df = file_filter(
        _decode_csv_files(files_df.where(~is_large))
    ).withColumn("piece_no", F.lit(0))
    if file_filter(files_df.where(is_large).select(_delivery_name_columns())).isEmpty():
        return small_files_df

    text_df = spark.read.text(
        folder, lineSep="\n", pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    lines_df = text_df.where(F.col("_metadata.file_size") > max_bytes).select(
        F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))).alias(
            "path"
        ),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line_id"),
        F.col("value").alias("line"),
    )
    filtered_df = file_filter(lines_df.select("*", *_delivery_name_columns())).select(
        lines_df.columns
    )
    chunks_df = materialize_and_clean_up(
        spark, lambda: _split_at_record_boundaries(filtered_df)
    )
    headers_df = chunks_df.where("piece_no = 0").select(
        "path", first_record("csv_text").alias("header")
    )
    header = F.when(F.col("piece_no") > 0, F.col("header"))
    large_files_df = chunks_df.join(F.broadcast(headers_df), "path").select(
        *_delivery_name_columns(),
        F.concat_ws("\r\n", header, "csv_text").alias("csv_text"),
        "piece_no",
    )
    return small_files_df.unionByName(large_files_df)


def _split_at_record_boundaries(lines_df: DataFrame) -> DataFrame:
    """Group lines into chunks. A non-empty line ends a record if the running quote count is even."""
    order_cols = ["block", "line_id"]
    n_quotes = F.regexp_count("line", F.lit('"'))
    quote_counts_df = with_preceding_sum(
        lines_df, ["path"], order_cols, n_quotes, "quotes_before"
    )
    ends_record = ((F.col("quotes_before") + n_quotes) % 2 == 0) & ~F.col("line").isin(
        "", "\r"
    )
    numbered_df = with_preceding_sum(
        quote_counts_df, ["path"], order_cols, ends_record.cast("int"), "record_no"
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct(*order_cols, "line")))["line"]
    piece_no = F.expr(f"record_no div {_RECORDS_PER_PIECE}").alias("piece_no")
    return numbered_df.groupBy("path", piece_no).agg(
        F.concat(F.array_join(sorted_lines, "\n"), F.lit("\n")).alias("csv_text")
    )


def _decode_csv_files(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        *_delivery_name_columns(), F.col("content").cast("string").alias("csv_text")
    )


def _delivery_name_columns() -> list[Column]:
    return [_path_part(-1).alias("file_name"), _path_part(-2).alias("dataset")]


def _read_files(reader: Reader, folder: str, pattern: str) -> DataFrame:
    reader = reader.format("binaryFile").schema(_FILE_SCHEMA)
    return reader.options(recursiveFileLookup=True, pathGlobFilter=pattern).load(folder)


def _path_part(position: int) -> Column:
    return F.split_part("path", F.lit("/"), F.lit(position))


def _frame_id_columns() -> list[Column]:
    frame_id = F.regexp_replace(_path_part(-1), r"\.jpg$", "").try_cast("bigint")
    return [
        frame_id.alias("frame_id"),
        _path_part(-2).try_cast("bigint").alias("camera_id"),
    ]
