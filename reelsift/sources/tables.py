"""Batch and streaming readers for the input tables in a data directory.

A table is read from ``<name>.parquet``, which can be a file or a directory. If that is missing,
the reader falls back to ``<name>.csv`` (``tags.csv`` for ``question_tags``), optionally
capitalized. ``frames`` and ``csv_exports`` can also be directories of raw files named after the
table.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import LongType, StringType, StructField, StructType

from reelsift.sources.files import exists, is_file
from reelsift.sources.loose_files import (
    FileFilter,
    Reader,
    read_csv_deliveries,
    read_delivery_pieces,
    read_frame_files,
)
from reelsift.sources.schemas import CSV_COLUMN_ALIASES, OPTIONAL_CSV_COLUMNS, SCHEMAS

BATCH_BYTES_SETTING = "spark.reelsift.maxBytesPerBatch"
BATCH_BYTES = 256 << 30

_DATASET_ALIASES = {"question_tags": "tags"}
_LOOSE_FILE_READERS = {"frames": read_frame_files, "csv_exports": read_csv_deliveries}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a batch DataFrame."""
    return _load_table(spark, spark.read, data_dir, name)


def read_csv_pieces(
    spark: SparkSession, data_dir: str, file_filter: FileFilter = lambda df: df
) -> DataFrame:
    """Read ``csv_exports``, splitting large raw files into chunks indexed by ``piece_no`` from 0.

    ``file_filter`` selects rows by ``file_name`` and ``dataset`` before any file is split.
    """
    name = "csv_exports"
    files_df = read_table(spark, data_dir, name)
    if any(
        exists(spark, f"{data_dir}/{file_name}")
        for file_name in _candidate_file_names(name)
    ):
        return file_filter(files_df).withColumn("piece_no", F.lit(0))
    return read_delivery_pieces(spark, f"{data_dir}/{name}", file_filter)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, whole_backlog: bool = False
) -> DataFrame:
    """Read a table as a stream that also picks up newly added files.

    A backlog is processed in micro-batches of ``spark.reelsift.maxBytesPerBatch`` to limit
    reprocessing after a failure. Jobs that order rows across files should set ``whole_backlog``
    to process it in a single micro-batch.
    """
    max_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    options = {} if whole_backlog else {"maxBytesPerTrigger": max_bytes}
    return _load_table(spark, spark.readStream.options(**options), data_dir, name)


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a model's table to the driver, raising ``ValueError`` if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"a model can hold at most {max_rows} {description}")
    return rows


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows, such as values from a fitted model."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def _candidate_file_names(name: str) -> list[str]:
    dataset = _DATASET_ALIASES.get(name, name)
    return [f"{name}.parquet", f"{dataset}.csv", f"{dataset.capitalize()}.csv"]


def _load_table(
    spark: SparkSession, reader: Reader, data_dir: str, name: str
) -> DataFrame:
    for file_name in _candidate_file_names(name):
        path = f"{data_dir}/{file_name}"
        if exists(spark, path):
            if isinstance(reader, DataStreamReader) and is_file(spark, path):
                # File streams only accept directories and globs, so match the file with a glob.
                path = f"{data_dir}/{{{file_name}}}"
            if file_name.endswith(".csv"):
                return _read_csv(spark, reader, path, name)
            return reader.schema(SCHEMAS[name]).parquet(path)
    if name in _LOOSE_FILE_READERS and exists(spark, f"{data_dir}/{name}"):
        return _LOOSE_FILE_READERS[name](reader, f"{data_dir}/{name}")
    raise FileNotFoundError(f"there is no table {name} in {data_dir}")


def _read_csv(spark: SparkSession, reader: Reader, path: str, name: str) -> DataFrame:
    """Read a CSV table, matching columns by header name. Values of the wrong type become null.

    All files in a directory must have the same header; a mismatch fails the job.
    """
    # Multi-line CSV files are not splittable, so enable multiLine only for questions.
    options = {"header": True, "escape": '"', "multiLine": name == "questions"}
    header = spark.read.options(**options).csv(path).columns
    header_lookup = {_normalize_column_name(csv_col): csv_col for csv_col in header}
    csv_types = dict.fromkeys(header, StringType())
    columns = []
    for field in StructType.fromDDL(SCHEMAS[name]):
        expected_name = CSV_COLUMN_ALIASES.get(field.name, field.name)
        if csv_col := header_lookup.get(
            _normalize_column_name(expected_name)
        ) or header_lookup.get(_normalize_column_name(field.name)):
            is_epoch_seconds = _normalize_column_name(csv_col) == "timestamp"
            csv_types[csv_col] = LongType() if is_epoch_seconds else field.dataType
        elif field.name not in OPTIONAL_CSV_COLUMNS:
            raise ValueError(
                f"{path} has no column {expected_name}; its header is {', '.join(header)}"
            )
        value = F.col(f"`{csv_col}`") if csv_col else F.lit(None)
        columns.append(value.try_cast(field.dataType).alias(field.name))
    schema = StructType(
        [StructField(csv_col, data_type) for csv_col, data_type in csv_types.items()]
    )
    return (
        reader.options(**options, enforceSchema=False)
        .schema(schema)
        .csv(path)
        .select(columns)
    )


def _normalize_column_name(name: str) -> str:
    return name.lower().replace("_", "")
