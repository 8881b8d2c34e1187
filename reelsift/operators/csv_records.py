"""Validate and profile CSV files, stored one per row as ``file_name`` and ``csv_text``."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsift.functions.csv_text import (
    as_bigint,
    as_double,
    as_int,
    as_utc_time,
    split_fields,
    split_records,
)

# Ordered from narrowest to widest: a column gets the first type that parses all of its values.
TYPE_PARSERS = {
    "int": as_int,
    "bigint": as_bigint,
    "double": as_double,
    "timestamp": as_utc_time,
}


@dataclass(frozen=True)
class CsvField:
    """A CSV field to extract, as text or converted by ``parse``, which returns null on failure."""

    name: str
    parse: Callable[[Column], Column] | None = None
    required: bool = False


def parse_records(files: DataFrame, schema: Sequence[CsvField | None]) -> DataFrame:
    """Parse each record into ``file_name``, ``is_valid``, and typed fields or ``raw_text``.

    ``schema`` has one entry per field; None drops a field without validating it. A valid record
    has exactly those fields, each well-formed or, if optional, empty.
    """
    records = _explode_records(files).where("record_no > 0")
    is_valid = F.size("fields") == len(schema)
    values = {}
    for position, field in enumerate(schema):
        if field is not None:
            text = F.get("fields", position)
            values[field.name] = field.parse(text) if field.parse else text
            is_parsed = F.col(field.name).isNotNull()
            is_valid &= is_parsed if field.required else is_parsed | text.isNull()
    validated = records.withColumns(values).withColumn("is_valid", is_valid)
    return validated.select(
        "file_name",
        "is_valid",
        *[F.when(F.col("is_valid"), F.col(name)).alias(name) for name in values],
        F.when(~F.col("is_valid"), F.col("raw_text")).alias("raw_text"),
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Return ``n_values`` and the ``inferred_type`` that fits them all, per file and column.

    Records whose field count differs from the header's are skipped.
    """
    records = _explode_records(files)
    cells = records.select(
        "file_name",
        (F.col("record_no") == 0).alias("is_header"),
        F.posexplode(F.when(F.size("fields") == F.col("n_columns"), F.col("fields"))),
    )
    value = F.when(~F.col("is_header"), F.col("col"))
    column_stats = cells.groupBy("file_name", F.col("pos").alias("column_no")).agg(
        F.max(F.when(F.col("is_header"), F.col("col"))).alias("column_name"),
        F.count(value).alias("n_values"),
        *[
            F.count(parse(value)).alias(f"n_{type_name}")
            for type_name, parse in TYPE_PARSERS.items()
        ],
    )
    inferred_type = F.when(F.col("n_values") == 0, "string")
    for type_name in TYPE_PARSERS:
        inferred_type = inferred_type.when(
            F.col(f"n_{type_name}") == F.col("n_values"), type_name
        )
    return column_stats.select(
        "file_name",
        "column_no",
        "column_name",
        "n_values",
        inferred_type.otherwise("string").alias("inferred_type"),
    )


def _explode_records(files: DataFrame) -> DataFrame:
    """Explode files into records with ``fields``, rebalancing because file sizes may be skewed."""
    with_records = files.select("file_name", split_records("csv_text").alias("records"))
    with_column_count = with_records.withColumn(
        "n_columns", F.size(split_fields(F.get("records", 0)))
    )
    records = with_column_count.select(
        "file_name",
        "n_columns",
        F.posexplode_outer("records").alias("record_no", "raw_text"),
    )
    return records.hint("rebalance").withColumn("fields", split_fields("raw_text"))
