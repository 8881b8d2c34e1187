"""Classify CSV files, stored one per row, and resolve their columns by header name."""

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsift.functions.csv_text import first_record, split_fields, split_records
from reelsift.operators.csv_records import CsvField

UNKNOWN_KIND = "unknown"

SchemasByKind = Mapping[str, Mapping[str, CsvField]]


def classify_files(files: DataFrame, schemas: SchemasByKind) -> DataFrame:
    """Add ``header``, ``closest_kind``, its ``missing_columns``, and ``kind``.

    ``schemas`` maps each kind's required header names to fields. Matching ignores column order
    and ASCII case. A file gets the first kind with no missing columns, or 'unknown' otherwise.
    """
    lowercase_header = F.translate(
        first_record("csv_text"), string.ascii_uppercase, string.ascii_lowercase
    )
    candidates = []
    for priority, (kind, schema) in enumerate(schemas.items()):
        missing = F.array_compact(
            F.array([F.when(_header_index(name) < 0, name) for name in schema])
        )
        missing_ratio = (F.size(missing) / len(schema)).alias("share")
        candidates.append(
            F.struct(
                missing_ratio,
                F.lit(priority),
                F.lit(kind).alias("kind"),
                missing.alias("of"),
            )
        )
    best_match = F.array_min(F.array(candidates))
    return files.withColumn("header", split_fields(lowercase_header)).withColumns(
        {
            "closest_kind": best_match["kind"],
            "missing_columns": best_match["of"],
            "kind": F.when(best_match["share"] == 0, best_match["kind"]).otherwise(
                UNKNOWN_KIND
            ),
        }
    )


def parse_records_by_header(
    classified_files: DataFrame, schemas: SchemasByKind
) -> DataFrame:
    """Parse each record into ``file_name``, ``is_valid``, and a struct named after its kind.

    A valid record has as many fields as its header, and each schema field is well-formed or, if
    optional, empty. Invalid records have ``raw_text`` instead of the struct.
    """
    indices_by_kind = [
        F.when(F.col("kind") == kind, F.array([_header_index(name) for name in schema]))
        for kind, schema in schemas.items()
    ]
    resolved = classified_files.withColumns(
        {"places": F.coalesce(*indices_by_kind), "width": F.size("header")}
    )
    exploded_records = F.posexplode_outer(split_records("csv_text")).alias(
        "record_no", "raw_text"
    )
    records = (
        resolved.select("file_name", "kind", "places", "width", exploded_records)
        .where("record_no > 0")
        .hint("rebalance")
        .withColumn("fields", split_fields("raw_text"))
        .withColumns(
            {
                kind: _parse_typed_struct(kind, schema)
                for kind, schema in schemas.items()
            }
        )
    )
    is_valid = F.array_contains(
        F.array([F.col(kind).isNotNull() for kind in schemas]), True
    )
    raw_text = F.when(~is_valid, F.col("raw_text")).alias("raw_text")
    return records.select("file_name", is_valid.alias("is_valid"), *schemas, raw_text)


def _header_index(name: str) -> Column:
    return (F.array_position("header", name.lower()) - 1).cast("int")


def _parse_typed_struct(kind: str, schema: Mapping[str, CsvField]) -> Column:
    is_valid = (F.col("kind") == kind) & (F.size("fields") == F.col("width"))
    values = []
    for index, field in enumerate(schema.values()):
        text = F.get("fields", F.get("places", index))
        value = field.parse(text) if field.parse else text
        is_valid &= (
            value.isNotNull() if field.required else value.isNotNull() | text.isNull()
        )
        values.append(value.alias(field.name))
    return F.when(is_valid, F.struct(values))
