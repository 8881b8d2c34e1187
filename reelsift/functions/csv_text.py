"""Parse CSV stored in a string column and cast its fields strictly.

Spark's CSV reader trims values, coerces them and pads short records. A load that must account
for every malformed record needs the raw field values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_RECORD_PATTERN = r'(?:[^"\n]++|"[^"]*+")++'
_FIELD_PATTERN = r',((?:[^",]++|"[^"]*+")*+)'

_INTEGER_PATTERN = r"[+-]?\d++"
_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_EPOCH_SECONDS_PATTERN = r"[+-]?\d{1,10}"
_UTC_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:[0-5]\d:[0-5]\dZ"


def split_records(csv_text: Column | str) -> Column:
    """Split CSV text into non-empty records, header first. Quoted line breaks are kept as LF."""
    return F.regexp_extract_all(
        F.replace(csv_text, F.lit("\r\n"), F.lit("\n")), F.lit(_RECORD_PATTERN), 0
    )


def first_record(csv_text: Column | str) -> Column:
    """Return the first non-empty record, or an empty string, without scanning the rest."""
    return F.regexp_extract(
        csv_text, r'\A(?:\r?\n)*+((?:[^"\r\n]++|\r(?!\n)|"[^"]*+")*+)', 1
    )


def split_fields(record: Column | str) -> Column:
    """Split a record into unquoted fields, converting empty fields to null."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_PATTERN), 1
    )
    return F.transform(fields, _unquote)


def as_int(field: Column) -> Column:
    """Parse optionally signed digits as a 32-bit integer; return null if invalid."""
    return _cast_if_matches(field, _INTEGER_PATTERN, "int")


def as_bigint(field: Column) -> Column:
    """Parse optionally signed digits as a 64-bit integer; return null if invalid."""
    return _cast_if_matches(field, _INTEGER_PATTERN, "bigint")


def as_double(field: Column) -> Column:
    """Parse digits with an optional sign and decimal point as a double; return null if invalid."""
    return _cast_if_matches(field, _DECIMAL_PATTERN, "double")


def as_epoch_time(field: Column) -> Column:
    """Parse Unix epoch seconds (up to ten digits) as a timestamp; return null if invalid."""
    return F.timestamp_seconds(
        _cast_if_matches(field, _EPOCH_SECONDS_PATTERN, "bigint")
    )


def as_utc_time(field: Column) -> Column:
    """Parse a UTC timestamp formatted like ``2024-01-31T23:59:59Z``; return null if invalid."""
    return _cast_if_matches(field, _UTC_TIMESTAMP_PATTERN, "timestamp")


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _cast_if_matches(field: Column, pattern: str, data_type: str) -> Column:
    return F.when(field.rlike(rf"\A{pattern}\z"), field.try_cast(data_type))
