"""Helpers for building input tables without Spark."""

import hashlib
import os
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

START_TIME = datetime(2024, 12, 24, 23, 59, tzinfo=UTC)


def timestamp_at(offset_ms: float) -> datetime:
    """Return the timestamp ``offset_ms`` after ``START_TIME``, which is one minute before midnight."""
    return START_TIME + timedelta(milliseconds=offset_ms)


def to_arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Convert rows to an Arrow table with the schema of the named input table."""
    schema = pq.read_schema(
        Path(os.environ["TEST_DATA_DIR"]) / "sf0.001" / f"{table_name}.parquet"
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def append_rows(
    data_dir: Path, table_name: str, rows: pa.Table | Iterable[Sequence]
) -> None:
    """Append one Parquet file to a table atomically, so a stream never reads a partial file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows if isinstance(rows, pa.Table) else to_arrow_table(table_name, rows),
        table_dir / "_draft",
    )
    (table_dir / "_draft").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):05}.parquet"
    )


def read_rows(data_dir: str | Path, table_name: str) -> pa.Table:
    """Read the named table from an input or output directory."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet")


def thumbnail_payload(picture: np.ndarray) -> bytes:
    """Build a JPEG header that ends with ``picture`` as its embedded thumbnail."""
    height, width, _ = picture.shape
    return (
        b"\xff\xd8"
        + bytes(16)
        + bytes([width, height])
        + picture.astype(np.uint8).tobytes()
    )


def hash_bucket(*parts: object) -> int:
    """Hash a seed and keys to the bucket (0 to 99) used for sampling and splitting."""
    return (
        int(hashlib.md5(":".join(map(str, parts)).encode()).hexdigest()[:8], 16) % 100
    )
