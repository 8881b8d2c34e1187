"""Incremental tables with idempotent batch writes, for jobs that restart and replay batches."""

from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from reelsift.sources.files import (
    exists,
    hadoop_file_system,
    hadoop_path,
    write_dir_atomically,
)

ROLLUP_WIDTHS = (16, 16**2, 16**3, 16**4)


def keep_all(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged. Use as ``merge`` to compact a frequently read append-only table."""
    return rows


@dataclass(frozen=True)
class StoredTable:
    """A table stored as one immutable ``batch=N`` partition per batch, numbered from 0.

    Without ``merge``, the table is append-only. With it, the table is merge-on-read: each batch
    holds changes, and reads apply ``merge`` to get the current rows. The cost of an upsert thus
    scales with the batch size, not the table size. ``merge`` must preserve the schema and give
    the same result on partially merged input, as per-key sums and maxima do.

    With ``merge``, ranges of 16, 256, ... batches are also compacted into rollups, so that reads
    open few directories however long the job has been running. Directories covered by a rollup
    are deleted once no replay can need them, but only if this instance wrote them. Directories
    from previous runs are retained.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    format: str = "parquet"
    _made: set[tuple[int, int]] = field(default_factory=set, init=False, compare=False)

    def write(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write a batch unless a previous attempt already did, and return its stored rows."""
        rows = self._merged(rows.select(self._load([]).columns))
        stop = batch_id + 1
        self._save(rows, batch_id, stop)
        for width in self._rollup_widths():
            if stop % width == 0:
                self._save(self._read_run(stop - width, stop), stop - width, stop)
        self._retire_covered(before=batch_id)
        return self.read_batch(batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch ``before``.

        ``before`` must be the ID of the latest or the next batch.
        """
        return self._read_run(0, self.n_batches() if before is None else before)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by a single batch."""
        return self._read_run(batch_id, batch_id + 1)

    def n_batches(self) -> int:
        """Return the number of stored batches, which is also the next batch ID."""

        def is_missing(batch_id: int) -> bool:
            batch_ranges = (
                _rollup_range(batch_id, width) for width in (1, *self._rollup_widths())
            )
            return not any(
                exists(self.spark, self._folder(*batch_range))
                for batch_range in batch_ranges
            )

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(upper_bound), True, key=is_missing)

    def _read_run(self, start: int, stop: int) -> DataFrame:
        paths = []
        while start < stop:
            width = self._widest_rollup(start, stop)
            paths.append(self._folder(start, start + width))
            start += width
        rows = self._load(paths)
        return self._merged(rows) if len(paths) > 1 else rows

    def _rollup_widths(self) -> tuple[int, ...]:
        return ROLLUP_WIDTHS if self.merge else ()

    def _widest_rollup(self, start: int, stop: int) -> int:
        for width in reversed(self._rollup_widths()):
            fits_range = start % width == 0 and start + width <= stop
            if fits_range and exists(self.spark, self._folder(start, start + width)):
                return width
        return 1

    def _folder(self, start: int, stop: int) -> str:
        if stop - start == 1:
            return f"{self.path}/batch={start}"
        return f"{self.path}/_rollups/{start}-{stop - 1}"

    def _merged(self, rows: DataFrame) -> DataFrame:
        return self.merge(rows).select(rows.columns) if self.merge else rows

    def _load(self, paths: list[str]) -> DataFrame:
        return self.spark.read.format(self.format).schema(self.schema).load(paths)

    def _save(self, rows: DataFrame, start: int, stop: int) -> None:
        if not exists(self.spark, self._folder(start, stop)):
            write_dir_atomically(
                self.spark,
                self._folder(start, stop),
                rows.write.format(self.format).save,
            )
            self._made.add((start, stop))

    def _retire_covered(self, before: int) -> None:
        """Delete directories superseded by the widest rollup that ends at batch ``before - 1``.

        Only directories written by this instance are deleted.
        """
        widths = [
            width for width in self._rollup_widths() if before and before % width == 0
        ]
        rollup_start = before - max(widths, default=0)
        if not widths or not exists(self.spark, self._folder(rollup_start, before)):
            return
        for start, stop in self._made - {(rollup_start, before)}:
            if rollup_start <= start and stop <= before:
                path = self._folder(start, stop)
                hadoop_file_system(self.spark, path).delete(
                    hadoop_path(self.spark, path), True
                )
                self._made.remove((start, stop))


def _rollup_range(batch_id: int, width: int) -> tuple[int, int]:
    return batch_id // width * width, (batch_id // width + 1) * width
