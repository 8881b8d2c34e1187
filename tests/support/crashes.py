"""Fault injection for simulating a process crash partway through a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from reelsift.sources.stored_table import StoredTable


@contextmanager
def crash_after_writing(table_name: str) -> Iterator[None]:
    """Inject a failure after a batch is written to the named table and assert the block raises it."""
    original_write = StoredTable.write

    def write_and_crash(table: StoredTable, *args):
        result = original_write(table, *args)
        if table.path.endswith(f"output/{table_name}"):
            raise RuntimeError("made-up crash")
        return result

    with patch.object(StoredTable, "write", write_and_crash):
        with pytest.raises(Exception, match="made-up crash"):
            yield
