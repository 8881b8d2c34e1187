"""Test that the memory used to aggregate a tile does not grow with the number of entries."""

import numpy as np
import pyarrow as pa

from reelsift.operators.tiles import pack_by_tile, aggregate_tile
from tests.support.usage import measure_peak_memory

OWNERS_PER_CHUNK = 25_000


def make_pack_chunks(n_chunks):
    """Yield packs for `n_chunks` chunks in which every owner has items 0 and 1, both with value 2."""
    owner, item = np.divmod(np.arange(2 * OWNERS_PER_CHUNK), 2)
    constants = {"block": 0, "value": 2.0, "square_sum": 1.0, "passive": False}
    columns = {name: np.full(len(item), value) for name, value in constants.items()}
    for chunk_id in range(n_chunks):
        entries = pa.table(
            columns | {"owner": owner + chunk_id * OWNERS_PER_CHUNK, "item": item}
        )
        for pack in pack_by_tile(entries, 1, whole_owners=True):
            yield pack.append_column("chunk", pa.array([chunk_id]))


def test_peak_memory_does_not_grow_with_entry_count():
    def check_sums(n_chunks):
        (row,) = pa.Table.from_batches(
            aggregate_tile(make_pack_chunks(n_chunks), 0, 0, None)
        ).to_pylist()
        n_owners = n_chunks * OWNERS_PER_CHUNK
        assert (row["n_shared"], row["dot"]) == (n_owners, 4 * n_owners)

    small_peak = measure_peak_memory(lambda: check_sums(6))
    large_peak = measure_peak_memory(lambda: check_sums(60))
    assert large_peak < 1.2 * small_peak


def test_pack_uses_under_six_bytes_per_entry():
    rng = np.random.default_rng(4)
    owner, item = np.divmod(rng.choice(5_000_000, 50_000, replace=False), 500)
    entries = {
        "owner": owner * 1_000_003 - 2**62,
        "item": item,
        "value": rng.integers(1, 11, len(item)) / 2,
        "block": item * 0,
        "square_sum": item + 0.25,
        "passive": item < 0,
    }
    (pack,) = pack_by_tile(pa.table(entries), 1, whole_owners=True)
    assert pack.nbytes < 6 * len(item)
