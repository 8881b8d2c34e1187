"""Test that a task's peak memory is bounded by a small multiple of its chunk or tile size."""

import numpy as np
import pyarrow as pa

from reelsift.operators.tiles import pack_by_tile, aggregate_tile
from tests.support.tiles import BYTES_PER_CELL, generate_dense_packs
from tests.support.usage import measure_peak_memory


def test_growing_tile_for_new_items_does_not_double_memory():
    def check_sums():
        n_pairs = 0
        for batch in aggregate_tile(packs, 0, 1, None):
            n_shared = 1 + (batch["item_b"].to_numpy() < 2 * 1_400)
            assert (batch["n_shared"].to_numpy() == n_shared).all()
            assert (batch["dot"].to_numpy() == 4 * n_shared).all()
            n_pairs += len(batch)
        assert n_pairs == 1_600**2

    packs = list(generate_dense_packs([1_400, 1_600]))
    assert measure_peak_memory(check_sums) < 2 * BYTES_PER_CELL * 1_600**2


def test_packing_memory_is_bounded_by_multiple_of_chunk_size():
    owner, item = np.divmod(np.random.default_rng(3).permutation(250_000), 10)
    constants = {"value": 2.0, "square_sum": 1.0, "passive": False}
    columns = {name: np.full(len(item), value) for name, value in constants.items()}
    entries = pa.table(columns | {"owner": owner, "item": item, "block": item})
    assert (
        measure_peak_memory(lambda: list(pack_by_tile(entries, 10, True)))
        < 5 * entries.nbytes
    )
