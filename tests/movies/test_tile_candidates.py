"""Test that top-k selection within a tile keeps only each item's running top k in memory."""

import pyarrow as pa

from reelsift.operators.tiles import aggregate_tile
from tests.support.tiles import generate_dense_packs
from tests.support.usage import measure_peak_memory


def test_peak_memory_barely_grows_with_k():
    def check_top_k(k):
        candidates = pa.Table.from_batches(aggregate_tile(packs, 0, 1, k))
        # All cosine similarities tie, so each item keeps the lowest item IDs of the other block.
        assert len(candidates) == 2 * 2_048 * k - k**2
        assert candidates["item_a"].to_numpy().max() == 2 * k - 1

    packs = list(generate_dense_packs([2_048]))
    assert measure_peak_memory(lambda: check_top_k(10)) < 1.2 * measure_peak_memory(
        lambda: check_top_k(1)
    )
