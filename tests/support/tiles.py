"""Generate packs for a dense tile, in which every pair of items co-occurs."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelsift.operators.tiles import pack_by_tile

BYTES_PER_CELL = 12

_NUM_SINGLE_ITEM_OWNERS = 100_000


def generate_dense_packs(items_per_block: Sequence[int]) -> Iterator[pa.RecordBatch]:
    """Yield one chunk of tile (0, 1) per size, where one owner has that many items in each block.

    Each chunk is padded with single-item owners so that it is aggregated separately.
    """
    for chunk_id, n_items in enumerate(items_per_block):
        item_ids = np.pad(np.arange(2 * n_items), (0, _NUM_SINGLE_ITEM_OWNERS))
        owner_ids = np.pad(np.arange(_NUM_SINGLE_ITEM_OWNERS) + 1, (2 * n_items, 0))
        constant_values = {"value": 2.0, "square_sum": 8.0, "passive": False}
        columns = {
            name: np.full(len(item_ids), value)
            for name, value in constant_values.items()
        }
        entries = pa.table(
            columns | {"owner": owner_ids, "item": item_ids, "block": item_ids % 2}
        )
        for packs in pack_by_tile(entries, 2, whole_owners=False):
            off_diagonal_pack = packs.filter(
                pc.less(packs["low_block"], packs["high_block"])
            )
            yield off_diagonal_pack.append_column("chunk", pa.array([chunk_id]))
