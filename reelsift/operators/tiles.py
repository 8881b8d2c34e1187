"""Executor-side routines for ``item_overlaps``. Each task handles a bounded subset of entries."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelsift.operators.arrays import serialize_records, deserialize_records

# Cosines are rounded to this many decimals for ranking, and ties go to the lower item.
COSINE_DECIMALS = 9

_RECORD_DTYPE = np.dtype(
    [("owner", "<i8"), ("value", "<f8"), ("block", "<i4"), ("passive", "?")]
)
# A pack dictionary-encodes its items. Their blocks and the entries are serialized as compressed
# binary values, which Spark shuffles without deserializing.
_ENTRY_DTYPE = np.dtype(
    [("owner_gap", "<i8"), ("item_no", "<i4"), ("value", "<f8"), ("passive", "?")]
)
_COPIES_PER_BATCH = 500_000
_PRODUCTS_PER_BATCH = 65_536
_ENTRIES_PER_BATCH = 100_000
_CELLS_PER_BATCH = 131_072
_SPARE_ITEM_CAPACITY = 128

# Parallel arrays for co-occurring item pairs: lower item, higher item, owner count, dot product.
_Cells = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
# A tile's low block, high block, and the sorted indices of the entries assigned to it.
_Tile = tuple[int, int, np.ndarray]


def pack_by_tile(
    entries: pa.Table, n_blocks: int, whole_owners: bool
) -> Iterator[pa.RecordBatch]:
    """Yield a row per tile with the ``entries`` that can pair in it, their ``items``, ``blocks``.

    Each pack has its own item dictionary, so only one is emitted per tile. Unless ``whole_owners``
    is set, an owner's other entries may be elsewhere, so each entry is replicated to every tile of
    its block.
    """
    owner_order = np.argsort(entries["owner"].to_numpy(), kind="stable")
    items = entries["item"].unique().sort()
    records = np.empty(len(entries), _RECORD_DTYPE)
    item_nos = pc.index_in(entries["item"], items).to_numpy()[owner_order]
    for name in _RECORD_DTYPE.names:
        records[name] = entries[name].to_numpy()[owner_order]
    block_ends = np.bincount(records["block"], minlength=n_blocks).cumsum()
    indices_by_block = np.split(
        np.argsort(records["block"], kind="stable"), block_ends[:-1]
    )

    packs, n_copies = [], 0
    for low, high, indices in (
        _iter_cooccurrence_tiles(records, indices_by_block)
        if whole_owners
        else _iter_all_tiles(indices_by_block)
    ):
        packs.append(
            (low, high, *_encode_pack(item_nos[indices], records.take(indices)))
        )
        n_copies += len(indices)
        if n_copies >= _COPIES_PER_BATCH:
            yield _to_record_batch(packs, items)
            packs, n_copies = [], 0
    if packs:
        yield _to_record_batch(packs, items)


def aggregate_tile(
    packs: Iterable[pa.RecordBatch],
    low_block: int,
    high_block: int,
    top_k: int | None,
    totals: pa.Table | None = None,
) -> Iterator[pa.RecordBatch]:
    """Aggregate a tile's packs, streamed singly in ``chunk`` order, into ``item_overlaps`` rows.

    Only the accumulators and a few chunks are held in memory, however many entries the tile has.
    ``totals`` has the ``square_sum`` of every ``item``; if omitted, all items have unit norm.
    """
    row_index = _ItemIndex(low_block)
    col_index = row_index if high_block == low_block else _ItemIndex(high_block)
    n_shared = np.zeros((0, 0), np.int32)
    dots = np.zeros((0, 0))
    for items, records in _iter_complete_chunks(packs):
        # Sorting by this key groups the entries by owner, with passive entries last.
        sort_key = _dictionary_encode(records["owner"]) * 2 + records["passive"]
        left = row_index.side(items, records, sort_key)
        right = (
            left if col_index is row_index else col_index.side(items, records, sort_key)
        )
        shortfall = np.subtract(
            [len(row_index.items), len(col_index.items)], dots.shape
        )
        if shortfall.max() > 0:
            shape = tuple(
                dots.shape
                + np.where(shortfall > 0, shortfall + _SPARE_ITEM_CAPACITY, 0)
            )
            _pad_in_place(n_shared, shape)
            _pad_in_place(dots, shape)
        _accumulate_products(left, right, n_shared, dots)
    if not dots.size:
        return

    items = pa.concat_arrays([row_index.items, col_index.items]).unique().sort()
    row_item_nos, col_item_nos = (
        pc.index_in(axis.items, items).to_numpy() for axis in (row_index, col_index)
    )
    square_sums = np.ones(len(items))
    if totals is not None:
        square_sums = (
            totals["square_sum"].take(pc.index_in(items, totals["item"])).to_numpy()
        )
    cell_batches = _iter_nonempty_cells(
        n_shared, dots, row_item_nos.astype(np.int64), col_item_nos.astype(np.int64)
    )
    if top_k is not None:
        cell_batches = _iter_top_k_cells(cell_batches, np.sqrt(square_sums), top_k)
    for lower, higher, counts, dot_products in cell_batches:
        columns = {
            "item_a": items.take(lower),
            "item_b": items.take(higher),
            "square_sum_a": square_sums[lower],
            "square_sum_b": square_sums[higher],
            "n_shared": counts.astype(np.int64),
            "dot": dot_products,
        }
        yield pa.record_batch(columns)


class _BlockEntries(NamedTuple):
    """Entries of one block sorted by key, each with its item's ``position`` in the item index."""

    key: np.ndarray
    value: np.ndarray
    position: np.ndarray


class _ItemIndex:
    """Index of one block's ``items`` in first-seen order."""

    def __init__(self, block: int):
        self.block, self.items = block, pa.nulls(0)

    def side(
        self, items: pa.Array, records: np.ndarray, sort_key: np.ndarray
    ) -> _BlockEntries:
        """Return this block's entries sorted by key, adding any unseen items to the index."""
        indices = np.flatnonzero(records["block"] == self.block)
        indices = indices[np.argsort(sort_key[indices], kind="stable")]
        n_known = len(self.items)
        all_items = pa.concat_arrays([self.items.cast(items.type), items.take(indices)])
        encoded = all_items.dictionary_encode()
        self.items = encoded.dictionary
        position = encoded.indices[n_known:].to_numpy().astype(np.int64)
        return _BlockEntries(sort_key[indices], records["value"][indices], position)


def _iter_cooccurrence_tiles(
    records: np.ndarray, indices_by_block: list[np.ndarray]
) -> Iterator[_Tile]:
    """Yield the tiles in which two entries share an owner, with only those entries."""
    owner_nos = np.cumsum(_is_run_start(records["owner"])) - 1
    for low, low_indices in enumerate(indices_by_block):
        n_in_low = np.bincount(owner_nos[low_indices], minlength=owner_nos[-1] + 1)[
            owner_nos
        ]
        if len(paired_indices := low_indices[n_in_low[low_indices] > 1]):
            yield low, low, paired_indices
        cooccurring_blocks = np.unique(records["block"][n_in_low > 0])
        for high in cooccurring_blocks[cooccurring_blocks > low].tolist():
            right = indices_by_block[high][n_in_low[indices_by_block[high]] > 0]
            left = low_indices[
                np.isin(owner_nos[low_indices], owner_nos[right], kind="table")
            ]
            yield low, high, np.sort(np.append(left, right))


def _iter_all_tiles(indices_by_block: list[np.ndarray]) -> Iterator[_Tile]:
    """Yield every tile that has a non-empty block, with all entries of its blocks."""
    nonempty_blocks = [
        block for block, indices in enumerate(indices_by_block) if len(indices)
    ]
    tiles = {
        (min(pair), max(pair))
        for pair in product(nonempty_blocks, range(len(indices_by_block)))
    }
    for low, high in sorted(tiles):
        yield low, high, np.union1d(indices_by_block[low], indices_by_block[high])


def _to_record_batch(packs: list[tuple], items: pa.Array) -> pa.RecordBatch:
    low_blocks, high_blocks, item_nos, blocks, entries = zip(*packs)
    offsets = np.cumsum([0, *map(len, item_nos)], dtype=np.int32)
    item_lists = pa.ListArray.from_arrays(offsets, items.take(np.concatenate(item_nos)))
    names = ["low_block", "high_block", "items", "blocks", "entries"]
    return pa.record_batch(
        [low_blocks, high_blocks, item_lists, blocks, entries], names
    )


def _encode_pack(
    item_nos: np.ndarray, records: np.ndarray
) -> tuple[np.ndarray, bytes, bytes]:
    """Encode owner-sorted records as distinct item numbers plus serialized blocks and entries."""
    unique_item_nos, codes = np.unique(item_nos, return_inverse=True)
    blocks = np.empty(len(unique_item_nos), _RECORD_DTYPE["block"])
    entries = np.empty(len(records), _ENTRY_DTYPE)
    blocks[codes] = records["block"]
    entries["owner_gap"], entries["item_no"] = (
        np.diff(records["owner"], prepend=0),
        codes,
    )
    entries["value"], entries["passive"] = records["value"], records["passive"]
    return unique_item_nos, serialize_records(blocks), serialize_records(entries)


def _decode_pack(pack: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    """Decode one pack into the item and the record of each entry."""
    blocks = deserialize_records(pack["blocks"][0].as_py(), _RECORD_DTYPE["block"])
    entries = deserialize_records(pack["entries"][0].as_py(), _ENTRY_DTYPE)
    codes = entries["item_no"].astype(np.int64)
    records = np.empty(len(entries), _RECORD_DTYPE)
    records["owner"], records["block"] = np.cumsum(entries["owner_gap"]), blocks[codes]
    records["value"], records["passive"] = entries["value"], entries["passive"]
    return pack["items"].flatten().take(codes), records


def _iter_complete_chunks(
    packs: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield items and records in batches of whole chunks, so that no owner spans two batches."""
    items, records = [], bytearray()
    for _, chunk_packs in groupby(packs, lambda pack: pack["chunk"][0].as_py()):
        if len(records) >= _ENTRIES_PER_BATCH * _RECORD_DTYPE.itemsize:
            yield pa.concat_arrays(items), np.frombuffer(records, _RECORD_DTYPE)
            items, records = [], bytearray()
        for pack_items, pack_records in map(_decode_pack, chunk_packs):
            items.append(pack_items)
            records += pack_records.tobytes()
    if items:
        yield pa.concat_arrays(items), np.frombuffer(records, _RECORD_DTYPE)


def _pad_in_place(matrix: np.ndarray, shape: tuple[int, int]) -> None:
    """Zero-pad ``matrix`` in place, since a copy would double memory use. It must have no views."""
    n_rows, width = matrix.shape
    matrix.resize(shape, refcheck=False)
    if shape[1] > width:
        for row in reversed(range(n_rows)):
            matrix[row, :width] = matrix.ravel()[row * width : (row + 1) * width]
            matrix[row, width:] = 0


def _accumulate_products(
    left: _BlockEntries, right: _BlockEntries, n_shared: np.ndarray, dots: np.ndarray
) -> None:
    """Accumulate the shared-owner count and dot product of every co-occurring item pair."""
    # Each left entry matches a contiguous range of right entries. For a passive entry the range
    # ends early, so two passive entries are never paired.
    passive = left.key % 2
    stop = np.searchsorted(right.key, left.key + 2 - 2 * passive)
    if left is right:
        start = np.arange(len(stop)) + 1
    else:
        start = np.searchsorted(right.key, left.key - passive)
    n_matches = np.maximum(stop - start, 0)

    for left_idx, right_idx in _expand_ranges(start, n_matches, _PRODUCTS_PER_BATCH):
        rows = left.position[left_idx]
        columns = right.position[right_idx]
        if left is right:
            rows, columns = np.minimum(rows, columns), np.maximum(rows, columns)
        flat_indices = rows * dots.shape[1] + columns
        np.add.at(n_shared.ravel(), flat_indices, np.int32(1))
        np.add.at(
            dots.ravel(), flat_indices, left.value[left_idx] * right.value[right_idx]
        )


def _iter_nonempty_cells(
    n_shared: np.ndarray,
    dots: np.ndarray,
    row_item_nos: np.ndarray,
    col_item_nos: np.ndarray,
) -> Iterator[_Cells]:
    for start in range(0, dots.size, _CELLS_PER_BATCH):
        flat_indices = start + np.flatnonzero(
            n_shared.ravel()[start : start + _CELLS_PER_BATCH] > 0
        )
        if len(flat_indices):
            pairs = (
                row_item_nos[flat_indices // dots.shape[1]],
                col_item_nos[flat_indices % dots.shape[1]],
            )
            yield np.minimum(*pairs), np.maximum(*pairs), n_shared.take(
                flat_indices
            ), dots.take(flat_indices)


def _iter_top_k_cells(
    parts: Iterable[_Cells], norms: np.ndarray, top_k: int
) -> Iterator[_Cells]:
    def select_top_k(
        lower: np.ndarray, higher: np.ndarray, counts: np.ndarray, dots: np.ndarray
    ) -> _Cells:
        norm_products = norms[lower] * norms[higher]
        cosines = np.divide(
            dots, norm_products, out=np.zeros_like(dots), where=norm_products > 0
        )
        mask = _is_in_top_k(lower, higher, cosines, len(norms), top_k)
        return lower[mask], higher[mask], counts[mask], dots[mask]

    # Keep a running top-k. Each batch has its own top-k for every column, so emitting them
    # separately would multiply the output of a dense tile.
    running_top_k = []
    for batch in parts:
        running_top_k = [select_top_k(*map(np.concatenate, zip(*running_top_k, batch)))]
    yield from running_top_k


def _is_in_top_k(
    lower: np.ndarray, higher: np.ndarray, cosines: np.ndarray, n_items: int, top_k: int
) -> np.ndarray:
    """Return a mask of the pairs whose cosine is among the ``top_k`` highest for either item."""
    scale = 10**COSINE_DECIMALS
    # Clip because cosines estimated from samples can exceed 1.
    distance = scale - np.floor(cosines.clip(-1, 1) * scale + 0.5).astype(np.int64)
    # Encode (item, distance, neighbour) as a single integer sort key.
    stride = (2 * scale + 1) * n_items
    item = np.array([lower, higher])
    neighbour = np.array([higher, lower])
    sort_keys = item * stride + distance * n_items + neighbour
    sorted_keys = np.append(np.sort(sort_keys, axis=None), [n_items * stride] * top_k)
    cutoffs = sorted_keys[
        np.searchsorted(sorted_keys, np.arange(n_items) * stride) + top_k - 1
    ]
    return (sort_keys <= cutoffs[item]).any(axis=0)


def _dictionary_encode(owners: np.ndarray) -> np.ndarray:
    return (
        pa.array(owners.copy()).dictionary_encode().indices.to_numpy().astype(np.int64)
    )


def _is_run_start(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])


def _expand_ranges(
    starts: np.ndarray, lengths: np.ndarray, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand integer ranges in bounded batches, yielding arrays of range indices and values."""
    batch_starts = np.flatnonzero(_is_run_start(np.cumsum(lengths) // batch_size))
    for start, stop in pairwise([*batch_starts, len(lengths)]):
        counts = lengths[start:stop]
        values = np.repeat(starts[start:stop] - np.cumsum(counts) + counts, counts)
        values += np.arange(len(values))
        yield np.repeat(np.arange(start, stop), counts), values
