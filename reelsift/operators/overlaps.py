"""Dot products of items that share owners, such as movies that share raters.

A self-join on the owner would emit a row for every item pair of every owner, and send all pairs
of a very active owner to one task. Instead, items are hashed into blocks, and the item-by-item
matrix is aggregated tile by tile, where a tile is a pair of blocks:

1. Entries are shuffled into chunks by owner. Each chunk packs its entries by tile.
2. Packs are shuffled by tile and accumulated into its array chunk by chunk. An owner contributes at
   most two blocks of entries, and a skewed tile, such as a popular movie's, is sharded by chunk.
3. Each block's item sums of squares are sent once to each of its tiles, rather than per entry.

Each task emits one sum per item pair, or only the sums that could be in an item's top k.
Entries have an integer ``owner``, an ``item`` and a ``value``, with one row per owner and item.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from reelsift.functions.sampling import hash_bucket
from reelsift.operators.fragments import FRAGMENT_SCHEMA, fragment_rows, reassemble_rows
from reelsift.operators.partitioning import (
    PieceSizeLimits,
    block_count,
    group_by_piece,
    repartition_by_piece,
)
from reelsift.operators.tiles import pack_by_tile, aggregate_tile
from reelsift.workspace import materialize

_PACK_KEYS = ["low_block", "high_block", "chunk", "part_no"]
_SMALL_BLOCK_COUNT = 4
_SMALL_ENTRY_COUNT = 8_000_000


@dataclass(frozen=True)
class TilingConfig:
    """Limits on per-task memory and work. These settings do not affect results."""

    items_per_block: int = 2_048
    entries_per_chunk: PieceSizeLimits = PieceSizeLimits(2_000, 250_000)
    entries_per_shard: int = 128_000_000


def item_totals(entries: DataFrame) -> DataFrame:
    """Return each ``item`` with its ``n_entries`` and the ``square_sum`` of its values."""
    totals = entries.groupBy("item").agg(
        F.count("*").alias("n_entries"),
        F.sum(F.col("value") * F.col("value")).alias("square_sum"),
    )
    return materialize(totals)


def item_overlaps(
    entries: DataFrame,
    totals: DataFrame,
    top_k: int | None = None,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return one row per item pair with a common owner, where ``item_a`` < ``item_b``.

    The other columns are ``square_sum_a``, ``square_sum_b``, ``n_shared`` and ``dot``. With
    ``top_k``, pairs outside the ``top_k`` highest cosine similarities of both items may be pruned.
    If ``entries`` has a ``passive`` column, two passive entries are never multiplied.
    ``totals`` must be the ``item_totals`` of these entries or of the table they were taken from.
    """
    entries = entries.where(F.col("item").isNotNull())
    n_items, n_entries = totals.agg(
        F.count("*"), F.zeroifnull(F.sum("n_entries"))
    ).first()
    n_chunks = tiling.entries_per_chunk.count(entries.sparkSession, n_entries)
    # Split even a small item set into several blocks if it has enough entries for several tasks.
    n_blocks = max(
        block_count(n_items, tiling.items_per_block), min(n_chunks, _SMALL_BLOCK_COUNT)
    )
    items = totals.withColumn("block", _block_id(n_blocks))

    max_per_owner = tiling.entries_per_chunk.most
    heavy_owners = (
        _find_heavy_owners(entries, max_per_owner) if n_items > max_per_owner else None
    )
    shard_counts = _shards_per_block(items, n_entries, n_blocks, tiling)
    packs = _pack(entries, heavy_owners, n_chunks, n_blocks).unionByName(
        _pack_totals(items, shard_counts)
    )
    return _aggregate_packs(packs, entries.schema["item"].dataType, shard_counts, top_k)


def cosine_similarity() -> Column:
    """Return the cosine similarity for a row of ``item_overlaps``, or 0 if either norm is zero."""
    norm_product = F.sqrt("square_sum_a") * F.sqrt("square_sum_b")
    return F.zeroifnull(F.try_divide("dot", norm_product))


def _block_id(n_blocks: int, item_col: str = "item") -> Column:
    return hash_bucket([item_col], n_blocks)


def _find_heavy_owners(entries: DataFrame, max_entries: int) -> DataFrame:
    return materialize(
        entries.groupBy("owner").count().where(F.col("count") > max_entries)
    )


def _pack(
    entries: DataFrame, heavy_owners: DataFrame | None, n_chunks: int, n_blocks: int
) -> DataFrame:
    """Build one pack of entries per tile and ``chunk`` part, and return the packs as fragments."""
    chunk = hash_bucket(["owner"], n_chunks)
    schema = _pack_schema(entries.schema["item"].dataType)
    if heavy_owners is None:
        parts = repartition_by_piece(entries, chunk, n_chunks)
    else:
        # Owners that exceed the chunk size are packed block by block, in separate parts.
        heavy_part = chunk + (_block_id(n_blocks).cast("bigint") + 1) * n_chunks
        part = F.when(F.col("count").isNull(), chunk).otherwise(heavy_part)
        parts = repartition_by_piece(
            entries.join(heavy_owners, "owner", "left"), part, (n_blocks + 1) * n_chunks
        )
    # Add derived columns last to keep them out of the shuffle and the sort.
    passive = F.col("passive") if "passive" in entries.columns else F.lit(False)
    parts = parts.sortWithinPartitions("piece").select(
        "piece",
        "owner",
        "item",
        "value",
        _block_id(n_blocks).alias("block"),
        passive.alias("passive"),
    )

    def pack_part(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        part_no = key[0].as_py()
        part_entries = pa.Table.from_batches(batches)
        constants = {
            "chunk": part_no % n_chunks,
            "part_no": part_no,
            "square_sums": None,
        }
        for packs in pack_by_tile(
            part_entries, n_blocks, whole_owners=part_no < n_chunks
        ):
            for name, value in constants.items():
                packs = packs.append_column(name, pa.repeat(value, len(packs)))
            yield fragment_rows(
                packs.select(_PACK_KEYS), packs.select(schema.names).cast(schema)
            )

    key_schema = ", ".join(f"{name} bigint" for name in _PACK_KEYS)
    return parts.groupBy("piece").applyInArrow(
        pack_part, f"{key_schema}, {FRAGMENT_SCHEMA}"
    )


def _pack_totals(items: DataFrame, shard_counts: np.ndarray) -> DataFrame:
    """Pack each block's sums of squares and replicate the fragments to every shard of its tiles."""
    schema = _pack_schema(items.schema["item"].dataType)

    def pack_block(block: pa.Table) -> pa.Table:
        pack = {
            "items": block["item"].to_pylist(),
            "square_sums": block["square_sum"].to_pylist(),
        }
        key = pa.record_batch({"block": [block["block"][0]]})
        return pa.table(fragment_rows(key, pa.RecordBatch.from_pylist([pack], schema)))

    by_block = group_by_piece(
        items.select("block", "item", "square_sum"), F.col("block"), len(shard_counts)
    )
    packs = by_block.applyInArrow(pack_block, f"block int, {FRAGMENT_SCHEMA}")
    tile_cols = {
        "low_block": F.least("block", "other"),
        "high_block": F.greatest("block", "other"),
    }
    by_tile = packs.withColumn(
        "other", _explode_range(F.lit(len(shard_counts)))
    ).withColumns(tile_cols)
    # A negative part_no in the shard's first chunk sorts these packs ahead of its entries.
    by_shard = by_tile.withColumn(
        "chunk", _explode_range(_tile_shard_count(shard_counts))
    )
    return by_shard.withColumn("part_no", -1 - F.col("block")).drop("block", "other")


def _explode_range(n: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), n - 1))


def _pack_schema(item_type: DataType) -> pa.Schema:
    """Return the pack schema: ``items`` with either ``square_sums`` or their blocks and entries."""
    list_fields = {
        "items": pa.list_(to_arrow_type(item_type)),
        "square_sums": pa.list_(pa.float64()),
    }
    return pa.schema(list_fields | {"blocks": pa.binary(), "entries": pa.binary()})


def _shards_per_block(
    items: DataFrame, n_entries: int, n_blocks: int, tiling: TilingConfig
) -> np.ndarray:
    """Return the shard count for each block's tiles, so that a block fills at most half a shard.

    Every shard of a tile shuffles all of its partial sums, so a tile is left unsharded as long as
    it is only a fraction of the per-core workload.
    """
    per_core = (
        n_entries * n_blocks // items.sparkSession.sparkContext.defaultParallelism
    )
    per_shard = min(max(per_core // 2, _SMALL_ENTRY_COUNT), tiling.entries_per_shard)
    shard_counts = np.ones(n_blocks, np.int64)
    if n_entries > per_shard:
        for block, n_in_block in (
            items.groupBy("block").agg(F.sum("n_entries")).collect()
        ):
            shard_counts[block] = block_count(2 * n_in_block, per_shard)
    return shard_counts


def _tile_shard_count(shard_counts: np.ndarray) -> Column:
    return F.greatest(
        F.lit(shard_counts)[F.col("low_block")],
        F.lit(shard_counts)[F.col("high_block")],
    )


def _unpack_totals(packs: Iterator[pa.RecordBatch]) -> pa.Table:
    table = pa.Table.from_batches(packs).select(["items", "square_sums"])
    return pa.table(
        [pc.list_flatten(column) for column in table.columns], ["item", "square_sum"]
    )


def _get_shard_key(pack: pa.RecordBatch) -> list[int]:
    return [pack[column][0].as_py() for column in ("piece", "low_block", "high_block")]


def _aggregate_packs(
    packs: DataFrame, item_type: DataType, shard_counts: np.ndarray, top_k: int | None
) -> DataFrame:
    def aggregate_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reassembled = reassemble_rows(
            batches, ["piece", *_PACK_KEYS], _pack_schema(item_type)
        )
        for (_, *blocks), shard_packs in groupby(reassembled, _get_shard_key):
            totals = _unpack_totals(islice(shard_packs, len(set(blocks))))
            # A sharded tile has only partial sums, so top-k pruning cannot be applied yet.
            is_unsharded = shard_counts[blocks].max() == 1
            yield from aggregate_tile(
                shard_packs, *blocks, top_k if is_unsharded else None, totals
            )

    low = F.col("low_block")
    high = F.col("high_block")
    n_tiles = math.comb(len(shard_counts) + 1, 2)
    tile_no = high * (high + 1) / 2 + low
    shard_no = F.col("chunk") % _tile_shard_count(shard_counts)
    by_shard = repartition_by_piece(
        packs, shard_no * n_tiles + tile_no, int(shard_counts.max()) * n_tiles
    )

    item_ddl = item_type.simpleString()
    sums = by_shard.sortWithinPartitions(
        "piece", *_PACK_KEYS, "fragment_no"
    ).mapInArrow(
        aggregate_shards,
        f"item_a {item_ddl}, item_b {item_ddl}, square_sum_a double, square_sum_b double, "
        "n_shared bigint, dot double",
    )
    if shard_counts.max() == 1:
        return sums
    if top_k is None and _is_mostly_unsharded(shard_counts):
        return _merge_sharded_sums(materialize(sums), shard_counts)
    return _merge_partial_sums(sums)


def _is_mostly_unsharded(shard_counts: np.ndarray) -> bool:
    """Return whether unsharded tiles outnumber the shards of all other tiles."""
    per_tile = np.maximum.outer(shard_counts, shard_counts)
    return (per_tile == 1).sum() > per_tile[per_tile > 1].sum()


def _merge_sharded_sums(
    materialized_sums: DataFrame, shard_counts: np.ndarray
) -> DataFrame:
    """Add up the sums of sharded tiles. Those of whole tiles are final and need no shuffle."""
    shards_a, shards_b = (
        F.lit(shard_counts)[_block_id(len(shard_counts), col)]
        for col in ("item_a", "item_b")
    )
    is_partial = F.greatest(shards_a, shards_b) > 1
    # Each shard has one row per item pair, so map-side aggregation would only waste memory.
    partial_sums = materialized_sums.where(is_partial).repartition("item_a", "item_b")
    return materialized_sums.where(~is_partial).unionByName(
        _merge_partial_sums(partial_sums)
    )


def _merge_partial_sums(sums: DataFrame) -> DataFrame:
    return sums.groupBy("item_a", "item_b", "square_sum_a", "square_sum_b").agg(
        F.sum("n_shared").alias("n_shared"), F.sum("dot").alias("dot")
    )
