"""Test that a chunk emits one pack per tile, with only the entries that form a pair in that tile."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from reelsift.operators.movies.neighbors import nearest_neighbors
from reelsift.operators.overlaps import TilingConfig
from reelsift.operators.partitioning import PieceSizeLimits
from reelsift.operators.tiles import pack_by_tile
from reelsift.sources.tables import create_local_df
from tests.support.compare import assert_same_rows, to_sorted_rows


def get_pack_items(owner, item, n_blocks):
    """Pack the entries by tile and return (low_block, high_block, items) for each pack."""
    constants = {"value": 2.0, "square_sum": 1.0, "passive": False}
    columns = {name: np.full(len(item), value) for name, value in constants.items()}
    entries = pa.table(
        columns | {"owner": owner, "item": item, "block": np.mod(item, n_blocks)}
    )
    packs = [
        pack
        for batch in pack_by_tile(entries, n_blocks, True)
        for pack in batch.to_pylist()
    ]
    return [(pack["low_block"], pack["high_block"], pack["items"]) for pack in packs]


def test_full_chunk_emits_one_pack_of_distinct_items_per_tile():
    owner, item = np.divmod(np.arange(250_000), 10)
    assert get_pack_items(owner, item, 10) == [
        (a, b, [a, b]) for a, b in combinations(range(10), 2)
    ]


def test_entries_are_routed_only_to_tiles_where_they_form_a_pair():
    owner = [1, 1, 1, 2, 2, 3]
    item = [10, 20, 11, 30, 12, 40]
    expected = [(0, 0, [10, 20]), (0, 1, [10, 11, 20]), (0, 2, [12, 30])]
    assert get_pack_items(owner, item, 10) == expected


@pytest.mark.parametrize(
    "tiling", [TilingConfig(), TilingConfig(1, PieceSizeLimits(1, 2), 2)]
)
def test_unpaired_ratings_contribute_to_norms_and_padding(spark, tiling):
    co_rated = [(1, 10, 3.0), (1, 20, 2.0), (1, None, 5.0)]
    unpaired = [(None, 10, 4.0), (2, 30, 1.0)]
    pairs_df = create_local_df(
        spark, co_rated + unpaired, "user_id bigint, movie_id bigint, rating double"
    )
    neighbors_df = nearest_neighbors(pairs_df, k=3, tiling=tiling).where("rank_no = 1")
    assert_same_rows(
        to_sorted_rows(neighbors_df),
        [(10, 1, 20, 0.6), (20, 1, 10, 0.6), (30, 1, 10, 0.0)],
    )
