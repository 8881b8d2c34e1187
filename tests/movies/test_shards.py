"""Test that tiles are sharded when they are oversized, not just because the table is large."""

from reelsift.operators.overlaps import TilingConfig, _shards_per_block
from reelsift.sources.tables import create_local_df
from tests.support.settings import parallelism


def test_only_tiles_of_skewed_block_are_sharded(spark):
    block_sizes = [200_000_000] + [20_000_000] * 9
    items_df = create_local_df(
        spark, list(enumerate(block_sizes)), "block int, n_entries bigint"
    )

    def get_shard_counts(n_cores):
        with parallelism(spark, n_cores):
            return _shards_per_block(
                items_df, sum(block_sizes), len(block_sizes), TilingConfig()
            ).tolist()

    assert get_shard_counts(12) == [4] + [1] * 9
    assert get_shard_counts(1_000) == [50] + [5] * 9
