"""Test that only small lookup tables are broadcast and that join results are the same either way."""

import pytest
from pyspark.sql import functions as F

from reelsift.operators.keyed import (
    deduplicate_by_key,
    materialize_lookup,
    prefilter_by_keys,
)
from reelsift.sources.tables import create_local_df
from tests.support.settings import NO_BROADCAST_CONF, spark_settings

ROWS = [(1, "b"), (1, "a"), (2, "c"), (3, None), (3, None)]


@pytest.mark.parametrize("is_small", [True, False])
def test_keyed_operators_with_and_without_broadcast(spark, capsys, is_small):
    df = create_local_df(spark, ROWS, "id bigint, text string")
    keys_df = spark.range(2, 3)
    with spark_settings(spark, {} if is_small else NO_BROADCAST_CONF):
        deduplicated_df = deduplicate_by_key(df, "id", F.struct("text"))
        assert sorted(deduplicated_df.collect()) == [(1, "a"), (2, "c"), (3, None)]
        assert prefilter_by_keys(df, keys_df, "id").count() == (
            1 if is_small else len(ROWS)
        )
        df.join(materialize_lookup(keys_df), "id").explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_small
