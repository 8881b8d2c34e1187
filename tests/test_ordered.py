"""Test that range-sliced running aggregates match a per-group loop and split skewed groups."""

import random

import pytest
from pyspark.sql import functions as F

from reelsift.operators.ordered import (
    SLICE_COL,
    assign_range_slices,
    with_preceding_max,
    with_row_number,
    with_preceding_sum,
    top_k_per_group,
)
from tests.support.compare import assert_same_rows, to_sorted_rows

RNG = random.Random(3)
KEYS = ["hot"] * 6 + ["a", "z", None]
VALUES = [None, *range(-9, 9)]
ROWS = [(RNG.choice([*KEYS, f"rare{n}"]), n, RNG.choice(VALUES)) for n in range(600)]


@pytest.fixture
def rows(spark, many_slices):
    return spark.createDataFrame(ROWS, "key string, n bigint, value bigint")


def get_preceding_values(key, n):
    return [
        value
        for row_key, row_n, value in ROWS
        if row_key == key and row_n < n and value is not None
    ]


def test_preceding_sum(rows):
    result_df = with_preceding_sum(rows, ["key"], ["n"], F.col("value"), "total")
    assert_same_rows(
        to_sorted_rows(result_df),
        [(*row, sum(get_preceding_values(*row[:2]))) for row in ROWS],
    )


def test_preceding_max(rows):
    result_df = with_preceding_max(rows, ["key"], ["n"], F.col("value"), "highest")
    expected = [
        (*row, max(get_preceding_values(*row[:2]), default=None)) for row in ROWS
    ]
    assert_same_rows(to_sorted_rows(result_df), expected)


def test_global_row_number_in_descending_order(rows):
    result_df = with_row_number(rows, [], [F.desc("n")], "place", start=1)
    assert_same_rows(
        to_sorted_rows(result_df), [(*row, len(ROWS) - row[1]) for row in ROWS]
    )


def test_top_k_per_group(rows):
    hot_key_df = (
        top_k_per_group(rows, ["key"], [F.desc("n")], 3)
        .where("key = 'hot'")
        .orderBy("rank_no")
    )
    assert [row.n for row in hot_key_df.collect()] == [
        n for key, n, _ in ROWS if key == "hot"
    ][:-4:-1]


def test_skewed_group_is_split_across_slices(rows):
    slice_sizes = (
        assign_range_slices(rows, ["key", "n"]).groupBy(SLICE_COL).count().collect()
    )
    assert max(size for _, size in slice_sizes) < len(ROWS) / 5


def test_slice_size_is_bounded_with_too_few_partitions(rows, monkeypatch):
    monkeypatch.setattr("reelsift.operators.ordered.MAX_SLICE_ROWS", 10)
    slice_sizes = (
        assign_range_slices(rows, ["key", "n"]).groupBy(SLICE_COL).count().collect()
    )
    assert max(size for _, size in slice_sizes) == 10
    numbered_df = with_row_number(rows, [], ["n"], "place")
    assert_same_rows(to_sorted_rows(numbered_df), [(*row, row[1]) for row in ROWS])
