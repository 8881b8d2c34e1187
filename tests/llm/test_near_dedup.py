"""Tests that sketches estimate Jaccard similarity and groups match an all-pairs comparison."""

import random

import numpy as np
import pytest

from reelsift.llm import sql
from reelsift.llm.components import connected_components
from reelsift.llm.inputs import read_corpus_table
from reelsift.llm.near_dedup import find_near_duplicates
from reelsift.llm.queries import near_duplicate_groups
from reelsift.llm.sketching import EMPTY_BIN, LshBanding, fast_similarity_sketches
from reelsift.llm.words import Hashes
from reelsift.sources.tables import create_local_df
from tests.llm.corpus import (
    LONG_TEXT,
    reference_connected_components,
    random_words,
    write_documents,
)
from tests.support.compare import assert_matches_sql
from tests.support.settings import NO_BROADCAST_CONF, spark_settings


def make_hash_set_pairs(
    n_pairs: int, union_size: int, intersection_size: int
) -> tuple[Hashes, Hashes]:
    elements = np.random.default_rng(1).integers(
        2**63, size=(n_pairs, union_size), dtype=np.uint64
    )
    sides = elements, elements[:, :intersection_size]
    return tuple(
        Hashes(side.ravel(), np.arange(n_pairs + 1) * side.shape[1]) for side in sides
    )


@pytest.mark.parametrize("size", [2, 20, 2_000])
def test_sketches_have_no_empty_bins_and_match_minhash_accuracy(size):
    left, right = (
        fast_similarity_sketches(sets, 128)
        for sets in make_hash_set_pairs(400, size, size // 2)
    )
    estimates = (left == right).mean(axis=1)
    assert (right != EMPTY_BIN).all()
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.var() < 1.2 * 0.25 / 128


@pytest.mark.parametrize("size", [5, 500])
def test_pairs_at_threshold_share_minimum_number_of_bands(size):
    left, right = map(
        LshBanding().buckets, make_hash_set_pairs(3_000, size, size * 4 // 5)
    )
    assert (left == right).sum(axis=1).min() >= LshBanding().assured_bands(0.8) > 1


def test_rejects_banding_with_insufficient_recall(no_docs):
    with pytest.raises(ValueError, match="more or shorter bands"):
        find_near_duplicates(no_docs, threshold_percent=40)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Directory with document groups whose similarities are above, below and at the 85% threshold."""
    rng = random.Random(3)
    base = random_words(1, 200)
    prefix = random_words(2, 80)
    chain = random_words(3, 500)

    def make_variant(n_edits: int) -> list[str]:
        positions = rng.sample(range(len(base)), n_edits)
        return [
            f"{word}{rng.random()}" if n in positions else word
            for n, word in enumerate(base)
        ]

    variants = [make_variant(i % 5 + 2) for i in range(120)]
    word_lists = [
        *variants,
        *(variant + ["more"] for variant in variants[::7]),
        *[base[:60]] * 100,
        *(prefix + random_words(("own", n_words), n_words) for n_words in range(2, 70)),
        *(chain[start : start + 100] for start in range(0, 400, 6)),
        *(
            random_words(("edge", n), 104)[:length]
            for n in range(20)
            for length in (104, 88 + n % 2)
        ),
    ]
    short_texts = [
        "One two",
        "one\tTWO ",
        "two one",
        "É",
        "é",
        "a a a a a a",
        "a a a a a",
        "a a a a",
    ]
    long_texts = [LONG_TEXT, LONG_TEXT[5_000:], LONG_TEXT[: len(LONG_TEXT) // 2]]
    all_texts = [*map(" ".join, word_lists), *short_texts, *long_texts, None, "", " "]
    return write_documents(tmp_path_factory.mktemp("near"), all_texts)


def test_groups_match_reference_sql(spark, folder):
    assert_matches_sql(
        near_duplicate_groups(spark, folder), sql.NEAR_DUPLICATE_GROUPS, folder
    )


def test_small_blocks_and_shuffle_joins_do_not_affect_groups(spark, folder):
    with spark_settings(spark, NO_BROADCAST_CONF):
        result_df = find_near_duplicates(
            read_corpus_table(spark, folder, "documents"), 85, block_documents=7
        )
    assert_matches_sql(result_df, sql.NEAR_DUPLICATE_GROUPS, folder)


def test_handles_edge_cases(odd_docs, no_docs):
    rows = sorted(find_near_duplicates(odd_docs).collect())
    assert [row.component_id for row in rows] == [-7, 1, 2, 3, 4, -7, 6]
    assert [row.n_shingles for row in rows if row.doc_id in (1, 2, 3, 6)] == [
        0,
        0,
        0,
        1,
    ]
    assert find_near_duplicates(no_docs).collect() == []


def test_connected_components_of_path_and_star_graphs(spark):
    nodes = random.Random(4).sample(range(1_000), 300)
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *((nodes[-1], node) for node in nodes[100:]),
    ]
    components_df = connected_components(
        create_local_df(spark, edges, "node bigint, other bigint")
    )
    expected = reference_connected_components(nodes, edges)
    assert sorted(components_df.collect()) == sorted(
        row for row in expected.items() if row[0] != row[1]
    )
