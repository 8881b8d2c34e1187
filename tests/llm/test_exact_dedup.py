"""Tests that exact deduplication groups duplicates and is unaffected by hash collisions."""

import pytest

from reelsift.llm import sql
from reelsift.llm.exact_dedup import find_exact_duplicates, without_white_space
from reelsift.llm.inputs import read_corpus_table
from reelsift.llm.queries import exact_duplicate_groups
from tests.llm.corpus import LONG_TEXT, write_documents
from tests.support.compare import assert_matches_sql
from tests.support.settings import NO_BROADCAST_CONF, spark_settings


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    whitespace_variants = [
        "a b",
        "ab",
        "a\tb",
        " a\r\n\v\fb",
        "a\u00a0b",
        "A b",
        "é 😀",
        "é😀",
        None,
        "",
        " ",
    ]
    long_texts = [LONG_TEXT, LONG_TEXT + " ", LONG_TEXT + "."]
    texts = [
        *whitespace_variants,
        *long_texts,
        *["hot"] * 300,
        *(str(i % 400) for i in range(600)),
    ]
    return write_documents(tmp_path_factory.mktemp("copies"), texts)


def test_groups_match_reference_sql(spark, folder):
    assert_matches_sql(
        exact_duplicate_groups(spark, folder), sql.EXACT_DUPLICATE_GROUPS, folder
    )


def test_hash_collisions_do_not_affect_groups(spark, folder):
    docs_df = read_corpus_table(spark, folder, "documents")
    with spark_settings(spark, NO_BROADCAST_CONF):
        result_df = find_exact_duplicates(
            docs_df, without_white_space, prefer_longest=True, hash_bytes=1
        )
    assert_matches_sql(result_df, sql.EXACT_DUPLICATE_GROUPS, folder)


def test_handles_edge_cases(odd_docs, no_docs):
    assert sorted(row[:4] for row in find_exact_duplicates(odd_docs).collect()) == [
        (-7, -7, 2, True),
        (1, 1, 2, True),
        (2, 1, 2, False),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (5, -7, 2, False),
        (6, 6, 1, True),
    ]
    assert find_exact_duplicates(no_docs).collect() == []
