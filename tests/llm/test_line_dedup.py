"""Tests that line deduplication keeps only the first occurrence of each three-line window."""

import random

from reelsift.llm import sql
from reelsift.llm.line_dedup import drop_repeated_lines
from reelsift.llm.queries import texts_without_repeated_lines
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, write_documents
from tests.support.compare import assert_matches_sql


def test_removes_duplicate_windows_and_reports_spans(spark):
    texts = {
        1: "a|b|c|d",
        2: "x|a| b ||c|d|y",
        3: "a|b|y|c|d",
        4: "p|q|r|z|p|q|r",
        5: "b|c|d",
    }
    docs_df = make_documents_df(
        spark, [(doc_id, text.replace("|", "\n")) for doc_id, text in texts.items()]
    )
    rows = sorted(drop_repeated_lines(docs_df).collect())
    assert [(row.text.replace("\n", "|"), row.removed) for row in rows] == [
        ("a|b|c|d", []),
        ("x|y", [(1, 6)]),
        ("a|b|y|c|d", []),
        ("p|q|r|z", [(4, 7)]),
        ("", [(0, 3)]),
    ]


def test_random_lines_with_hot_key_match_reference_sql(spark, tmp_path):
    rng = random.Random(2)
    lines = [*"abcdefghijkl", "", " a", "b\r", "é"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(15))) for _ in range(300)]
    data_dir = write_documents(
        tmp_path, [*texts, *(f"{n}\nx\ny\nz" for n in range(150)), None]
    )
    result_df = texts_without_repeated_lines(spark, data_dir)
    assert_matches_sql(result_df, sql.TEXTS_WITHOUT_REPEATED_LINES, data_dir)


def test_handles_long_document_with_many_duplicate_spans(spark):
    text = "\n".join(f"{i}\nx\ny\nz" for i in range(30_000))
    (row,) = drop_repeated_lines(make_documents_df(spark, [(1, text)])).collect()
    assert row.text.split("\n") == ["0", *"xyz", *map(str, range(1, 30_000))]


def test_handles_edge_cases(odd_docs, no_docs):
    rows = drop_repeated_lines(odd_docs, window_lines=1).collect()
    expected = {**EDGE_CASE_TEXTS, 5: ""}
    assert sorted((row.doc_id, row.text) for row in rows) == sorted(expected.items())
    assert drop_repeated_lines(no_docs).collect() == []
