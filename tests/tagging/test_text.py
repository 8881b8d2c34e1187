"""Example-based tests for tokenization, vocabularies, TF-IDF and keyword densities."""

from reelsift.operators.tagging.keywords import keyword_densities
from reelsift.operators.tagging.terms import (
    Vocabulary,
    build_vocabulary,
    tfidf_entries,
    tokenize_questions,
)
from reelsift.sources.tables import create_local_df
from tests.support.compare import to_sorted_rows


def make_questions_df(spark, *texts):
    rows = [
        (question_id, title, body) for question_id, (title, body) in enumerate(texts)
    ]
    return create_local_df(spark, rows, "question_id bigint, title string, body string")


def test_only_trailing_empty_tokens_are_dropped(spark):
    questions_df = make_questions_df(
        spark,
        (" A  b\n\nC  ", "\t\r\n"),
        ("don't c++ &amp;", "<p>a</p><p>b</p><a\nh>c"),
    )
    assert to_sorted_rows(tokenize_questions(questions_df, ["don't"])) == [
        (0, ["", "a", "", "b", "", "c"], []),
        (1, ["dont", "c", "amp"], ["aba", "hc"]),
    ]


def test_unicode_tokens_use_full_case_mapping(spark):
    questions_df = make_questions_df(
        spark, ("ΟΔΟΣ İz\xa0Für\u3000THE", "<b>é</b> é ½ 日本語!")
    )
    (row,) = tokenize_questions(questions_df, ["the"], unicode=True).collect()
    assert row.title_tokens == ["οδος", "i\u0307z", "für"]
    assert row.body_tokens == ["é", "é", "日本語"]


def test_stop_words_default_to_english(spark):
    (row,) = tokenize_questions(
        make_questions_df(spark, ("What is THE answer", None))
    ).collect()
    assert (row.title_tokens, row.body_tokens) == (["answer"], [""])


def test_size_limited_vocabulary_applies_to_unseen_questions(spark):
    train_df = make_questions_df(
        spark, ("x", "a a a a b d"), ("x", "b c d"), ("y", "b c")
    )
    vocabulary_df = build_vocabulary(
        tokenize_questions(train_df, []), size=2, min_questions=2
    )
    vocabulary = Vocabulary.from_table(vocabulary_df)
    assert vocabulary.names == ["title:x", "body:b", "body:c"]
    unseen_tokens_df = tokenize_questions(
        make_questions_df(spark, ("b", "c a c b x")), []
    )
    expected = [(0, 1, 1, 0.0), (0, 2, 2, 2 * vocabulary.idf[2])]
    assert to_sorted_rows(tfidf_entries(unseen_tokens_df, vocabulary)) == expected


def test_keyword_densities_count_non_overlapping_occurrences(spark):
    keywords = ["", "a", "aa", "ab", "b", "c++", "é", "missing"]
    density_cols = [
        keyword_densities(field, keywords).alias(field) for field in ("title", "body")
    ]
    (row,) = (
        make_questions_df(spark, (None, "aaab c++é!")).select(density_cols).collect()
    )
    assert row.title == []
    assert row.body == list(zip(keywords, [0, 0.3, 0.1, 0.1, 0.1, 0.1, 0.1]))
