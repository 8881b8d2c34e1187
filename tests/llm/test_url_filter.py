"""Tests for rule-based URL filtering and its n-gram model fallback. All URLs are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelsift.llm.queries import URL_RULES
from reelsift.llm.url_filter import (
    ALLOW,
    ALPHABET,
    BLOCK,
    UrlRule,
    filter_urls,
    fit_url_model,
)
from reelsift.sources.tables import create_local_df
from tests.llm.corpus import with_clashing_columns


def run_url_filter(spark, urls, rules):
    pages_df = with_clashing_columns(
        create_local_df(spark, [(url,) for url in urls], "url string")
    )
    return filter_urls(pages_df, rules).collect()


def make_synthetic_urls(host: str, topics: str, n: int) -> list[str]:
    rng = random.Random(host + topics)
    words = [*topics.split(), "page", "view"]
    return [f"https://{host}/{'-'.join(rng.choices(words, k=5))}/{i}" for i in range(n)]


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://A.Example.NET/en/1?q=/de/": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://myexample.net/en/#top": ("myexample.net", "/en/", "net/", BLOCK),
        "ftp://É.example.com/de/x://y": (
            "É.example.com",
            "/de/x://y",
            "example.com/de/",
            BLOCK,
        ),
        "://org/fr/": ("org", "/fr/", "org/fr/", ALLOW),
        "http://example.net?next=/": ("example.net", "", None),
        "http://example.net:80/": ("example.net:80", "/", None),
        "http://internet/" + "a" * 200_000: ("internet", "/" + "a" * 200_000, None),
        "example.net/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    rows = run_url_filter(spark, [*cases, *cases], URL_RULES)
    assert rows[: len(cases)] == rows[len(cases) :]
    for row, expected in zip(rows, cases.values()):
        assert (row.host, row.path, row.rule, row.verdict)[: len(expected)] == expected
        assert row.verdict in (ALLOW, BLOCK) and 0 <= row.block_probability <= 1


def test_model_classifies_urls_without_matching_rule(spark):
    allowed_topics = "news science recipes history"
    blocked_topics = "casino jackpot pills bets"
    matched = make_synthetic_urls("a.test", allowed_topics, 300) + make_synthetic_urls(
        "b.test", blocked_topics, 300
    )
    unmatched = make_synthetic_urls(
        "c.test", allowed_topics, 100
    ) + make_synthetic_urls("c.test", blocked_topics, 100)
    rules = [UrlRule(ALLOW, "a.test", "/"), UrlRule(BLOCK, "b.test", "/")]
    rows = run_url_filter(spark, unmatched + matched, rules)[:200]
    should_block = np.arange(200) >= 100
    assert np.mean([row.verdict == BLOCK for row in rows] == should_block) > 0.97
    assert (
        np.mean(([row.block_probability for row in rows] - should_block * 1) ** 2)
        < 0.02
    )


def test_scores_match_reference_log_likelihood_ratio(spark):
    examples = [
        ("ab.org/x1", False),
        ("ab.org/y", False),
        ("abc.net/x22", True),
        ("é.net", True),
    ]
    df = create_local_df(
        spark, [*examples, ("AB.net/9", None)], "url string, rejected boolean"
    )
    scores = dict(df.select("url", fit_url_model(df).log_ratio(F.col("url"))).collect())

    def ngrams(text):
        return [f"   {text} "[start : start + 4] for start in range(len(text) + 1)]

    def log_likelihood(ngram, training_urls):
        probability = 1 / len(ALPHABET)
        for start in (3, 2, 1, 0):
            counts = Counter(
                g[3]
                for url in training_urls
                for g in ngrams(url)
                if g[start:3] == ngram[start:3]
            )
            if counts:
                probability = (counts[ngram[3]] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
        return math.log(probability)

    accepted = ["ab.org/x0", "ab.org/y"]
    rejected = ["abc.net/x00", "*.net"]
    log_ratios = [
        log_likelihood(g, rejected) - log_likelihood(g, accepted)
        for g in ngrams("ab.net/0")
    ]
    assert scores["AB.net/9"] == pytest.approx(np.mean(log_ratios), abs=1e-5)


def test_model_defaults_to_allow_without_examples_of_both_classes(spark):
    rows = run_url_filter(spark, ["http://a.net/", "http://a.com/"], URL_RULES)
    assert [(row.verdict, row.block_probability) for row in rows] == [
        (BLOCK, 0.5),
        (ALLOW, 0.5),
    ]
    assert run_url_filter(spark, [], URL_RULES) == run_url_filter(spark, [], []) == []
