"""Classify URLs by rule, falling back to character n-gram models trained on rule-labeled URLs."""

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsift.functions.sampling import hash_bucket
from reelsift.llm.batches import get_data_bytes, chunked_udf, get_offsets
from reelsift.llm.inputs import sanitize_text
from reelsift.workspace import materialize, scratch_scope

ALLOW, BLOCK = "allow", "block"
NGRAM_ORDER = 4
# Model symbols: URL boundary, any digit, any other character, letters and URL punctuation.
# The fixed alphabet caps a model at 39 ** NGRAM_ORDER counts, regardless of the number of URLs.
ALPHABET = " 0*" + string.ascii_lowercase + "./-_?=&#:%"
_CALIBRATION_FOLDS = 5
_SCORE_DIGITS = 3


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains with the prefix ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """A scorer (mean log-likelihood ratio per character) and its Platt scaling parameters."""

    log_ratio: Callable[[Column], Column]
    slope: float
    intercept: float


def filter_urls(
    pages_df: DataFrame, rules: Sequence[UrlRule], max_probability: float = 0.5
) -> DataFrame:
    """Classify each ``url`` by its longest matching rule, falling back to the n-gram models.

    The models are trained on all distinct URLs that match a rule. No rows are dropped, and these
    columns are added or replaced: ``host``, ``path``, ``rule`` (null if none matches),
    ``log_ratio``, ``block_probability`` and ``verdict``. Ties in length go to the first rule.

    A URL that is null or lacks ``://`` has an empty host and path and is classified by the models.
    Long URLs are not truncated, and duplicate rows get the same verdict. Unless the rules label
    examples of both classes, the models predict 0.5, which is allowed by default. Empty input
    yields empty output.
    """
    url = sanitize_text("url")
    host, path = (
        F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    lower_host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    labeled_df = pages_df.withColumns({"host": lower_host, "path": path}).withColumns(
        {
            "rule": _match_longest_rule(rules, lambda rule: rule.host + rule.path),
            "verdict": _match_longest_rule(rules, lambda rule: rule.verdict),
        }
    )
    model = fit_url_model(
        labeled_df.select("url", (F.col("verdict") == BLOCK).alias("rejected"))
    )
    allow_odds = F.exp(-(model.slope * F.col("log_ratio") + model.intercept))
    model_verdict = F.when(
        F.col("block_probability") > max_probability, BLOCK
    ).otherwise(ALLOW)
    return (
        labeled_df.withColumn("log_ratio", model.log_ratio(F.col("url")))
        .withColumn("block_probability", 1 / (1 + allow_odds))
        .withColumn("verdict", F.coalesce("verdict", model_verdict))
    )


def fit_url_model(examples_df: DataFrame) -> UrlModel:
    """Train on every distinct ``url`` with a non-null ``rejected`` label.

    Calibration uses a 20% holdout set, scored by models trained on the remaining URLs. The final
    models are trained on both sets.
    """
    with scratch_scope(examples_df.sparkSession):
        labeled_df = examples_df.where(F.col("rejected").isNotNull()).select(
            "url", "rejected"
        )
        is_holdout = hash_bucket(["url"], _CALIBRATION_FOLDS) == 0
        urls_df = materialize(labeled_df.distinct().withColumn("held", is_holdout))
        train_counts, holdout_counts = _count_ngrams(urls_df)
        if not (train_counts + holdout_counts).any(axis=1).all():
            return UrlModel(lambda _: F.lit(0.0), slope=0.0, intercept=0.0)
        score = F.round(_make_scorer(train_counts)(F.col("url")), _SCORE_DIGITS).alias(
            "score"
        )
        histogram_df = urls_df.where("held").groupBy(score, "rejected").count()
        columns = (column.to_numpy() for column in histogram_df.toArrow().columns)
        return UrlModel(
            _make_scorer(train_counts + holdout_counts), *_fit_platt_scaling(*columns)
        )


def smoothed_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return P(last symbol | context) from an n-gram count array with one axis per symbol.

    Witten-Bell interpolation gives a variable-order model: each context is weighted by how often
    it was observed, and the remaining probability mass goes to the next lower order.
    """
    if counts.ndim == 0:
        return np.float32(1 / len(ALPHABET))
    backoff_probs = smoothed_probabilities(counts.sum(axis=0))
    n_successors = np.maximum(
        (counts > 0).sum(axis=-1, keepdims=True, dtype=np.float32), 1
    )
    return (counts + n_successors * backoff_probs) / (
        counts.sum(axis=-1, keepdims=True) + n_successors
    )


def _match_longest_rule(
    rules: Sequence[UrlRule], get_value: Callable[[UrlRule], str]
) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    matches = [
        F.when(
            dotted_host.endswith(f".{r.host}") & F.col("path").startswith(r.path),
            get_value(r),
        )
        for r in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(*matches, F.lit(None).cast("string"))


def _normalize_url(url: Column) -> Column:
    """Map the URL to ``ALPHABET``, padded with spaces as the initial context and end marker."""
    digits_masked = F.regexp_replace(F.lower(sanitize_text(url)), "[0-9]", "0")
    symbols = F.regexp_replace(digits_masked, rf"[^\Q{ALPHABET[1:]}\E]", "*")
    return F.concat(F.lit(" " * (NGRAM_ORDER - 1)), symbols, F.lit(" ")).cast("binary")


def _ngram_indices(normalized: pa.Array) -> np.ndarray:
    """Return the flat count-array index of the n-gram starting at each byte."""
    codes = np.zeros(256, np.int32)
    codes[list(ALPHABET.encode())] = range(len(ALPHABET))
    symbols = np.pad(codes[get_data_bytes(normalized)], (0, NGRAM_ORDER))
    windows = np.lib.stride_tricks.sliding_window_view(symbols, NGRAM_ORDER)[:-1]
    return np.ravel_multi_index(windows.T, (len(ALPHABET),) * NGRAM_ORDER)


def _count_ngrams(urls_df: DataFrame) -> np.ndarray:
    """Return counts indexed by ``held``, ``rejected`` and n-gram."""
    starts = F.sequence(F.lit(1), F.length("spelled") - NGRAM_ORDER + 1)
    ngrams = F.transform(
        starts, lambda start: F.substring("spelled", start, NGRAM_ORDER)
    )
    counts_table = (
        urls_df.withColumn("spelled", _normalize_url(F.col("url")))
        .select("held", "rejected", F.explode(ngrams).alias("gram"))
        .groupBy("held", "rejected", "gram")
        .count()
        .toArrow()
    )
    counts = np.zeros((2, 2, len(ALPHABET) ** NGRAM_ORDER), np.float32)
    for batch in counts_table.to_batches():
        holdout, rejected = (
            batch[name].cast(pa.int8()).to_numpy() for name in ("held", "rejected")
        )
        counts[holdout, rejected, _ngram_indices(batch["gram"])[::NGRAM_ORDER]] = batch[
            "count"
        ].to_numpy()
    return counts


def _make_scorer(counts: np.ndarray) -> Callable[[Column], Column]:
    allow_probs, block_probs = map(
        smoothed_probabilities, counts.reshape(2, *[len(ALPHABET)] * NGRAM_ORDER)
    )
    log_ratios = np.log(block_probs / allow_probs).ravel()

    def mean_log_ratio(normalized: pa.Array) -> pa.Array:
        offsets = get_offsets(normalized)
        starts = offsets[:-1]
        ends = offsets[1:] - NGRAM_ORDER + 1
        terms = log_ratios[_ngram_indices(normalized)].astype(np.float64)
        sums = np.add.reduceat(terms, np.column_stack([starts, ends]).ravel())[::2]
        return pa.array(sums / (ends - starts))

    score_udf = chunked_udf(mean_log_ratio, "double")
    return lambda url: score_udf(_normalize_url(url))


def _fit_platt_scaling(
    scores: np.ndarray, rejected: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic slope and intercept to a histogram by Newton's method with label smoothing."""
    n_rejected = counts[rejected].sum()
    n_accepted = counts[~rejected].sum()
    if not (n_rejected and n_accepted):
        return 1.0, 0.0
    targets = np.where(
        rejected, (n_rejected + 1) / (n_rejected + 2), 1 / (n_accepted + 2)
    )
    features = np.column_stack([scores, np.ones(len(scores))])
    weights, ridge = np.zeros(2), 1e-3
    for _ in range(100):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (counts * (probs - targets)) + ridge * weights
        hessian = features.T * (
            counts * probs * (1 - probs)
        ) @ features + ridge * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    return round(float(weights[0]), 6), round(float(weights[1]), 6)
