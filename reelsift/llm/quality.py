"""A quality classifier trained on trusted high-quality documents and the unlabelled corpus."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsift.functions.sampling import hash_bucket
from reelsift.llm.batches import (
    chunked_udf,
    iter_chunks,
    list_array_to_matrix,
    matrix_to_list_array,
)
from reelsift.llm.inputs import prepare_texts, sanitize_text
from reelsift.llm.pu_learning import (
    estimate_class_prior,
    fit_non_negative,
    fit_logistic_regression,
    sigmoid,
)
from reelsift.llm.text_features import N_STYLE_FEATURES, N_WORD_BUCKETS, text_features
from reelsift.operators.keyed import materialize_lookup
from reelsift.workspace import scratch_scope

MIN_SCORE = 0.3
SAMPLE_SIZE = 10_000
_PENALTY_ROWS = 1.0
_MIN_SIGNIFICANT_GAP = 5
_MIN_STDDEV = 0.01
_SCORE_BINS = 2_000

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QualityModel:
    """Weights for ``text_features`` plus an intercept, and the class prior of good documents."""

    weights: np.ndarray
    prior: float

    def score(self, text: Column | str) -> Column:
        """Score the full text's quality from 0 to 1. Null is treated as an empty string."""
        return _score_text(self.weights[None], text)[0]


def fit_quality_model(
    docs: DataFrame, trusted: DataFrame, sample_size: int = SAMPLE_SIZE
) -> QualityModel:
    """Train a quality model, using the documents whose ``doc_id`` is in ``trusted`` as positives.

    ``docs`` requires ``doc_id`` and ``text``; other columns are ignored, and scores depend only on
    the text. No negative labels are needed. The weights are fitted on up to ``sample_size`` trusted
    documents and up to as many from the whole corpus, sampled by smallest id hash. Feature means
    and standard deviations, the mean differences used to select word buckets, and the class prior
    are computed over all documents.

    Null and duplicate ids are handled by ``inputs.deduplicate_by_id``, and trusted ids with no
    matching document are ignored. With no trusted documents, including on empty input, every text
    scores 0.5.
    """
    with scratch_scope(docs.sparkSession):
        return _fit(
            prepare_texts(docs), trusted.select("doc_id").distinct(), sample_size
        )


def score_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add or replace ``score`` and ``predicted`` (1 if ``score >= min_score``, otherwise 0).

    Every row is retained and scored regardless of its id or text length. No shuffle is required.
    """
    scored = docs.withColumn("score", model.score("text"))
    return scored.withColumn("predicted", (F.col("score") >= min_score).cast("int"))


def _fit(texts: DataFrame, trusted: DataFrame, sample_size: int) -> QualityModel:
    sample = _collect_training_sample(texts, trusted, sample_size)
    is_trusted, is_unlabelled = (
        sample[name].to_numpy() for name in ("trusted", "unlabelled")
    )
    if not is_trusted.any():
        log.warning(
            "no document is trusted, so the quality model cannot tell texts apart"
        )
        return QualityModel(np.zeros(N_STYLE_FEATURES + N_WORD_BUCKETS + 1), 0.5)

    features = list_array_to_matrix(sample["features"].combine_chunks())
    means, stddevs, mean_diffs = _feature_statistics(texts, trusted)
    scale = _scales(stddevs, mean_diffs, is_trusted.sum(), is_unlabelled.sum())
    inputs = np.pad((features - means) / scale, ((0, 0), (0, 1)), constant_values=1)
    penalty = _PENALTY_ROWS / int(is_trusted.sum())

    def unscale_weights(scaled_weights: np.ndarray) -> np.ndarray:
        weights = scaled_weights[:-1].astype(np.float64) / scale
        return np.append(weights, scaled_weights[-1] - weights @ means)

    def fit_out_of_fold(fold: int) -> np.ndarray:
        is_train = sample["half"].to_numpy() != fold
        return fit_logistic_regression(
            inputs[is_train & is_trusted], inputs[is_train & is_unlabelled], penalty
        )

    prior = _estimate_corpus_prior(
        texts, trusted, np.array([unscale_weights(fit_out_of_fold(n)) for n in (0, 1)])
    )
    scaled_weights = fit_non_negative(
        inputs[is_trusted], inputs[is_unlabelled], prior, penalty
    )
    return QualityModel(unscale_weights(scaled_weights), prior)


def _feature_statistics(texts: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Return each feature's corpus mean, standard deviation, and trusted mean minus corpus mean."""
    columns = ["feature", "n", "total", "squares", "n_trusted", "trusted_total"]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(columns), N_STYLE_FEATURES + N_WORD_BUCKETS))
        feature_index, n, total, sum_squares, n_trusted, trusted_total = sums
        feature_index += np.arange(len(feature_index))
        for batch in filter(len, batches):
            features = np.vstack(
                [*map(text_features, iter_chunks(batch["text"]))], dtype=np.float64
            )
            is_trusted = batch["trusted"].to_numpy(zero_copy_only=False)
            n += len(features)
            total += features.sum(axis=0)
            sum_squares += np.einsum("ij,ij->j", features, features)
            n_trusted += is_trusted.sum()
            trusted_total += features[is_trusted].sum(axis=0)
        yield pa.record_batch(list(sums), columns)

    flagged = texts.join(
        materialize_lookup(trusted.withColumn("trusted", F.lit(True))), "doc_id", "left"
    )
    partial_sums = flagged.select(
        "text", F.col("trusted").isNotNull().alias("trusted")
    ).mapInArrow(compute_partial_sums, ", ".join(f"{name} double" for name in columns))
    feature_sums = partial_sums.groupBy("feature").sum(*columns[1:])
    _, n, total, sum_squares, n_trusted, trusted_total = np.array(
        sorted(feature_sums.collect())
    ).T
    means = total / n
    stddevs = np.sqrt(np.maximum(sum_squares / n - means**2, 0))
    return np.array([means, stddevs, trusted_total / n_trusted - means], np.float32)


def _scales(
    spreads: np.ndarray, gaps: np.ndarray, n_trusted: int, n_unlabelled: int
) -> np.ndarray:
    """Return each feature's scale, based on its standard deviation (``spreads``).

    Word buckets whose mean difference (``gaps``) is within sampling noise get a larger scale,
    which shrinks them.
    """
    spreads = spreads + _MIN_STDDEV
    std_error = spreads * (1 / n_trusted + 1 / n_unlabelled) ** 0.5
    is_insignificant = (np.arange(len(gaps)) >= N_STYLE_FEATURES) & (
        np.abs(gaps) < _MIN_SIGNIFICANT_GAP * std_error
    )
    return np.where(is_insignificant, spreads * N_WORD_BUCKETS**0.5, spreads)


def _estimate_corpus_prior(
    texts: DataFrame, trusted: DataFrame, weights_by_fold: np.ndarray
) -> float:
    """Estimate the fraction of good documents from out-of-fold scores."""
    score_bin = F.floor(
        _score_text(weights_by_fold, "text")[_fold_id()] * _SCORE_BINS
    ).alias("bin")
    flagged = texts.select("doc_id", score_bin).join(
        trusted.withColumn("trusted", F.lit(True)), "doc_id", "left"
    )
    histogram = flagged.groupBy("bin").agg(F.count("trusted"), F.count("*"))
    _, n_trusted, n_documents = np.array(sorted(histogram.collect())).T
    return estimate_class_prior(n_trusted, n_documents)


def _fold_id() -> Column:
    return hash_bucket(["doc_id"], 2)


def _score_text(weights: np.ndarray, text: Column | str) -> Column:
    """Score a text with each row of ``weights``. Summation order is independent of the batch."""

    def score_chunk(texts: pa.Array) -> pa.Array:
        margins = (text_features(texts)[:, None] * weights[:, :-1]).sum(
            axis=2
        ) + weights[:, -1]
        return matrix_to_list_array(sigmoid(margins))

    return chunked_udf(score_chunk, "array<double>")(sanitize_text(text))


def _collect_training_sample(
    texts: DataFrame, trusted: DataFrame, sample_size: int
) -> pa.Table:
    """Collect the trusted and unlabelled samples' features, sorted by id, with membership flags."""

    def sample_ids(ids: DataFrame, is_trusted: bool) -> DataFrame:
        sampled = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_size)
        return sampled.withColumn("trusted", F.lit(is_trusted))

    ids = texts.select("doc_id")
    sampled_ids = (
        sample_ids(ids.join(trusted, "doc_id", "left_semi"), True)
        .union(sample_ids(ids, False))
        .groupBy("doc_id")
        .agg(F.max("trusted").alias("trusted"), (~F.min("trusted")).alias("unlabelled"))
        .withColumn("half", _fold_id())
    )
    features_udf = chunked_udf(
        lambda chunk: matrix_to_list_array(text_features(chunk)), "array<float>"
    )
    sample = texts.join(materialize_lookup(sampled_ids), "doc_id").withColumn(
        "features", features_udf("text")
    )
    return sample.drop("text").toArrow().sort_by("doc_id")
