"""Document quality scoring with hierarchical empirical Bayes, combining a text classifier with site-level priors.

A logistic regression maps each text to a likelihood ratio. Its predictions for all documents are aggregated
by path and by host. Each host's rate of good documents is shrunk towards the corpus rate, and each path's towards
its host's, with the strength estimated from between-site variance. The result is the prior for the likelihood ratio.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import list_array
from tillhouse.llm.columns import WORD_PATTERN, pack_row, text_or_empty, unpack_row
from tillhouse.llm.tasks import map_text_batches
from tillhouse.llm.text_shape import extract_shape_features
from tillhouse.llm.training import balanced_sample, minimize
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize

# Prior strength is a pseudo-count of at least 1. This cap applies when sites differ only by sampling noise.
_MAX_PRIOR_STRENGTH = 1e6


@dataclass(frozen=True)
class TextClassifier:
    """Linear model where ``features @ weights + offset`` is the good/bad log likelihood ratio; ``base_rate`` is P(good)."""

    weights: np.ndarray | None
    offset: float
    base_rate: float

    def evidence(self, texts: pa.Array) -> pa.Array:
        if self.weights is None:
            return pa.array(np.zeros(len(texts)))
        return pa.array(
            (extract_shape_features(texts) * self.weights).sum(axis=1) + self.offset
        )


def train_text_classifier(
    documents: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_examples: int = 10_000,
) -> TextClassifier:
    """Train a classifier on at most ``max_examples`` documents labelled good (1) or bad (0) in ``labels``.

    Null labels and null keys are ignored. If either class is missing, the log likelihood ratio is always 0.
    """
    valid_labels = labels.select(
        F.col(key).alias("key"), (F.col(label).cast("int") > 0).alias("good")
    ).dropna()
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    valid_labels = materialize(
        valid_labels.join(texts.select("key").distinct(), "key", "left_semi")
    )
    good_count, label_count = valid_labels.agg(F.count_if("good"), F.count("*")).first()
    base_rate = (good_count + 1) / (label_count + 2)

    features = map_text_batches(
        documents.sparkSession, _extract_feature_lists, "array<float>", "text"
    )
    examples = (
        texts.join(
            F.broadcast(balanced_sample(valid_labels, "good", max_examples)), "key"
        )
        .select("key", "good", features.alias("features"))
        .groupBy("key", "good")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by([("key", "ascending"), ("good", "ascending")])
    )
    targets = examples["good"].to_numpy()
    if targets.all() or not targets.any():
        return TextClassifier(None, 0.0, base_rate)
    feature_matrix = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(targets), -1)
    )
    coefficients = _fit_logistic_regression(
        np.column_stack([feature_matrix, np.ones(len(targets))]), targets
    )
    return TextClassifier(
        coefficients[:-1], coefficients[-1] - _logit(targets.mean()), base_rate
    )


def score_quality(
    documents: DataFrame,
    classifier: TextClassifier,
    *,
    host: Column | str = "host",
    path: Column | str = "path",
    text: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Score each document with its probability of being good quality.

    Adds ``text_score`` (text-only probability), ``host_prior`` and ``path_prior`` (smoothed leave-one-out
    rates of good documents), ``quality_score`` (the posterior combining text and prior)
    and ``kept`` (whether the posterior is at least ``threshold``).

    A null host or path is treated as empty. A text that is null or has no words scores 0 and does not
    affect the priors. Texts are not truncated, duplicate rows each count, and empty input gives empty output.

    Args:
        path: The section of the host that a document belongs to, such as its first URL path segment.
    """
    log_likelihood_ratio = map_text_batches(
        documents.sparkSession, classifier.evidence, "double", text
    )
    scored_df = pack_row(
        documents,
        host=text_or_empty(host),
        path=text_or_empty(path),
        evidence=F.when(F.col(text).rlike(WORD_PATTERN), log_likelihood_ratio),
    ).withColumn("vote", _sigmoid(F.col("evidence") + _logit(classifier.base_rate)))

    # Sum as decimals so that the result is independent of row order.
    good_count = F.sum(F.col("vote").cast("decimal(10,9)")).alias("good")
    path_stats = materialize(
        scored_df.groupBy("host", "path").agg(F.count("vote").alias("n"), good_count)
    )
    host_stats = materialize(
        path_stats.groupBy("host").agg(
            F.sum("n").alias("host_n"), F.sum("good").alias("host_good")
        )
    )
    site_stats = materialize(lookup(path_stats, host_stats, "host"))
    corpus_rate, host_strength, path_strength = _estimate_hyperparameters(
        host_stats, site_stats
    )

    doc_n = F.col("vote").isNotNull().cast("int")
    doc_score = F.coalesce("vote", F.lit(0.0))
    host_prior = _smoothed_rate(
        F.col("host_good") - doc_score,
        F.col("host_n") - doc_n,
        F.lit(corpus_rate),
        host_strength,
    )
    # Exclude the path's own documents from its parent rate to avoid double counting.
    parent_rate = _smoothed_rate(
        F.expr("host_good - good"),
        F.expr("host_n - n"),
        F.lit(corpus_rate),
        host_strength,
    )
    path_prior = _smoothed_rate(
        F.col("good") - doc_score, F.col("n") - doc_n, parent_rate, path_strength
    )
    score = F.coalesce(
        _sigmoid(F.col("evidence") + F.log(path_prior) - F.log1p(-path_prior)),
        F.lit(0.0),
    )
    return unpack_row(
        lookup(
            scored_df,
            site_stats,
            ["host", "path"],
            "left",
            origin=scored_df.select("host", "path"),
        ),
        {
            "text_score": doc_score,
            "host_prior": host_prior,
            "path_prior": path_prior,
            "quality_score": score,
            "kept": score >= threshold,
        },
    )


def _estimate_hyperparameters(
    host_stats: DataFrame, site_stats: DataFrame
) -> tuple[float, float, float]:
    """Estimate the corpus rate of good documents and the host and path prior strengths."""
    n, good_count = (
        float(total or 0)
        for total in host_stats.agg(F.sum("host_n"), F.sum("host_good")).first()
    )
    rate = (good_count + 1) / (n + 2)
    host_groups = host_stats.select(
        "host_n", "host_good", F.lit(max(n, 1.0)), F.lit(good_count)
    )
    path_groups = site_stats.select("n", "good", "host_n", "host_good")
    return (
        rate,
        _estimate_prior_strength(host_groups, rate),
        _estimate_prior_strength(path_groups, rate),
    )


def _estimate_prior_strength(groups: DataFrame, rate: float) -> float:
    """Estimate a beta prior's pseudo-count by the method of moments (Kleinman, 1973).

    Variance around the parent rates in excess of sampling noise is attributed to true differences between groups.
    """
    groups = groups.toDF("n", "good", "parent_n", "parent_good").filter("n > 0")
    sum_of_squares, degrees_of_freedom, weight = groups.selectExpr(
        "sum(n * pow(double(good) / n - double(parent_good) / parent_n, 2))",
        "sum(1 - n / parent_n)",
        "sum((n - 1) * (1 - n / parent_n))",
    ).first()
    if (
        not weight
        or (overdispersion := sum_of_squares / (rate * (1 - rate)) - degrees_of_freedom)
        <= 0
    ):
        return _MAX_PRIOR_STRENGTH
    return min(max(weight / overdispersion - 1, 1.0), _MAX_PRIOR_STRENGTH)


def _smoothed_rate(
    good_count: Column, n: Column, parent_rate: Column, strength: float
) -> Column:
    rate = (good_count + strength * parent_rate) / (n + strength)
    return F.greatest(F.least(rate, F.lit(1 - 1e-9)), F.lit(1e-9))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    features = extract_shape_features(texts)
    return list_array(features.ravel(), np.full(len(texts), features.shape[1]))


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, l2_penalty: float = 0.1
) -> np.ndarray:
    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        log_normaliser = np.logaddexp(0, logits)
        loss = (log_normaliser - logits * targets).sum() + l2_penalty * (
            weights @ weights
        ) / 2
        return (
            loss,
            (np.exp(logits - log_normaliser) - targets) @ features
            + l2_penalty * weights,
        )

    return minimize(objective, features.shape[1])
