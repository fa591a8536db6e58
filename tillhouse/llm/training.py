"""Shared training utilities for the small models: bounded sampling of labelled rows and an L-BFGS optimiser."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize

_HASH_RANGE = 1 << 53


def uniform_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` distinct rows uniformly.

    Rows are selected by content hash, so the sample is independent of row order and partitioning.
    """
    return _sample_by_hash(df.withColumn("_size", F.lit(df.count())), df.columns, limit)


def balanced_sample(df: DataFrame, label: str, limit: int) -> DataFrame:
    """Sample like ``uniform_sample``, but with roughly equal counts per ``label`` value. Null labels are dropped."""
    labelled_df = df.filter(F.col(label).isNotNull())
    class_counts = materialize(
        labelled_df.groupBy(label).agg(F.count("*").alias("_size"))
    )
    return _sample_by_hash(lookup(labelled_df, class_counts, label), df.columns, limit)


def _sample_by_hash(df: DataFrame, columns: list[str], limit: int) -> DataFrame:
    """Sample by approximate hash rank within each stratum of ``_size`` rows, filtering on rank before the shuffle."""
    approx_rank = (
        F.pmod(F.xxhash64(*columns), F.lit(_HASH_RANGE)) / _HASH_RANGE * F.col("_size")
    )
    candidates = df.select(*columns, approx_rank.alias("_place")).filter(
        F.col("_place") < limit
    )
    return (
        candidates.distinct().orderBy("_place", *columns).limit(limit).select(*columns)
    )


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    dim: int,
    max_iter: int = 150,
    history_size: int = 12,
) -> np.ndarray:
    """Find the ``dim`` parameters that minimise a smooth convex ``objective`` returning (loss, gradient), using L-BFGS."""
    params = np.zeros(dim)
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=history_size)
    for _ in range(max_iter):
        step = -_lbfgs_direction(gradient, history)
        while True:
            if -(gradient @ step) < 1e-7 * max(abs(loss), 1):
                return params
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
            step /= 2
        if (gradient_delta := new_gradient - gradient) @ step > 0:
            history.append((step, gradient_delta))
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params


def _lbfgs_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas), strict=True):
        direction += (
            alpha - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction
