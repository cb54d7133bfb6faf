"""Shared classifier training utilities: holdout folds, bounded training samples and an L-BFGS optimizer."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.sources.scratch import staged


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a row is in ``fold``, using the CRC-32 of its ``doc_id`` as a string. Null ids match no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, size: int, balanced: bool = False
) -> DataFrame:
    """Sample up to ``size`` labelled documents by hash, returning ``doc_id``, ``label``, ``weight`` and ``text``.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either are ignored. Labels are deduplicated, and
    documents with conflicting labels are dropped. A ``balanced`` sample gives each class an equal share, provided
    it has enough documents. ``weight`` is proportional to the number of documents each sampled row represents.
    Only ids are ranked, and at most ``size`` of them are broadcast to look up their texts. If an id has several
    texts, the one that sorts first is used.
    """
    labels_by_doc = labels.select("doc_id", "label").dropna().groupBy("doc_id")
    labels = labels_by_doc.agg(
        F.when(F.min("label") == F.max("label"), F.min("label")).alias("label")
    ).dropna()
    labels = labels.join(
        staged(labels.groupBy("label").agg(F.count("*").alias("peers"))), "label"
    )
    id_hash = F.shiftrightunsigned(F.xxhash64("doc_id"), 1).cast("double")
    sample = staged(
        labels.orderBy(
            id_hash * F.col("peers") if balanced else id_hash, "doc_id", "label"
        ).limit(size)
    )
    weights = sample.groupBy("label").agg(
        (F.max("peers") / F.count("*")).alias("weight")
    )
    return (
        documents.select("doc_id", "text")
        .join(F.broadcast(sample.join(weights, "label")), "doc_id")
        .groupBy("doc_id", "label", "weight")
        .agg(F.min("text").alias("text"))
    )


def minimize(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iterations: int = 200,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Return the point that minimizes a smooth convex function, using L-BFGS with backtracking line search."""
    x, history = x0, deque(maxlen=20)
    loss, gradient = loss_and_gradient(x)
    for _ in range(max_iterations):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := loss_and_gradient(x + step))[0] > loss + 1e-4 * (
            gradient @ step
        ):
            step /= 2
        improvement = loss - trial[0]
        grad_delta = trial[1] - gradient
        x, (loss, gradient) = x + step, trial
        if improvement <= tolerance * max(abs(loss), 1.0):
            break
        history.append((step, grad_delta))
    return x


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Run the L-BFGS two-loop recursion over the most recent (step, gradient delta) pairs."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    result, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append((step @ result) / (step @ grad_delta))
        result -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    result *= (step @ grad_delta) / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas), strict=True):
        result += (alpha - (grad_delta @ result) / (step @ grad_delta)) * step
    return result


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
