"""Shared classifier training utilities: size-bounded sampling of labelled texts, and logistic regression."""

from collections import defaultdict
from itertools import accumulate, takewhile
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    length,
    lit,
    map_from_arrays,
    pmod,
    xxhash64,
)

from tilth.llm.texts import to_utf8_bytes
from tilth.sources.scratch import checkpoint

MAX_LABELS = 1000
# A single text may use at most 1 / MAX_TEXT_BYTES_DIVISOR of the sample's byte budget.
MAX_TEXT_BYTES_DIVISOR = 32


class TrainingSample(NamedTuple):
    texts: dict[Any, list[bytes]]
    labelled_rows: dict[Any, int]


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> TrainingSample:
    """Sample full, distinct, non-empty texts by label, capped at ``max_rows`` and ``max_bytes`` in total.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either are ignored. The sample is roughly balanced
    across labels, subject to the rows available. Sampling is hash-based, so it does not depend on partitioning.
    Texts longer than ``max_bytes // MAX_TEXT_BYTES_DIVISOR`` bytes are skipped.
    """
    labels = labels.select("doc_id", "label").dropna()
    label_counts = dict(
        labels.groupBy("label").count().orderBy("label").limit(MAX_LABELS + 1).collect()
    )
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"there are more than {MAX_LABELS} distinct labels")
    if not label_counts:
        return TrainingSample({}, {})
    class_size = map_from_arrays(
        lit(list(label_counts)), lit(list(label_counts.values()))
    )[col("label")]
    sampling_key = pmod(xxhash64("doc_id"), 1 << 40).cast("double") * class_size
    sampled_labels = (
        labels.distinct()
        .withColumn("draw", sampling_key)
        .orderBy("draw", "doc_id", "label")
        .limit(max_rows)
    )

    texts = docs.select("doc_id", to_utf8_bytes("text").alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    texts = texts.filter(length("text").between(1, max_bytes // MAX_TEXT_BYTES_DIVISOR))
    texts = texts.groupBy("label", "text").agg(F.min("draw").alias("draw"))
    texts = checkpoint(texts.withColumn("tie", xxhash64("label", "text")))
    candidates = (
        texts.select("draw", "tie", length("text").alias("size"))
        .orderBy("draw", "tie")
        .limit(max_rows)
        .collect()
    )
    cumulative_sizes = list(
        takewhile(
            lambda total: total <= max_bytes, accumulate(row.size for row in candidates)
        )
    )
    texts_by_label = defaultdict(list)
    if cumulative_sizes:
        cutoff = candidates[len(cumulative_sizes) - 1]
        within_budget = (col("draw") < cutoff.draw) | (col("draw") == cutoff.draw) & (
            col("tie") <= cutoff.tie
        )
        for row in sorted(
            texts.filter(within_budget).collect(),
            key=lambda row: (row.label, row.draw, row.tie),
        ):
            texts_by_label[row.label].append(bytes(row.text))
    return TrainingSample(dict(texts_by_label), label_counts)


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, dense: np.ndarray) -> "SparseRows":
        return cls(*dense.nonzero(), dense[dense != 0], dense.shape)

    def times(self, matrix: np.ndarray) -> np.ndarray:
        sums = [
            np.bincount(self.rows, self.values * column[self.columns], self.shape[0])
            for column in matrix.T
        ]
        return np.stack(sums, axis=1)

    def transposed(self) -> "SparseRows":
        return SparseRows(self.columns, self.rows, self.values, self.shape[::-1])


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_logistic_regression(
    features: SparseRows, targets: np.ndarray, penalty: float, steps: int
) -> np.ndarray:
    """Fit multinomial logistic regression with an L2 penalty, using Nesterov accelerated gradient descent.

    ``targets`` holds one-hot labels scaled by each row's weight. Returns weights of shape (n_features, n_classes).
    """
    abs_features = features._replace(values=np.abs(features.values))
    row_weights = targets.sum(axis=1, keepdims=True)
    # A per-feature curvature bound sets the step size, so rare features get larger steps and no update overshoots.
    curvature = (
        abs_features.transposed().times(
            row_weights * abs_features.times(np.ones((features.shape[1], 1)))
        )
        / 2
        + penalty
    )
    weights = lookahead = np.zeros((features.shape[1], targets.shape[1]))
    for step in range(steps):
        gradient = (
            features.transposed().times(
                softmax(features.times(lookahead)) * row_weights - targets
            )
            + penalty * lookahead
        )
        weights, previous_weights = lookahead - gradient / curvature, weights
        lookahead = weights + step / (step + 3) * (weights - previous_weights)
    return weights
