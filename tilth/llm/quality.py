"""Compression-based text quality classifier.

Zstandard dictionaries are trained separately on good and bad examples. The main feature is the *compression gain*:
the bytes saved by using the good dictionaries instead of the bad ones, as a fraction of the larger compressed size.
Logistic calibration converts it to a probability.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tilth.llm.tasks import map_values
from tilth.llm.texts import to_utf8_bytes
from tilth.llm.training import (
    SparseRows,
    fit_logistic_regression,
    sample_labelled_texts,
)

MAX_SAMPLE_ROWS = 4000
MAX_SAMPLE_BYTES = 32 << 20
QUALITY_THRESHOLD = 0.3
# Each fold trains one dictionary pair. Calibration uses out-of-fold features to avoid leakage.
NUM_FOLDS = 3
DICTIONARY_BYTES = 64 << 10
# Compress in blocks; otherwise back-references within a long text would outweigh the dictionary.
BLOCK_BYTES = 512
COMPRESSION_LEVEL = 3
# Text length at which the compression features get half weight.
HALF_CONFIDENCE_BYTES = 64


@dataclass(frozen=True)
class QualityModel:
    """Trained classifier: (bad, good) dictionary pairs, calibration weights and the prior of the good class."""

    dictionaries: Sequence[tuple[bytes, bytes]]
    weights: Sequence[float]
    prior: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is good. Long texts are not truncated.

        Falls back to the prior for null or empty texts, and for all texts if the model was trained on fewer than
        ``NUM_FOLDS`` examples of either class.
        """
        return map_values(to_utf8_bytes(text), self._scores, "double")

    def _scores(self, texts: Iterator[bytes]) -> Iterator[float]:
        compressor_pairs = _create_compressors(self.dictionaries)
        baseline = _create_baseline_compressor()
        for text in texts:
            if text and compressor_pairs:
                features = _compute_compression_features(
                    text, compressor_pairs, baseline
                )
                logit = sum(
                    weight * value
                    for weight, value in zip(self.weights, features, strict=True)
                )
                yield (1 + math.tanh(logit / 2)) / 2
            else:
                yield self.prior


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = MAX_SAMPLE_ROWS,
    sample_bytes: int = MAX_SAMPLE_BYTES,
) -> QualityModel:
    """Train on a sample of labelled documents, capped at ``sample_rows`` full texts and ``sample_bytes`` in total.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Rows with other values or a null id are
    dropped, texts are deduplicated per label, and other columns are ignored.
    """
    labels = labels.filter(col("quality").isin(0, 1)).select(
        "doc_id", col("quality").alias("label")
    )
    sample = sample_labelled_texts(docs, labels, sample_rows, sample_bytes)
    class_texts = [sample.texts.get(label, []) for label in (0, 1)]
    prior = (sample.labelled_rows.get(1, 0) + 1) / (
        sum(sample.labelled_rows.values()) + 2
    )
    if min(map(len, class_texts)) < NUM_FOLDS:
        return QualityModel((), (), prior)

    dictionaries = [
        tuple(_build_dictionary(texts[fold::NUM_FOLDS]) for texts in class_texts)
        for fold in range(NUM_FOLDS)
    ]
    compressor_pairs = _create_compressors(dictionaries)
    baseline = _create_baseline_compressor()
    out_of_fold_pairs = [
        compressor_pairs[:fold] + compressor_pairs[fold + 1 :]
        for fold in range(NUM_FOLDS)
    ]
    features = np.array(
        [
            _compute_compression_features(
                text, out_of_fold_pairs[i % NUM_FOLDS], baseline
            )
            for texts in class_texts
            for i, text in enumerate(texts)
        ]
    )
    # The sample is class-balanced, so reweight its rows to match the original label distribution.
    row_weights = np.diag(
        [(1 - prior) / len(class_texts[0]), prior / len(class_texts[1])]
    ) * len(features)
    return QualityModel(
        dictionaries,
        _calibrate(features, row_weights.repeat(list(map(len, class_texts)), axis=0)),
        prior,
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep rows whose text scores at least ``threshold``, preserving all columns regardless of name.

    Rows are scored independently, so ids may be null and duplicates get the same result. Empty input returns no rows.
    """
    return docs.filter(model.score("text") >= threshold)


def _split_into_blocks(text: bytes) -> list[bytes]:
    block_size = math.ceil(len(text) / math.ceil(len(text) / BLOCK_BYTES))
    return [
        text[start : start + block_size] for start in range(0, len(text), block_size)
    ]


def _build_dictionary(texts: list[bytes]) -> bytes:
    """Train a dictionary, or concatenate the texts if they fit within ``DICTIONARY_BYTES``."""
    if sum(map(len, texts)) <= DICTIONARY_BYTES:
        return b"\n".join(texts)
    blocks = [block for text in texts for block in _split_into_blocks(text)]
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, blocks, k=200, d=8, level=COMPRESSION_LEVEL
    ).as_bytes()


def _create_compressors(
    dictionaries: Sequence[tuple[bytes, bytes]],
) -> list[list[zstandard.ZstdCompressor]]:
    return [
        [
            zstandard.ZstdCompressor(
                COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(data),
                write_dict_id=False,
            )
            for data in pair
        ]
        for pair in dictionaries
    ]


def _create_baseline_compressor() -> zstandard.ZstdCompressor:
    """Create a compressor with no dictionary or entropy coding of literals, so it only exploits repetition."""
    params = zstandard.ZstdCompressionParameters.from_level(
        -1, source_size=BLOCK_BYTES, min_match=4
    )
    return zstandard.ZstdCompressor(compression_params=params)


def _compute_compression_features(
    text: bytes,
    compressor_pairs: list[list[zstandard.ZstdCompressor]],
    baseline: zstandard.ZstdCompressor,
) -> tuple[float, ...]:
    """Return the intercept, confidence, compression gain, and log compression ratios (best class and baseline).

    The two ratios indicate how much gain was achievable: no dictionary helps much on repetitive text. The gain
    and ratios are noisy for short texts, so they are scaled by a confidence factor that grows with text length.
    """
    blocks = _split_into_blocks(text)
    bad_ratio, good_ratio, baseline_ratio = (
        sum(
            len(compressor.compress(block))
            for compressor in compressors
            for block in blocks
        )
        / (len(compressors) * len(text))
        for compressors in (*zip(*compressor_pairs), [baseline])
    )
    gain = (bad_ratio - good_ratio) / max(bad_ratio, good_ratio)
    confidence = len(text) / (len(text) + HALF_CONFIDENCE_BYTES)
    return (
        1.0,
        confidence,
        confidence * gain,
        confidence * math.log(min(bad_ratio, good_ratio, 1)),
        confidence * math.log(min(baseline_ratio, 1)),
    )


def _calibrate(features: np.ndarray, targets: np.ndarray) -> list[float]:
    mean = features.mean(axis=0)
    std = features.std(axis=0) + 1e-3
    mean[0], std[0] = 0, 1
    coefficients = fit_logistic_regression(
        SparseRows.of((features - mean) / std), targets, penalty=0.2, steps=500
    )
    weights = (coefficients[:, 1] - coefficients[:, 0]) / std
    weights[0] -= (weights * mean).sum()
    return weights.tolist()
