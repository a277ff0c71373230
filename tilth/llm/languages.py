"""Hierarchical language identification: predict the language family, then the language within it.

Both stages use linear SVMs on hashed character n-grams. Families are classified one-vs-rest. Languages within a
family are classified one-vs-one, so each classifier can focus on the features that distinguish two closely related
languages. The language with the most pairwise votes is the prediction.
"""

import math
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tilth.llm.tasks import map_values
from tilth.llm.texts import SPACE, TextNormaliser, to_utf8_bytes
from tilth.llm.training import sample_labelled_texts

UNDETERMINED = "und"
MAX_SAMPLE_ROWS = 4000
MAX_SAMPLE_BYTES = 32 << 20
MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 14
CHARS_PER_BATCH = 1 << 20
SVM_COST = 10.0
EPOCHS = 8

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "finnic": "et fi",
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "indo-aryan": "bn gu hi mr ne pa ur",
    "iranian": "fa ku ps tg",
    "malayo-polynesian": "id jv ms su tl",
    "romance": "ca es fr gl it oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr tt uz",
}

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageFamilyModel:
    """One-vs-one classifier for the languages in a family.

    ``duels`` has one weight column per pair of ``languages``. A positive margin favours the first of the pair.
    """

    name: str
    languages: Sequence[str]
    duels: np.ndarray

    def winner(self, vector: SparseVector) -> tuple[str, float]:
        """Return the language with the most votes and its minimum margin. The higher minimum margin breaks ties."""
        margins = np.full((len(self.languages),) * 2, np.inf)
        for (i, j), margin in zip(
            combinations(range(len(self.languages)), 2), _margins(vector, self.duels)
        ):
            margins[i, j], margins[j, i] = margin, -margin
        scores = list(
            zip((margins > 0).sum(axis=1).tolist(), margins.min(axis=1).tolist())
        )
        return self.languages[scores.index(max(scores))], max(scores)[1]


@dataclass(frozen=True)
class LanguageModel:
    """Two-stage language classifier. ``weights`` has a one-vs-rest column for each entry in ``families``."""

    families: Sequence[LanguageFamilyModel]
    weights: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the text's ``lang``, ``family`` and a ``score`` that increases with both stages' margins.

        Returns ``und`` with a null family and a score of 0 if the text is null or has no letters, or if the model
        had no training examples. Ties go to the name that sorts first. Long texts are processed in batches without
        truncation. The result depends only on ``text``, so duplicate rows get the same prediction. An empty
        DataFrame yields no predictions.
        """
        return map_values(
            to_utf8_bytes(text),
            self._predictions,
            "struct<lang: string, family: string, score: double>",
        )

    def _predictions(self, texts: Iterator[bytes]) -> Iterator[tuple]:
        normalise = TextNormaliser(_is_letter_or_mark)
        for text in texts:
            if not self.families or not _has_letter(text):
                yield UNDETERMINED, None, 0.0
                continue
            vector = _vectorise_ngrams(normalise(text))
            margins = _margins(vector, self.weights)
            family = self.families[margins.argmax()]
            language, min_pairwise_margin = family.winner(vector)
            yield language, family.name, _confidence(margins.max()) * _confidence(
                min_pairwise_margin
            )


def train_language_model(
    docs: DataFrame,
    families: Mapping[str, str] = FAMILIES,
    sample_rows: int = MAX_SAMPLE_ROWS,
    sample_bytes: int = MAX_SAMPLE_BYTES,
) -> LanguageModel:
    """Train on up to ``sample_rows`` whole texts and ``sample_bytes`` in total, split evenly across languages.

    Rows with no ``doc_id``, no ``lang`` or no letters are ignored. Texts are deduplicated within each language.
    Variants such as ``pt-BR`` or ``sr_Latn`` are treated as separate languages in the family of their base code.
    """
    sample = sample_labelled_texts(
        docs,
        docs.select("doc_id", col("lang").alias("label")),
        sample_rows,
        sample_bytes,
    )
    family_by_code = {
        code: family for family, codes in families.items() for code in codes.split()
    }
    normalise = TextNormaliser(_is_letter_or_mark)
    examples: dict[str, dict[str, list[SparseVector]]] = defaultdict(dict)
    for language, texts in sample.texts.items():
        if vectors := [
            _vectorise_ngrams(normalise(text)) for text in texts if _has_letter(text)
        ]:
            code = re.split("[-_]", language)[0].lower()
            examples[family_by_code.get(language) or family_by_code.get(code, code)][
                language
            ] = vectors

    positives = {
        name: [vec for group in examples[name].values() for vec in group]
        for name in sorted(examples)
    }
    negatives = {
        name: [vec for other in positives if other != name for vec in positives[other]]
        for name in positives
    }
    pairwise_weights = {
        name: _fit_svms(list(combinations(examples[name].values(), 2)))
        for name in positives
    }
    return LanguageModel(
        [
            LanguageFamilyModel(name, list(examples[name]), pairwise_weights[name])
            for name in positives
        ],
        _fit_svms([(positives[name], negatives[name]) for name in positives]),
    )


def _has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode(errors="replace")))


def _is_letter_or_mark(character: str) -> bool:
    return unicodedata.category(character)[0] in "LM"


def _vectorise_ngrams(codes: np.ndarray) -> SparseVector:
    """Return the indices and values of the hashed n-gram counts, log-scaled and L2-normalised."""
    codes = np.concatenate([np.full(MAX_NGRAM_LENGTH - 1, SPACE, np.uint32), codes])
    counts = np.zeros(1 << FEATURE_BITS, np.int64)
    for start in range(0, len(codes) - MAX_NGRAM_LENGTH + 1, CHARS_PER_BATCH):
        batch = codes[start : start + CHARS_PER_BATCH + MAX_NGRAM_LENGTH - 1]
        hashes = [np.uint32(0)]
        for lag in range(MAX_NGRAM_LENGTH):
            hashes.append(
                (hashes[-1] + batch[MAX_NGRAM_LENGTH - 1 - lag : len(batch) - lag])
                * np.uint32(0x9E3779B1)
            )
        counts += np.bincount(
            np.concatenate(hashes[1:]) >> 32 - FEATURE_BITS, minlength=len(counts)
        )
    indices = np.flatnonzero(counts > 0)
    values = np.log1p(counts[indices].astype(np.float32))
    return indices, values / np.sqrt((values * values).sum())


def _margins(vector: SparseVector, weights: np.ndarray) -> np.ndarray:
    return np.einsum("f,fm->m", vector[1], weights.take(vector[0], axis=0))


def _confidence(margin: float) -> float:
    """Map a margin to a confidence score: 0.5 at the decision boundary and 0.98 at a margin of 1."""
    return (1 + math.tanh(2 * margin)) / 2


def _fit_svms(
    training_sets: list[tuple[list[SparseVector], list[SparseVector]]],
) -> np.ndarray:
    weights = np.zeros((1 << FEATURE_BITS, len(training_sets)), np.float32)
    for column, (positives, negatives) in enumerate(training_sets):
        weights[:, column] = _fit_svm(positives, negatives)
    return weights


def _fit_svm(
    positives: list[SparseVector], negatives: list[SparseVector]
) -> np.ndarray:
    """Fit a hinge-loss linear SVM by dual coordinate descent (Hsieh et al., 2008). Vectors must have unit norm."""
    examples = [(1, *vector) for vector in positives] + [
        (-1, *vector) for vector in negatives
    ]
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in rng.permutation(len(examples)).tolist():
            label, indices, values = examples[i]
            margin = label * float((weights[indices] * values).sum())
            if delta := min(max(duals[i] + 1 - margin, 0), SVM_COST) - duals[i]:
                duals[i] += delta
                weights[indices] += label * delta * values
    return weights
