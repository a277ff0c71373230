"""Licence detection with a paragraph classifier. The scan is a single column expression and needs no shuffle.

Logistic regression on a paragraph's unigrams and bigrams gives the probability of each licence family and of
``unknown``. Probabilities are calibrated on a holdout set. A prediction is confirmed if the paragraph also contains
most of the n-grams in one of the predicted family's templates.
"""

import json
import zlib
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_max,
    coalesce,
    concat,
    crc32,
    exp,
    from_json,
    get,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    transform,
    zip_with,
)

from tilth.llm import licence_texts
from tilth.llm.licence_texts import UNKNOWN, Example
from tilth.llm.training import SparseRows, fit_logistic_regression, softmax

MAX_EXAMPLES = 20_000
HOLDOUT_DIVISOR = 5
MIN_PROBABILITY = 0.5
MIN_COVERAGE = 0.8
# Spark map lookups are linear scans, so the weights are sharded into many small maps by the CRC32 of the n-gram.
WEIGHT_MAPS = 512
# Split only at blank lines or line breaks that end a sentence, so that line-wrapped notices stay in one paragraph.
PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\n)|(?<=[.!?][ \r]\n)|[ \t\r]*\n)\s*"


@dataclass(frozen=True)
class LicenceModel:
    """Paragraph-level licence classifier.

    ``bias`` and each n-gram's ``weights`` hold one value per family. ``templates`` maps each family to the names
    and n-grams of its templates.
    """

    families: Sequence[str]
    bias: Sequence[float]
    weights: dict[str, Sequence[float]]
    templates: dict[str, list[dict]]

    def findings(self, text: Column | str) -> Column:
        """Return an array with one struct per paragraph predicted to state a licence, in document order.

        Each struct has the zero-based ``paragraph`` index, the ``family`` and its ``probability``, the best-matching
        ``template`` and its ``coverage``, and a ``confirmed`` flag. Ties go to the name that sorts last. Null text
        yields an empty array.
        """
        ngram_sets = transform(
            split(coalesce(text, lit("")), PARAGRAPH_BREAK), lambda x: self._known(x)
        )
        candidates = transform(
            ngram_sets,
            lambda ngrams, i: struct(i.alias("paragraph"), ngrams.alias("grams")),
        )
        candidates = transform(
            candidates, lambda x: x.withField("logits", self._logits(x["grams"]))
        )
        candidates = F.filter(
            candidates,
            lambda x: array_max(x["logits"])
            > x["logits"][self.families.index(UNKNOWN)],
        )
        candidates = transform(
            candidates, lambda x: x.withField("best", self._likeliest(x["logits"]))
        )
        candidates = F.filter(
            candidates, lambda x: x["best"]["probability"] >= MIN_PROBABILITY
        )
        candidates = transform(
            candidates,
            lambda x: x.withField("match", self._closest(x["best"], x["grams"])),
        )
        return transform(
            candidates,
            lambda x: struct(
                x["paragraph"].alias("paragraph"),
                *(x["best"][name].alias(name) for name in ("family", "probability")),
                *(x["match"][name].alias(name) for name in ("template", "coverage")),
                coalesce(x["match"]["coverage"] >= MIN_COVERAGE, lit(False)).alias(
                    "confirmed"
                ),
            ),
        )

    def _known(self, paragraph: Column) -> Column:
        return array_distinct(
            F.filter(
                _extract_ngrams(paragraph), lambda ngram: ngram.isin(list(self.weights))
            )
        )

    def _logits(self, ngrams: Column) -> Column:
        shards = [{} for _ in range(WEIGHT_MAPS)]
        for ngram, weights in self.weights.items():
            shards[zlib.crc32(ngram.encode()) % WEIGHT_MAPS][ngram] = weights
        lookup = _json_literal(shards, "array<map<string, array<double>>>")

        def add_weights(logits: Column, ngram: Column) -> Column:
            return zip_with(
                logits,
                lookup[(crc32(ngram) % WEIGHT_MAPS).cast("int")][ngram],
                lambda a, b: a + b,
            )

        return aggregate(ngrams, _json_literal(self.bias, "array<double>"), add_weights)

    def _likeliest(self, logits: Column) -> Column:
        max_logit = array_max(logits)
        sum_exp = aggregate(
            logits, lit(0.0), lambda acc, logit: acc + exp(logit - max_logit)
        )
        scores = zip_with(
            logits,
            lit(list(self.families)),
            lambda logit, name: struct(logit, name.alias("name")),
        )
        return struct(
            array_max(scores)["name"].alias("family"),
            (1 / sum_exp).alias("probability"),
        )

    def _closest(self, prediction: Column, ngrams: Column) -> Column:
        def score_template(template: Column) -> Column:
            size = F.size(template["grams"])
            coverage = F.size(array_intersect(template["grams"], ngrams)) / size
            return struct(
                coverage.alias("coverage"),
                size.alias("size"),
                template["name"].alias("template"),
            )

        lookup = _json_literal(
            self.templates,
            "map<string, array<struct<name: string, grams: array<string>>>>",
        )
        return array_max(transform(lookup[prediction["family"]], score_template))


def scan_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """Return each input row's ``doc_id``, ``licence``, confirmed ``licences`` sorted by name, and all ``findings``.

    ``licence`` is the first confirmed family in the text, or ``unknown`` if there is none, including for null or
    empty text. Rows are classified independently and without truncation, so ids may be null or duplicated and texts
    may be any length. Other columns are ignored regardless of name. Empty input yields no rows.
    """
    confirmed = F.filter("findings", lambda finding: finding["confirmed"])["family"]
    return docs.select("doc_id", model.findings("text").alias("findings")).select(
        "doc_id",
        coalesce(get(confirmed, 0), lit(UNKNOWN)).alias("licence"),
        sort_array(array_distinct(confirmed)).alias("licences"),
        "findings",
    )


def train_licence_model(
    spark: SparkSession,
    examples: Sequence[Example] | None = None,
    templates: Sequence[Example] | None = None,
) -> LicenceModel:
    """Train on up to ``MAX_EXAMPLES`` labelled paragraphs, defaulting to the built-in synthetic examples."""
    examples, templates = (
        examples or licence_texts.generate_training_examples(),
        templates or licence_texts.templates(),
    )
    if not HOLDOUT_DIVISOR <= len(examples) <= MAX_EXAMPLES:
        raise ValueError(f"training takes {HOLDOUT_DIVISOR} to {MAX_EXAMPLES} examples")
    # Extract the training n-grams in Spark too, so that training and inference use the same tokenisation.
    texts = _json_literal(
        [example.paragraph for example in (*examples, *templates)], "array<string>"
    )
    ngrams = (
        spark.range(1)
        .select(transform(texts, lambda text: array_distinct(_extract_ngrams(text))))
        .first()[0]
    )
    ngrams = [[ngram for ngram in text_ngrams if ngram] for text_ngrams in ngrams]
    vocabulary = sorted({ngram for text_ngrams in ngrams for ngram in text_ngrams})
    families = sorted({UNKNOWN, *(example.family for example in examples)})

    features = _build_presence_matrix(ngrams[: len(examples)], vocabulary)
    targets = np.array(
        [[example.family == family for family in families] for example in examples],
        float,
    )
    holdout = np.arange(len(examples)) % HOLDOUT_DIVISOR == 0
    weights = fit_logistic_regression(
        features, targets * ~holdout[:, None], penalty=0.02, steps=300
    )
    weights = _calibrate_weights(
        weights,
        features.times(weights)[holdout],
        targets[holdout],
        families.index(UNKNOWN),
    )

    templates_by_family = defaultdict(list)
    for (name, family), template_ngrams in zip(
        templates, ngrams[len(examples) :], strict=True
    ):
        templates_by_family[family] += (
            [{"name": name, "grams": template_ngrams}] if template_ngrams else []
        )
    bias, *ngram_weights = weights.round(4).tolist()
    return LicenceModel(
        families,
        bias,
        dict(zip(vocabulary, ngram_weights, strict=True)),
        dict(templates_by_family),
    )


def _extract_ngrams(paragraph: Column) -> Column:
    """Return lowercase unigrams and bigrams, normalising "licence" to "license". The last element is null."""
    normalised = replace(lower(paragraph), lit("licenc"), lit("licens"))
    words = regexp_extract_all(normalised, lit(r"[\p{L}\p{N}]+"), 0)

    def append_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        return concat(
            words,
            zip_with(
                words, next_words, lambda left, right: concat(left, lit(" "), right)
            ),
        )

    # Bind the words to a lambda argument so they are evaluated once rather than at every reference.
    return transform(array(words), append_bigrams)[0]


def _json_literal(value: Any, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)


def _build_presence_matrix(
    ngram_lists: list[list[str]], vocabulary: list[str]
) -> SparseRows:
    """Build a binary feature matrix with one row per paragraph, a bias in column 0 and one column per n-gram."""
    col_by_ngram = {ngram: col for col, ngram in enumerate(vocabulary, 1)}
    entries = [
        (row, col)
        for row, ngrams in enumerate(ngram_lists)
        for col in (0, *map(col_by_ngram.get, ngrams))
    ]
    return SparseRows(
        *np.array(entries).T.copy(),
        np.ones(len(entries)),
        (len(ngram_lists), len(vocabulary) + 1),
    )


def _calibrate_weights(
    weights: np.ndarray, logits: np.ndarray, targets: np.ndarray, unknown_index: int
) -> np.ndarray:
    """Scale the weights and shift the unknown class's bias to minimise log loss on the holdout set."""
    is_unknown = np.arange(targets.shape[1]) == unknown_index
    # Smooth labels with one pseudo-count, as in Platt scaling. Otherwise a perfect fit favours an unbounded scale.
    smoothed_targets = (targets * len(targets) + 1 / targets.shape[1]) / (
        len(targets) + 1
    )

    def log_loss(params: tuple[float, float]) -> float:
        return -(
            smoothed_targets
            * np.log(softmax(params[0] * logits + params[1] * is_unknown) + 1e-300)
        ).sum()

    scale, shift = min(
        product(np.geomspace(0.25, 4, 17), np.linspace(-4, 4, 17)), key=log_loss
    )
    weights = weights * scale
    weights[0] += shift * is_unknown
    return weights
