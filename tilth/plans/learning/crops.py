"""Crop classification and recommendation from soil and climate measures.

The model is naive Bayes with a Student's t distribution per crop and measure, fitted from quartiles. The fit
is robust to probe error values and mislabelled samples. At scoring time, the heavy tails prevent one outlier
from dominating the other six measures, and missing measures are ignored.
"""

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    count,
    get,
    posexplode,
    struct,
    try_divide,
    when,
)

from tilth.columns import MEASURES, PLOT_KEY
from tilth.functions.text import null_if_empty
from tilth.operators.cleaning import clean_readings, normalise_readings
from tilth.operators.joins import broadcast_if_small, lookup_join
from tilth.operators.percentiles import percentile, compute_cumulative_weights
from tilth.operators.reshape import unpivot_measures
from tilth.sources.inputs import load
from tilth.sources.scratch import checkpoint_with_metrics, scratch_path
from tilth.sources.table import Table

log = logging.getLogger(__name__)

# A crop is recommended only if its label appears on at least one in this many samples.
COMMON_CROP_ONE_IN = 100
# The model is collected to the driver and sent to every task, at about 120 bytes per label.
MAX_CROPS = 50_000
SCORES_PER_BATCH = 1 << 20
HOLDOUT_MODULUS = 5
NUM_RECOMMENDATIONS = 3

DEGREES_OF_FREEDOM = 8
STANDARD_NORMAL_IQR = 1.349
# Each crop's spread is shrunk towards the pooled spread, which has the weight of this many samples.
POOLED_SAMPLES = 20


def normalise_samples(samples: DataFrame) -> DataFrame:
    """Normalise the samples and replace empty labels with null."""
    return normalise_readings(samples).withColumn("label", null_if_empty("label"))


def count_samples_by_crop(samples: DataFrame) -> DataFrame:
    return samples.groupBy("label").agg(count("*").alias("samples"))


def find_common_crops(samples: DataFrame, one_in_n: int) -> DataFrame:
    """Return sample counts for the labels that make up at least ``1 / one_in_n`` of all samples."""
    counts, metrics = checkpoint_with_metrics(
        count_samples_by_crop(samples), rows=F.sum("samples")
    )
    return broadcast_if_small(
        counts.dropna().filter(col("samples") * one_in_n >= (metrics["rows"] or 0))
    )


def fit_profiles(samples: DataFrame, crop_counts: DataFrame) -> DataFrame:
    """Fit the model parameters: the median and IQR-based spread for each crop and measure."""
    keys = ["label", "samples"]
    unpivoted = unpivot_measures(
        lookup_join(samples, crop_counts, ["label"], "inner"), keys, MEASURES
    )
    profiles = (
        compute_cumulative_weights(unpivoted, [*keys, "measure"])
        .groupBy("label", "measure")
        .agg(
            percentile(0.5).alias("centre"),
            ((percentile(0.75) - percentile(0.25)) / STANDARD_NORMAL_IQR).alias(
                "spread"
            ),
        )
    )
    return crop_counts.join(profiles, "label", "left")


@dataclass(frozen=True)
class CropModel:
    """The fitted profiles as arrays with one row per crop and one column per measure."""

    crops: list[str]
    samples: np.ndarray
    centres: np.ndarray
    spreads: np.ndarray

    @classmethod
    def from_profiles(
        cls, profiles: DataFrame, max_crops: int = MAX_CROPS
    ) -> "CropModel":
        """Build a model from new or stored ``fit_profiles`` output. Raises ``ValueError`` above ``max_crops`` labels."""
        rows = profiles.limit(max_crops * len(MEASURES) + 1).collect()
        sample_counts = dict(sorted({(row.label, row.samples) for row in rows}))
        if len(sample_counts) > max_crops:
            raise ValueError(
                f"the model has more than {max_crops} labels; repair their spelling before training"
            )
        params = {(row.label, row.measure): (row.centre, row.spread) for row in rows}
        param_matrix = [
            [params.get((crop, name), (np.nan, np.nan)) for name in MEASURES]
            for crop in sample_counts
        ]
        centres, spreads = np.ma.masked_invalid(
            np.reshape(param_matrix, (-1, len(MEASURES), 2))
        ).transpose(2, 0, 1)

        class_sizes = np.array(list(sample_counts.values()), dtype=float)[:, None]
        between_crop_std = centres.std(axis=0).filled(0.0)
        pooled_spreads = np.maximum(
            spreads.mean(axis=0).filled(0.0), 0.01 * between_crop_std + 1e-9
        )
        shrunk_spreads = (class_sizes * spreads + POOLED_SAMPLES * pooled_spreads) / (
            class_sizes + POOLED_SAMPLES
        )
        # Fall back to the distribution across all crops when a crop has no values for a measure.
        pooled_centres = centres.mean(axis=0).filled(0.0)
        return cls(
            list(sample_counts),
            class_sizes[:, 0],
            centres.filled(pooled_centres),
            shrunk_spreads.filled(pooled_spreads + between_crop_std),
        )

    def best_crops(self, top_k: int) -> Column:
        """Return up to ``top_k`` structs of ``crop`` and probability ``score`` per row, in descending score order."""
        result_type = "array<struct<crop: string, score: double>>"
        if not self.crops:
            return array().cast(result_type)
        crops = self.crops
        log_priors = np.log(self.samples)
        centres = self.centres
        spreads = self.spreads
        top_k, dof = min(top_k, len(crops)), DEGREES_OF_FREEDOM
        batch_size = max(1, SCORES_PER_BATCH // centres.size)

        def score_batch(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            # The negative log density of Student's t, up to a constant, in a form that cannot overflow.
            neg_log_density = (dof + 1) * np.log(
                np.hypot(spreads, (values[:, None] - centres) / dof**0.5)
            )
            logits = log_priors - np.nansum(
                neg_log_density - dof * np.log(spreads), axis=2
            )
            exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
            top_indices = np.argsort(-logits, axis=1, kind="stable")[:, :top_k]
            return (
                top_indices.ravel(),
                (
                    np.take_along_axis(exp_logits, top_indices, axis=1)
                    / exp_logits.sum(axis=1, keepdims=True)
                ).ravel(),
            )

        @arrow_udf(result_type)
        def rank(*measures: pa.Array) -> pa.Array:
            values = np.column_stack(
                [measure.to_numpy(zero_copy_only=False) for measure in measures]
            )
            batches = np.array_split(values, len(values) // batch_size + 1)
            top_indices, scores = map(
                np.concatenate, zip(*map(score_batch, batches), strict=True)
            )
            predictions = pa.StructArray.from_arrays(
                [pa.array(crops).take(top_indices), scores], ["crop", "score"]
            )
            return pa.ListArray.from_arrays(
                np.arange(len(values) + 1) * top_k, predictions
            )

        return rank(*(col(name).cast("double") for name in MEASURES))


def _is_training() -> Column:
    return col("label").isNotNull() & (col("sample_id") % HOLDOUT_MODULUS != 0)


def train_classifier(samples: DataFrame, model_table: Table) -> None:
    """Fit every label on an 80% training split of the labelled samples and publish the model for later runs."""
    training = normalise_samples(samples).filter(_is_training())
    model_table.overwrite(
        fit_profiles(training, broadcast_if_small(count_samples_by_crop(training)))
    )


def classify(samples: DataFrame, model_table: Table) -> DataFrame:
    """Add ``predicted_label`` and ``confidence`` columns using a published model."""
    scored = samples.withColumn(
        "best", get(CropModel.from_profiles(model_table.read()).best_crops(1), 0)
    )
    return scored.withColumns(
        {"predicted_label": col("best.crop"), "confidence": col("best.score")}
    ).drop("best")


def evaluate_classifier(
    samples: DataFrame, model_table: Table
) -> tuple[DataFrame, float | None]:
    """Classify the held-out and unlabelled samples. Return the predictions and the accuracy on the labelled ones."""
    scored = classify(normalise_samples(samples).filter(~_is_training()), model_table)
    predictions, metrics = checkpoint_with_metrics(
        scored.select("sample_id", "label", "predicted_label", "confidence"),
        accuracy=avg((col("label") == col("predicted_label")).cast("int")),
    )
    log.info(
        "held-out accuracy of the model at %s: %s",
        model_table.path,
        metrics["accuracy"],
    )
    return predictions, metrics["accuracy"]


def compute_per_crop_metrics(predictions: DataFrame) -> DataFrame:
    """Compute each crop's ``precision``, ``recall`` and most frequent misclassification from labelled predictions."""
    labelled = predictions.dropna(subset=["label", "predicted_label"])
    confusion = labelled.groupBy("label", "predicted_label").agg(
        count("*").alias("cases")
    )
    is_correct = col("label") == col("predicted_label")
    actual = confusion.groupBy(col("label").alias("crop")).agg(
        F.sum("cases").alias("samples"),
        F.sum(when(is_correct, col("cases"))).alias("correct"),
        F.min(when(~is_correct, struct(-col("cases"), "predicted_label")))[
            "predicted_label"
        ].alias("mistaken_for"),
    )
    predicted = confusion.groupBy(col("predicted_label").alias("crop")).agg(
        F.sum("cases").alias("predicted")
    )
    return (
        actual.join(predicted, "crop", "full")
        .fillna(0)
        .select(
            "crop",
            "samples",
            "predicted",
            "correct",
            try_divide("correct", "predicted").alias("precision"),
            try_divide("correct", "samples").alias("recall"),
            "mistaken_for",
        )
    )


def recommend(
    readings: DataFrame, samples: DataFrame, top_k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Recommend the ``top_k`` crops for each plot from its mean conditions, regardless of its current crop."""
    samples = normalise_samples(samples)
    model = CropModel.from_profiles(
        fit_profiles(samples, find_common_crops(samples, COMMON_CROP_ONE_IN))
    )
    plot_means = (
        clean_readings(readings, *PLOT_KEY)
        .groupBy(*PLOT_KEY)
        .agg(*(avg(name).alias(name) for name in MEASURES))
    )
    recommendations = plot_means.select(
        *PLOT_KEY, posexplode(model.best_crops(top_k)).alias("rank", "offer")
    )
    return recommendations.select(
        *PLOT_KEY, (col("rank") + 1).alias("place"), "offer.crop", "offer.score"
    )


def crop_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and publish the crop model, and return predictions for the held-out and unlabelled samples."""
    samples = load(spark, data_dir, "crop_samples")
    model_table = Table(spark, scratch_path(spark, "crop_model"))
    train_classifier(samples, model_table)
    return evaluate_classifier(samples, model_table)[0]


def crop_classifier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a per-crop classification report for the held-out samples."""
    return compute_per_crop_metrics(crop_classifier(spark, data_dir))


def crop_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top three crops for each plot using a model trained on the lab samples."""
    return recommend(
        load(spark, data_dir, "farm_readings"), load(spark, data_dir, "crop_samples")
    )
