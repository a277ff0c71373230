"""Outlier detection for readings that pass cleaning, and imputation of missing or invalid pH values."""

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    pandas_udf,
    struct,
    when,
)

from tilth.columns import MEASURES
from tilth.functions.clock import truncate_to_week
from tilth.functions.text import normalise_crop_name
from tilth.operators.cleaning import VALID_PH_RANGE, clean_readings
from tilth.operators.joins import broadcast_if_small, lookup_join
from tilth.operators.reshape import with_column_evaluated_once
from tilth.sources.inputs import load
from tilth.sources.scratch import checkpoint_with_metrics

MIN_FIT_READINGS = 50
OUTLIER_THRESHOLD = 25.0
VARIANCE_FLOOR = 0.001
# Upper triangle of the covariance matrix of the measures, in row-major order.
COVARIANCE_PAIRS = list(combinations_with_replacement(MEASURES, 2))

HOLDOUT_MODULUS = 10
# Grouping keys for pH estimation, from coarse to fine, mapped to their prior weight: the number of readings
# that carry as much weight as the previous level's estimate.
PH_LEVELS = {
    ("label",): 1.0,
    ("label", "farm_id"): 0.5,
    ("label", "farm_id", "week"): 2.0,
}


def detect_outliers(
    readings: DataFrame, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Return readings whose ``score``, the squared Mahalanobis distance from the crop mean, exceeds ``threshold``."""
    complete_readings = clean_readings(readings, "label", *MEASURES)
    with_model = lookup_join(
        complete_readings,
        broadcast_if_small(_fit_crop_distributions(complete_readings)),
        ["label"],
        "inner",
    )
    score = expr(
        " + ".join(f"weights.{a}_{b} * {a} * {b}" for a, b in COVARIANCE_PAIRS)
    )
    scored = with_column_evaluated_once(
        _scale_and_centre(with_model), "score", score
    ).select("reading_id", "farm_id", "label", "score")
    return scored.where(col("score") > threshold).distinct()


def _means() -> Column:
    return struct(*(avg(name).alias(name) for name in MEASURES))


def _scale_and_centre(df: DataFrame) -> DataFrame:
    """Divide each measure by its ``unit`` and subtract its ``mean``. Both are structs with one field per measure."""
    deviations = struct(
        *(expr(f"{name} / unit.{name} - mean.{name} AS {name}") for name in MEASURES)
    )
    return (
        with_column_evaluated_once(df, "centred", deviations)
        .drop(*MEASURES)
        .select("*", "centred.*")
    )


def _fit_crop_distributions(complete_readings: DataFrame) -> DataFrame:
    """Fit the ``unit``, ``mean`` and distance ``weights`` of each crop with enough readings, ignoring duplicates.

    Values are centred on an initial mean before their products are summed, to preserve precision. That mean
    includes duplicates, so it is corrected by a small ``shift``. Each measure is scaled by its ``unit``, its
    maximum absolute value (at least 1), so that products cannot overflow.
    """
    unit_exprs = {name: f"greatest(max(abs(double({name}))), 1D)" for name in MEASURES}
    # Scale values down before averaging, since the sum of two very large values would overflow.
    mean_exprs = {
        name: f"avg({name} / 1e20) / ({unit} / 1e20)"
        for name, unit in unit_exprs.items()
    }
    unit, mean = (
        struct(*(expr(exprs[name]).alias(name) for name in MEASURES))
        for exprs in (unit_exprs, mean_exprs)
    )
    initial_stats = broadcast_if_small(
        complete_readings.groupBy("label").agg(unit.alias("unit"), mean.alias("mean"))
    )
    deduplicated = complete_readings.select("reading_id", "label", *MEASURES).distinct()
    covariance = [
        expr(f"try_divide(sum({a} * {b}) - sum({a}) * avg({b}), count(*) - 1)")
        for a, b in COVARIANCE_PAIRS
    ]
    moments = (
        _scale_and_centre(lookup_join(deduplicated, initial_stats, ["label"], "inner"))
        .groupBy("label")
        .agg(
            count("*").alias("readings"),
            _means().alias("shift"),
            array(*covariance).alias("covariance"),
        )
        .where(col("readings") >= MIN_FIT_READINGS)
    )
    mean = struct(*(expr(f"mean.{name} + shift.{name} AS {name}") for name in MEASURES))
    crop_stats = moments.join(initial_stats, "label")
    variance_floors = array(
        *(
            expr(f"greatest({VARIANCE_FLOOR}D / unit.{name} / unit.{name}, 1e-100)")
            for name in MEASURES
        )
    )
    return crop_stats.select(
        "label",
        "unit",
        mean.alias("mean"),
        _distance_weights("covariance", variance_floors).alias("weights"),
    )


def _distance_weights(covariance_column: str, variance_floors: Column) -> Column:
    """Return the Mahalanobis weight of each pair of measures, after adding ``variance_floors`` to the variances."""
    num_measures = len(MEASURES)
    field_names = [f"{a}_{b}" for a, b in COVARIANCE_PAIRS]

    def compute_weights(
        upper_triangle: np.ndarray, variance_floor: np.ndarray
    ) -> np.ndarray:
        upper_indices = np.triu_indices(num_measures)
        matrix = np.zeros((num_measures, num_measures))
        matrix[upper_indices] = matrix.T[upper_indices] = upper_triangle
        matrix += variance_floor * np.eye(num_measures)
        # Invert the correlation matrix so that a measure with a very large variance does not dominate the others.
        scale = np.sqrt(np.outer(matrix.diagonal(), matrix.diagonal()))
        return (
            np.linalg.pinv(matrix / scale, hermitian=True)
            / scale
            * (2 - np.eye(num_measures))
        )[upper_indices]

    @pandas_udf(", ".join(f"{name} double" for name in field_names))
    def compute_weights_udf(
        upper_triangles: pd.Series, floors: pd.Series
    ) -> pd.DataFrame:
        return pd.DataFrame(
            map(compute_weights, upper_triangles, floors), columns=field_names
        )

    return compute_weights_udf(covariance_column, variance_floors)


def estimate_ph(readings: DataFrame) -> DataFrame:
    """Return an ``estimated_ph`` for each reading without a valid pH, and for a 10% holdout of the rest.

    The estimate starts at the global training mean and is blended with the crop, plot and plot-week means
    in turn, each weighted by its number of readings.
    """
    week = truncate_to_week(coalesce("ts", "received_at")).alias("week")
    ph_readings = readings.select(
        "reading_id", "farm_id", normalise_crop_name("label").alias("label"), week, "ph"
    )
    has_valid_ph = col("ph").isNotNull() & col("ph").between(*VALID_PH_RANGE)
    is_training = has_valid_ph & (col("reading_id") % HOLDOUT_MODULUS != 0)

    weekly_stats = (
        ph_readings.where(is_training).distinct().groupBy(*max(PH_LEVELS, key=len))
    )
    weekly_stats, metrics = checkpoint_with_metrics(
        weekly_stats.agg(F.sum("ph").alias("total"), count("*").alias("size")),
        mean=F.sum("total") / F.sum("size"),
    )
    estimates = (
        ph_readings.where(~is_training)
        .distinct()
        .withColumn("estimated_ph", lit(metrics["mean"]).cast("double"))
    )
    for keys, prior_weight in PH_LEVELS.items():
        level_stats = weekly_stats.groupBy(*keys).agg(
            F.sum("total").alias("total"), F.sum("size").alias("size")
        )
        smoothed_mean = (col("total") + col("estimated_ph") * prior_weight) / (
            col("size") + prior_weight
        )
        estimates = lookup_join(estimates, level_stats, keys).withColumn(
            "estimated_ph", coalesce(smoothed_mean, "estimated_ph")
        )
        estimates = estimates.drop("total", "size")
    return estimates.select(
        "reading_id",
        when(has_valid_ph, "held_out").otherwise("imputed").alias("kind"),
        "estimated_ph",
    )


def reading_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report readings that are multivariate outliers for their crop."""
    return detect_outliers(load(spark, data_dir, "farm_readings"))


def ph_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the pH values that would fail cleaning, and include holdout estimates for validation."""
    return estimate_ph(load(spark, data_dir, "farm_readings"))
