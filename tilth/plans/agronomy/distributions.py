"""Distributions and correlations of measures by crop and by region."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    covar_pop,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tilth.columns import MEASURES
from tilth.functions.numbers import snap_to_zero
from tilth.operators.cleaning import clean_readings
from tilth.operators.ordered import add_running_aggregates
from tilth.operators.percentiles import percentile, compute_cumulative_weights
from tilth.operators.reshape import unpivot_measures
from tilth.sources.inputs import load

PROFILE_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
SCALE_QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2000
MIN_PAIR_ROWS = 3


def compute_growing_profile(readings_df: DataFrame) -> DataFrame:
    """Compute the mean and exact percentiles per crop and measure."""
    group_keys = ["label", "measure"]
    cumulative_df = compute_cumulative_weights(
        unpivot_measures(clean_readings(readings_df, "label"), ["label"], MEASURES),
        group_keys,
    )
    return cumulative_df.groupBy(*group_keys).agg(
        F.sum("weight").alias("value_count"),
        (F.sum(col("value") * col("weight")) / F.sum("weight")).alias("mean"),
        *(
            percentile(probability).alias(name)
            for name, probability in PROFILE_QUANTILES.items()
        ),
    )


def estimate_region_quantiles(
    readings_df: DataFrame, accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles per region and measure using mergeable sketches."""
    probabilities = list(SCALE_QUANTILES.values())
    measure_aggs = [
        struct(
            lit(name).alias("measure"),
            count(name).alias("value_count"),
            percentile_approx(col(name).cast("double"), probabilities, accuracy).alias(
                "estimates"
            ),
        )
        for name in MEASURES
    ]
    regions_df = (
        clean_readings(readings_df)
        .groupBy("region")
        .agg(array(*measure_aggs).alias("measures"))
    )
    measures_df = regions_df.select("region", inline("measures")).filter(
        col("value_count") > 0
    )
    quantile_cols = {
        name: col("estimates")[index] for index, name in enumerate(SCALE_QUANTILES)
    }
    return measures_df.withColumns(quantile_cols).drop("estimates")


def compute_ks_distances(field_df: DataFrame, lab_df: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between field readings and lab samples per crop and measure."""
    group_keys = ["label", "measure"]
    sources = {"field": field_df, "lab": lab_df}
    field_values_df, lab_values_df = (
        unpivot_measures(clean_readings(df, "label"), ["label"], MEASURES).withColumn(
            "side", lit(source)
        )
        for source, df in sources.items()
    )
    histogram_df = (
        field_values_df.unionByName(lab_values_df)
        .groupBy(*group_keys, "value")
        .agg(*(count_if(col("side") == source).alias(source) for source in sources))
    )
    cumulative_df = add_running_aggregates(
        histogram_df, group_keys, ["value"], sums=list(sources)
    )
    field_cdf, lab_cdf = (
        (col(f"{source}_before") + col(source)) / col(f"{source}_total")
        for source in sources
    )
    return (
        cumulative_df.filter((col("field_total") > 0) & (col("lab_total") > 0))
        .groupBy(*group_keys)
        .agg(
            *(F.sum(source).alias(f"{source}_values") for source in sources),
            F.max(F.abs(field_cdf - lab_cdf)).alias("max_gap"),
        )
    )


def compute_correlations(readings_df: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each pair of measures per crop, using readings where both are non-null."""
    measure_pairs = list(combinations(MEASURES, 2))
    pair_structs = [
        struct(col(a).cast("double").alias("a"), col(b).cast("double").alias("b"))
        for a, b in measure_pairs
    ]
    pair_values_df = clean_readings(readings_df, "label").select(
        "label", posexplode(array(*pair_structs)).alias("pair", "values")
    )
    both_not_null = col("values.a").isNotNull() & col("values.b").isNotNull()
    a = when(both_not_null, col("values.a"))
    b = when(both_not_null, col("values.b"))

    # Merging partial moments can give a constant column a tiny non-zero variance, so compare min and max instead.
    is_defined = (
        (count(a) >= MIN_PAIR_ROWS) & (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    )
    pearson = try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))
    correlations_df = pair_values_df.groupBy("label", "pair").agg(
        count(a).alias("pair_rows"),
        when(is_defined, snap_to_zero(pearson)).alias("correlation"),
    )
    pair_names = get(lit([list(pair) for pair in measure_pairs]), "pair")
    return correlations_df.select(
        "label",
        pair_names[0].alias("measure_a"),
        pair_names[1].alias("measure_b"),
        "pair_rows",
        "correlation",
    )


def crop_growing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the growing conditions of each crop."""
    return compute_growing_profile(load(spark, data_dir, "farm_readings"))


def approx_region_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the typical range of each measure per region, for chart scales and plausibility limits."""
    return estimate_region_quantiles(load(spark, data_dir, "farm_readings"))


def field_lab_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between field readings and the lab samples used to train the models."""
    return compute_ks_distances(
        load(spark, data_dir, "farm_readings"), load(spark, data_dir, "crop_samples")
    )


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of soil and climate measures per crop."""
    return compute_correlations(load(spark, data_dir, "farm_readings"))
