"""Clustering of plots by soil, and nearest-neighbour search for lab samples similar to a plot."""

from pyspark.sql import DataFrame, SparkSession

from tilth.columns import AVG_COLUMN_BY_MEASURE, MEASURES, PLOT_KEY, SOIL_COLUMNS
from tilth.operators.cleaning import clean_readings, normalise_readings
from tilth.operators.kmeans import fit_centroids, find_nearest_centroid
from tilth.operators.means import mean_aggregates
from tilth.operators.neighbours import find_nearest_neighbours
from tilth.operators.ranking import READING_ORDER
from tilth.operators.scaling import Scaler
from tilth.plans.layers.gold import current_status
from tilth.sources.inputs import load
from tilth.sources.scratch import checkpoint

NUM_ZONES = 8
NUM_SIMILAR_SAMPLES = 5


def cluster_plots_by_soil(readings: DataFrame, num_zones: int = NUM_ZONES) -> DataFrame:
    """Return each plot's mean nutrients and pH, with its k-means cluster as ``zone``."""
    plot_means = checkpoint(
        clean_readings(readings, *PLOT_KEY)
        .groupBy(*PLOT_KEY)
        .agg(*mean_aggregates(SOIL_COLUMNS))
    )
    scaled = plot_means.withColumn(
        "vector",
        Scaler.fit(
            plot_means, [AVG_COLUMN_BY_MEASURE[name] for name in SOIL_COLUMNS]
        ).vector(),
    )
    return scaled.select(
        *plot_means.columns,
        find_nearest_centroid(fit_centroids(scaled, PLOT_KEY, num_zones)).alias("zone")
    )


def find_similar_samples(
    readings: DataFrame, samples: DataFrame, num_neighbours: int = NUM_SIMILAR_SAMPLES
) -> DataFrame:
    """Find the lab samples nearest to each plot's latest complete reading.

    Measures are scaled by their standard deviation across the samples.
    """
    complete_samples = normalise_readings(samples).dropna(subset=list(MEASURES))
    vector = Scaler.fit(complete_samples, MEASURES).vector().alias("vector")
    latest_readings = current_status(
        clean_readings(readings, *PLOT_KEY, *MEASURES).select(
            *PLOT_KEY, *READING_ORDER, *MEASURES
        )
    )
    queries = latest_readings.select(*PLOT_KEY, vector)
    candidates = complete_samples.select("sample_id", vector)
    return find_nearest_neighbours(
        queries, PLOT_KEY, candidates, "sample_id", num_neighbours
    )


def soil_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all plots into eight zones with similar nutrients and pH."""
    return cluster_plots_by_soil(load(spark, data_dir, "farm_readings"))


def similar_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five lab samples most similar to each plot's current conditions, to support recommendations."""
    return find_similar_samples(
        load(spark, data_dir, "farm_readings"), load(spark, data_dir, "crop_samples")
    )
