"""Spelling variants of crop labels, and fuzzy matching of misspelled labels to known crops."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    levenshtein,
    sequence,
    struct,
    when,
)

from tilth.functions.text import normalise_crop_name
from tilth.sources.inputs import load

MAX_EDIT_DISTANCE = 2


def spellings(readings: DataFrame) -> DataFrame:
    """Return each raw label with its normalised form and row count."""
    label_counts = readings.groupBy("label").agg(count("*").alias("row_count"))
    return label_counts.select(
        "label", normalise_crop_name("label").alias("clean_label"), "row_count"
    )


def suggest_crops(
    readings: DataFrame, known_crops: DataFrame, max_edits: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Return each normalised label missing from ``known_crops``, with the closest ``crop`` within ``max_edits``."""
    label_counts = (
        spellings(readings.filter(col("label").isNotNull()))
        .groupBy(col("clean_label").alias("label"))
        .agg(F.sum("row_count").alias("row_count"))
    )
    # Each edit changes the length by at most one, so only join labels to crop names of a similar length.
    candidate_lengths = sequence(
        length("label") - max_edits, length("label") + max_edits
    )
    crops_by_length = known_crops.select(
        col("label").alias("crop"), explode(candidate_lengths).alias("length")
    )
    candidate_pairs = label_counts.join(
        crops_by_length, length("label") == col("length"), "left"
    )
    close_match = when(col("distance") <= max_edits, struct("distance", "crop"))
    return (
        candidate_pairs.withColumn("distance", levenshtein("label", "crop"))
        .groupBy("label", "row_count")
        .agg(F.min(close_match).alias("best"))
        .filter(~col("best.distance").eqNullSafe(0))
        .select("label", "row_count", "best.crop", "best.distance")
    )


def bronze_label_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every crop spelling in the raw readings, with its frequency and normalised name."""
    return spellings(load(spark, data_dir, "farm_readings"))


def label_typo_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely crop for each misspelled label."""
    return suggest_crops(
        load(spark, data_dir, "farm_readings"), load(spark, data_dir, "crop_ranges")
    )
