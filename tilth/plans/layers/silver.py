"""Silver layer: valid bronze readings with a normalised crop label, a location and a date."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tilth.functions.geo import has_position
from tilth.functions.noise import uniform_noise
from tilth.functions.text import null_if_empty
from tilth.operators.cleaning import clean_readings, get_rejected_readings
from tilth.operators.joins import lookup_join
from tilth.sources.inputs import input_path, load
from tilth.sources.scratch import scratch_path
from tilth.sources.table import Partitioning, Table, Version, read_table

ADDED_COLUMNS = ("region", "lat", "lon", "date")


@dataclass(frozen=True)
class Area:
    """A region and its bounding box for farm locations, extending ``spread`` degrees each way from the centre."""

    region: str
    lat: float
    lon: float
    spread: float


INDIA = Area(region="India", lat=20.59, lon=78.96, spread=2.0)


def assign_locations(readings: DataFrame, area: Area) -> DataFrame:
    """Assign each farm deterministic synthetic coordinates within ``area`` so that it can be drawn on a map."""
    return readings.withColumns(
        {
            "region": lit(area.region),
            "lat": uniform_noise(area.spread, "lat", "farm_id") + area.lat,
            "lon": uniform_noise(area.spread, "lon", "farm_id") + area.lon,
        }
    )


def fill_missing_locations(readings: DataFrame, farms: DataFrame) -> DataFrame:
    """Fill missing regions and coordinates from the farm registry, and record the ``source`` of the coordinates."""
    registry = farms.select("farm_id", struct("region", "lat", "lon").alias("listed"))
    has_coords = has_position()
    has_registry_coords = has_position("listed.lat", "listed.lon")
    filled_columns = {
        axis: when(has_coords, col(axis)).when(has_registry_coords, col("listed")[axis])
        for axis in ("lat", "lon")
    }
    filled_columns["region"] = coalesce(
        null_if_empty("region"), null_if_empty("listed.region")
    )
    filled_columns["source"] = (
        when(has_coords, "reading")
        .when(has_registry_coords, "registry")
        .otherwise("none")
    )
    return (
        lookup_join(readings, registry, ["farm_id"])
        .withColumns(filled_columns)
        .drop("listed")
    )


def to_silver(bronze: DataFrame, area: Area | None = None) -> DataFrame:
    """Transform bronze readings to silver. Without an ``area``, readings keep their reported location."""
    return select_silver_columns(clean_readings(bronze), area)


def select_silver_columns(readings: DataFrame, area: Area | None = None) -> DataFrame:
    df = readings.drop("received_at")
    if area:
        df = assign_locations(df, area)
    return df.select(
        *(name for name in df.columns if name not in ADDED_COLUMNS), *ADDED_COLUMNS
    )


def silver_table(spark: SparkSession, path: str) -> Table:
    # Region has low cardinality, so each task can write one file per region without a shuffle.
    return Table(spark, path, Partitioning("region", rebalance=False))


def run_silver(
    spark: SparkSession, source_path: str, target_path: str, area: Area | None = INDIA
) -> Version:
    """Publish the silver table from the stored bronze table. A table with a different schema is not overwritten."""
    silver = to_silver(read_table(spark, source_path), area)
    return silver_table(spark, target_path).overwrite(
        silver, all_in=area.region if area else None
    )


def run_rejects(spark: SparkSession, source_path: str, quarantine_path: str) -> Version:
    """Quarantine the bronze rows excluded from silver, with all columns and a rejection reason."""
    return Table(spark, quarantine_path).overwrite(
        get_rejected_readings(read_table(spark, source_path)), replace_schema=True
    )


def silver_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the readings as a silver table with synthetic farm coordinates."""
    target_path = scratch_path(spark, "silver")
    run_silver(spark, input_path(data_dir, "farm_readings"), target_path)
    return read_table(spark, target_path)


def silver_place_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid reading's reported location, falling back to the farm registry."""
    readings = clean_readings(load(spark, data_dir, "farm_readings"))
    deduplicated = readings.select(
        "reading_id", "farm_id", "label", "region", "lat", "lon"
    ).distinct()
    return fill_missing_locations(deduplicated, load(spark, data_dir, "farms"))


def reading_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid readings and return the rejection reason for each."""
    quarantine_path = scratch_path(spark, "rejects")
    run_rejects(spark, input_path(data_dir, "farm_readings"), quarantine_path)
    return read_table(spark, quarantine_path).select(
        "reading_id", "farm_id", "label", "ts", "reason"
    )
