"""Fetch current conditions from the weather service and cluster farms that could share a call."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tilth.functions.geo import has_position
from tilth.operators.joins import lookup_join
from tilth.operators.proximity import cluster_by_distance
from tilth.plans.weather.replies import (
    WEATHER_COLUMNS_WITH_TEXT,
    WEATHER_COLUMNS,
    parse_replies,
)
from tilth.sources.inputs import load
from tilth.sources.scratch import checkpoint
from tilth.sources.services import WeatherService, WeatherSource, call_per_row

NO_POSITION = "No Position"
CLUSTER_RADIUS_KM = 0.3
CALL_RESULT_SCHEMA = "has_key boolean, http_status int, body string"


def with_live_weather(
    places: DataFrame,
    service: WeatherSource,
    *,
    tasks: int | None = None,
    threads: int = 4
) -> DataFrame:
    """Add the current weather at each row's ``lat`` and ``lon``. Failed calls are reported in ``status``.

    Each distinct position is fetched once, with up to ``tasks * threads`` concurrent calls. The replies are
    checkpointed, so neither reusing the result nor losing an executor repeats a completed task's calls.
    """
    positions = places.filter(has_position()).select("lat", "lon").distinct()
    coordinates = [col("lat"), col("lon")]
    call_results = call_per_row(
        positions,
        service,
        coordinates,
        "call",
        CALL_RESULT_SCHEMA,
        tasks=tasks,
        threads=threads,
    )
    replies = checkpoint(
        parse_replies(call_results.select("lat", "lon", "call.*")).select(
            "lat", "lon", "status", *WEATHER_COLUMNS_WITH_TEXT
        )
    )
    return lookup_join(places, replies, ["lat", "lon"]).fillna({"status": NO_POSITION})


def cluster_adjacent_farms(
    farms: DataFrame, radius_km: float = CLUSTER_RADIUS_KM
) -> DataFrame:
    """Return the cluster ID (lowest ``farm_id``) and cluster size for each farm with coordinates."""
    assignments = checkpoint(
        cluster_by_distance(farms.filter(has_position()), radius_km).select(
            "farm_id", "group"
        )
    )
    clusters = assignments.groupBy("group").agg(
        F.min("farm_id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return lookup_join(assignments, clusters, ["group"]).drop("group")


def live_weather_fetch(
    spark: SparkSession, data_dir: str, weather: WeatherSource = WeatherService()
) -> DataFrame:
    """Fetch the current weather or failure status for every registered farm. The default service has no API key."""
    farm_weather = with_live_weather(load(spark, data_dir, "farms"), weather)
    return farm_weather.select("farm_id", "lat", "lon", "status", *WEATHER_COLUMNS)


def farm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster farms that are within 300 m of one another, directly or transitively."""
    return cluster_adjacent_farms(load(spark, data_dir, "farms"))
