"""Look up logged weather by location and time, avoiding an API call per row."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, struct, when

from tilth.columns import CELL_KEY, DAILY_KEY
from tilth.functions.clock import truncate_to_day, seconds_between
from tilth.functions.geo import has_position, grid_cell_columns
from tilth.operators.cleaning import clean_readings
from tilth.operators.joins import broadcast_if_small, lookup_join
from tilth.operators.ordered import aggregate_as_of
from tilth.operators.proximity import find_nearest_site
from tilth.plans.layers.gold import daily_stats
from tilth.plans.weather.replies import (
    REPLY_ORDER,
    WEATHER_COLUMNS,
    aggregate_daily_observations,
    assign_weather_cells,
    filter_temperature_replies,
    weather_or_defaults,
)
from tilth.season import TODAY
from tilth.sources.inputs import load

NO_OBSERVATION = "No Observation"
SEARCH_RADIUS_KM = 25.0
MAX_REPLY_AGE_SECONDS = 3 * 3600


def with_daily_weather(daily: DataFrame, observations: DataFrame) -> DataFrame:
    """Join weather observations by grid cell and date. ``status`` gives the reason when weather is missing."""
    weather_lookup = broadcast_if_small(
        observations.select(
            *CELL_KEY, col("obs_date").alias("date"), "status", *WEATHER_COLUMNS
        )
    )
    joined = lookup_join(
        daily.withColumns(grid_cell_columns()), weather_lookup, [*CELL_KEY, "date"]
    ).drop(*CELL_KEY)
    return joined.withColumns(
        {"status": coalesce("status", lit(NO_OBSERVATION)), **weather_or_defaults()}
    )


def find_nearest_replies(
    farms: DataFrame, replies: DataFrame, radius_km: float = SEARCH_RADIUS_KM
) -> DataFrame:
    """Find each farm's nearest reply with a temperature within ``radius_km``, breaking ties by latest reply."""
    sites = filter_temperature_replies(replies.filter(has_position())).select(
        "lat", "lon", *REPLY_ORDER, "temp"
    )
    nearest_sites = find_nearest_site(
        farms.filter(has_position()), sites, radius_km, REPLY_ORDER
    )
    return lookup_join(farms, nearest_sites, ["lat", "lon"]).select(
        "farm_id", "site.reply_id", "distance_km", "site.temp"
    )


def compare_probe_temperatures(
    readings: DataFrame,
    replies: DataFrame,
    max_age_seconds: int = MAX_REPLY_AGE_SECONDS,
) -> DataFrame:
    """Compare each farm's probe temperatures with their cell's latest reply, if at most ``max_age_seconds`` old."""
    probe_readings = (
        clean_readings(readings, "farm_id", "ts", "temperature")
        .withColumns(grid_cell_columns())
        .select("reading_id", "farm_id", "ts", "temperature", *CELL_KEY)
        .distinct()
    )
    observations = filter_temperature_replies(assign_weather_cells(replies)).select(
        *CELL_KEY,
        col("requested_at").alias("ts"),
        struct(*REPLY_ORDER, "temp").alias("reply")
    )
    joined = aggregate_as_of(
        probe_readings, observations.distinct(), CELL_KEY, "ts", maxima=["reply"]
    )
    weather_temp = when(
        seconds_between("reply.requested_at", "ts") <= max_age_seconds,
        col("reply.temp"),
    )
    return joined.groupBy("farm_id").agg(
        count("*").alias("readings"),
        count(weather_temp).alias("matched"),
        avg(when(weather_temp.isNotNull(), col("temperature"))).alias("probe_temp"),
        avg(weather_temp).alias("weather_temp"),
        avg(F.abs(col("temperature") - weather_temp)).alias("mean_abs_gap"),
    )


def weather_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather for the location and date of each daily statistics row."""
    daily = daily_stats(clean_readings(load(spark, data_dir, "farm_readings")))
    observations = aggregate_daily_observations(
        load(spark, data_dir, "weather_replies")
    )
    return with_daily_weather(daily, observations).select(
        *DAILY_KEY, "status", *WEATHER_COLUMNS
    )


def nearest_weather(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return every registered farm with the day's nearest weather reply within 25 km."""
    replies = load(spark, data_dir, "weather_replies").filter(
        truncate_to_day("requested_at") == lit(today)
    )
    return find_nearest_replies(load(spark, data_dir, "farms"), replies)


def probe_weather_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each farm's probe temperatures deviate from those reported for the same location and time."""
    return compare_probe_temperatures(
        load(spark, data_dir, "farm_readings"), load(spark, data_dir, "weather_replies")
    )
