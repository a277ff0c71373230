"""Checks for probes that need maintenance: stale or missing data, stuck values and position errors."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from tilth.columns import CLIMATE_COLUMNS, PLOT_KEY, PLOT_DAY_KEY
from tilth.functions.clock import truncate_to_day
from tilth.functions.geo import great_circle_km, has_position, is_valid_coordinate
from tilth.functions.numbers import finite_or_null
from tilth.operators.cleaning import clean_readings
from tilth.operators.joins import lookup_join
from tilth.operators.ordered import find_constant_runs
from tilth.operators.ranking import READING_ORDER
from tilth.season import TODAY
from tilth.sources.inputs import load

STALE_AFTER_DAYS = 2
MIN_STUCK_READINGS = 5
MAX_POSITION_ERROR_KM = 5.0


def check_freshness(
    readings: DataFrame,
    farms: DataFrame,
    today: date,
    stale_after_days: int = STALE_AFTER_DAYS,
) -> DataFrame:
    """Return the last reading time and state (``fresh``, ``stale`` or ``never``) of each farm, registered or not."""
    readings_to_date = clean_readings(readings, "farm_id").filter(
        col("ts") < lit(today + timedelta(days=1))
    )
    last_seen = readings_to_date.groupBy("farm_id").agg(F.max("ts").alias("last_ts"))
    all_farms = farms.select("farm_id", lit(True).alias("listed")).join(
        last_seen, "farm_id", "full"
    )
    days_since_reading = datediff(lit(today), truncate_to_day("last_ts"))
    state = (
        when(days_since_reading.isNull(), "never")
        .when(days_since_reading > stale_after_days, "stale")
        .otherwise("fresh")
    )
    return all_farms.withColumns(
        {
            "listed": col("listed").isNotNull(),
            "silent_days": days_since_reading,
            "state": state,
        }
    )


def find_reporting_gaps(readings: DataFrame) -> DataFrame:
    """Find the date ranges with no readings between each plot's first and last reporting days."""
    plot_days = (
        clean_readings(readings, *PLOT_KEY, "ts").select(*PLOT_DAY_KEY).distinct()
    )
    previous_date = lag("date").over(Window.partitionBy(*PLOT_KEY).orderBy("date"))
    return plot_days.select(
        *PLOT_KEY,
        date_add(previous_date, 1).alias("gap_start"),
        date_sub("date", 1).alias("gap_end"),
        (datediff("date", previous_date) - 1).alias("missing_days"),
    ).filter(col("missing_days") > 0)


def find_stuck_runs(
    readings: DataFrame, min_readings: int = MIN_STUCK_READINGS
) -> DataFrame:
    """Find each plot's runs of consecutive readings with identical temperature and humidity."""
    series = (
        clean_readings(readings, *PLOT_KEY, "ts", *CLIMATE_COLUMNS)
        .select(*PLOT_KEY, *READING_ORDER, *CLIMATE_COLUMNS)
        .distinct()
    )
    return find_constant_runs(
        series, PLOT_KEY, READING_ORDER, CLIMATE_COLUMNS, min_readings
    ).select(
        col("first.reading_id").alias("first_reading_id"),
        *PLOT_KEY,
        col("first.ts").alias("first_ts"),
        col("last.ts").alias("last_ts"),
        col("length").alias("readings"),
        *CLIMATE_COLUMNS,
    )


def summarise_reported_positions(readings: DataFrame) -> DataFrame:
    """Return each farm's latest position, its maximum coordinates, and whether it ever reported the maxima together."""
    positions = (
        clean_readings(readings, "farm_id", "lat", "lon")
        .groupBy("farm_id", "lat", "lon")
        .agg(F.max(struct(*READING_ORDER)).alias("last_seen"))
    )
    position = struct("lat", "lon")
    latest_position = max_by(position, "last_seen")
    return positions.groupBy("farm_id").agg(
        latest_position["lat"].alias("lat"),
        latest_position["lon"].alias("lon"),
        F.max("lat").alias("max_lat"),
        F.max("lon").alias("max_lon"),
        count("*").alias("positions"),
        (F.max(position)["lon"] == F.max("lon")).alias("maxima_reported"),
    )


def count_position_errors(
    readings: DataFrame, farms: DataFrame, tolerance_km: float = MAX_POSITION_ERROR_KM
) -> DataFrame:
    """Count each farm's raw readings by position error type. Only a reading's first matching type is counted.

    A position is ``astray`` if it is more than ``tolerance_km`` from the registered position, and ``swapped`` if
    swapping its latitude and longitude would bring it within tolerance.
    """
    registered_positions = farms.filter(has_position()).select(
        "farm_id", struct("lat", "lon").alias("listed")
    )
    swapped_position = struct(col("lon").alias("lat"), col("lat").alias("lon"))
    exceeds_tolerance = (
        great_circle_km(struct("lat", "lon"), col("listed")) > tolerance_km
    )
    error_conditions = {
        "missing": finite_or_null("lat").isNull() | finite_or_null("lon").isNull(),
        "no_fix": (col("lat") == 0) & (col("lon") == 0),
        "swapped": exceeds_tolerance
        & is_valid_coordinate("lon", "lat")
        & (great_circle_km(swapped_position, col("listed")) <= tolerance_km),
        "off_globe": ~is_valid_coordinate(),
        "astray": exceeds_tolerance,
    }
    error_type = coalesce(
        *(when(condition, name) for name, condition in error_conditions.items())
    )
    return (
        lookup_join(
            readings.filter(col("farm_id").isNotNull()),
            registered_positions,
            ["farm_id"],
        )
        .select("farm_id", error_type.alias("fault"))
        .groupBy("farm_id")
        .agg(
            count("*").alias("readings"),
            *(count_if(col("fault") == name).alias(name) for name in error_conditions),
        )
    )


def farm_freshness(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Report data freshness per farm, flagging farms that are stale, have never reported or are unregistered."""
    return check_freshness(
        load(spark, data_dir, "farm_readings"), load(spark, data_dir, "farms"), today
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date ranges in which a plot has no data."""
    return find_reporting_gaps(load(spark, data_dir, "farm_readings"))


def stuck_probe_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the runs in which a probe kept sending the same temperature and humidity."""
    return find_stuck_runs(load(spark, data_dir, "farm_readings"))


def farm_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each farm's latest position and the maximum coordinates that the daily table uses as its position."""
    return summarise_reported_positions(load(spark, data_dir, "farm_readings"))


def position_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each farm's missing or incorrect positions, which misplace it on the map."""
    return count_position_errors(
        load(spark, data_dir, "farm_readings"), load(spark, data_dir, "farms")
    )
