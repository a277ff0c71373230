"""Per-plot climate forecasts and temperature offsets relative to the region."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    explode,
    greatest,
    least,
    lit,
    max_by,
    sequence,
    struct,
)

from tilth.columns import CLIMATE_COLUMNS, PLOT_KEY, PLOT_DAY_KEY
from tilth.operators.cleaning import clean_readings
from tilth.operators.effects import fit_unit_offsets
from tilth.season import PLANNING_DAY
from tilth.sources.inputs import load
from tilth.sources.scratch import checkpoint

FORECAST_MEASURES = ("temp", "humidity")
FORECAST_DAYS = 10
HALF_LIFE_DAYS = 7
# Daily means are clipped to within this many median absolute deviations (MAD) of the plot's median.
CLIP_DEVIATIONS = 4

OFFSET_PENALTY = 5.0
OFFSET_TOLERANCE = 0.008


def compute_daily_climate(readings: DataFrame) -> DataFrame:
    """Compute mean ``temp`` and ``humidity`` per plot and day from the readings that have both measures."""
    valid_readings = clean_readings(readings, *PLOT_KEY, "ts", *CLIMATE_COLUMNS)
    return valid_readings.groupBy(*PLOT_DAY_KEY).agg(
        avg("temperature").alias("temp"), avg("humidity").alias("humidity")
    )


def forecast_climate(
    daily: DataFrame, today: date, horizon_days: int = FORECAST_DAYS
) -> DataFrame:
    """Forecast the next ``horizon_days`` days from ``compute_daily_climate`` output, ignoring rows after ``today``.

    The forecast is the plot's exponentially smoothed level, since daily fluctuations do not persist and seasonal
    change is slow. Daily means are clipped first so that probe error values do not skew the forecast.
    """
    plot_window = Window.partitionBy(*PLOT_KEY)
    weight = F.pow(
        0.5, datediff(F.max("date").over(plot_window), "date") / HALF_LIFE_DAYS
    )
    medians = {
        f"usual_{name}": F.median(name).over(plot_window) for name in FORECAST_MEASURES
    }

    def clip_outliers(name: str) -> Column:
        median = col(f"usual_{name}")
        max_deviation = (
            F.median(F.abs(col(name) - median)).over(plot_window) * CLIP_DEVIATIONS
        )
        return greatest(least(name, median + max_deviation), median - max_deviation)

    levels = (
        daily.filter(col("date") <= lit(today))
        .withColumns({"weight": weight, **medians})
        .withColumns({name: clip_outliers(name) for name in FORECAST_MEASURES})
        .groupBy(*PLOT_KEY)
        .agg(
            *(
                (F.sum(col(name) * col("weight")) / F.sum("weight")).alias(name)
                for name in FORECAST_MEASURES
            )
        )
    )
    forecast_dates = sequence(
        lit(today + timedelta(days=1)), lit(today + timedelta(horizon_days))
    )
    return levels.select(
        *PLOT_KEY, explode(forecast_dates).alias("date"), *FORECAST_MEASURES
    )


def backtest(daily: DataFrame, today: date) -> DataFrame:
    """Compute the mean absolute error per horizon for a forecast made as of a past date, ``today``.

    The ``naive`` errors are for a persistence baseline that repeats each plot's last observed daily means.
    """
    values = struct(*FORECAST_MEASURES)
    forecast = forecast_climate(daily, today).select(
        *PLOT_DAY_KEY, values.alias("expected")
    )
    baseline = (
        daily.filter(col("date") <= lit(today))
        .groupBy(*PLOT_KEY)
        .agg(max_by(values, "date").alias("last"))
    )
    errors = [
        avg(F.abs(col(prediction_column)[name] - col(name))).alias(
            f"{prefix}{name}_error"
        )
        for name in FORECAST_MEASURES
        for prediction_column, prefix in (("expected", ""), ("last", "naive_"))
    ]
    return (
        forecast.join(baseline, list(PLOT_KEY))
        .join(daily, list(PLOT_DAY_KEY))
        .groupBy(datediff("date", lit(today)).alias("days_ahead"))
        .agg(count("*").alias("plots"), *errors)
    )


def fit_temperature_offsets(
    readings: DataFrame, penalty: float = OFFSET_PENALTY
) -> DataFrame:
    """Estimate each plot's temperature offset relative to its region on the same days.

    The regularisation ``penalty`` shrinks the offsets of plots with few observations towards zero.
    """
    valid_readings = clean_readings(readings, *PLOT_KEY, "region", "ts", "temperature")
    observations = valid_readings.groupBy(*PLOT_DAY_KEY, "region").agg(
        avg("temperature").alias("value")
    )
    offsets = fit_unit_offsets(
        observations,
        PLOT_KEY,
        ["region", "date"],
        penalty=penalty,
        tolerance=OFFSET_TOLERANCE,
    )
    return offsets.withColumnRenamed("offset", "temp_offset")


def climate_forecast(
    spark: SparkSession, data_dir: str, today: date = PLANNING_DAY
) -> DataFrame:
    """Return a ten-day temperature and humidity forecast per plot for the dashboard's forecast view."""
    return forecast_climate(
        compute_daily_climate(load(spark, data_dir, "farm_readings")), today
    )


def forecast_backtest(
    spark: SparkSession, data_dir: str, today: date = PLANNING_DAY
) -> DataFrame:
    """Backtest the forecast from a past date to measure its reliability at each horizon."""
    return backtest(
        checkpoint(compute_daily_climate(load(spark, data_dir, "farm_readings"))), today
    )


def probe_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each plot's systematic temperature offset so that plots reporting on different days are comparable."""
    return fit_temperature_offsets(load(spark, data_dir, "farm_readings"))
