"""Trends in soil conditions and farm activity over the season."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    greatest,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    least,
    lit,
    regr_slope,
    unix_date,
    when,
    xxhash64,
)

from tilth.columns import AVG_COLUMN_BY_MEASURE, PLOT_KEY, PLOT_DAY_KEY, SOIL_COLUMNS
from tilth.functions.clock import truncate_to_week
from tilth.functions.numbers import snap_to_zero
from tilth.operators.cleaning import clean_readings, null_if_implausible
from tilth.operators.means import (
    mean_aggregates,
    means_from_partials,
    partial_aggregates,
)
from tilth.season import HISTORY_DAYS, SEASON
from tilth.sources.inputs import load

WEEKLY_MEASURES = ("temperature", "ph", "rainfall")
MIN_TREND_DAYS = 5
# Base temperature, where growth starts, and upper cutoff, above which the growth rate stops increasing.
GROWTH_TEMP_RANGE = (10.0, 30.0)
# HyperLogLog sketches with 2**14 registers have a standard error of 0.8%.
SKETCH_BITS = 14


def compute_soil_slopes(
    readings_df: DataFrame, min_days: int = MIN_TREND_DAYS
) -> DataFrame:
    """Compute the least-squares slope (change per day) of each plot's daily nutrient and pH means."""
    daily_df = (
        clean_readings(readings_df, *PLOT_KEY, "ts")
        .groupBy(*PLOT_DAY_KEY)
        .agg(*mean_aggregates(SOIL_COLUMNS))
    )
    slopes_df = daily_df.groupBy(*PLOT_KEY).agg(
        count("*").cast("int").alias("days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        *(
            snap_to_zero(
                regr_slope(AVG_COLUMN_BY_MEASURE[name], unix_date("date"))
            ).alias(f"{name}_slope")
            for name in SOIL_COLUMNS
        ),
    )
    return slopes_df.filter(col("days") >= min_days)


def compute_degree_days(
    readings_df: DataFrame,
    growth_temp_range: tuple[float, float] = GROWTH_TEMP_RANGE,
    season: tuple[date, date] = SEASON,
) -> DataFrame:
    """Compute growing ``degree_days`` and their running total, ``accumulated``, per plot and in-season day with readings.

    Crops keep growing during sensor outages, so missing days are linearly interpolated and included in the total.
    Readings with a null or out-of-season timestamp (e.g. after a clock reset) are counted in a row with a null date.
    """
    base_temp, cutoff_temp = growth_temp_range
    in_season = col("date").between(*season)
    degrees_above_base = when(
        in_season,
        greatest(least("temperature", lit(cutoff_temp)) - base_temp, lit(0.0)),
    )
    valid_df = clean_readings(readings_df, *PLOT_KEY).filter(
        null_if_implausible("temperature").isNotNull()
    )
    daily_df = valid_df.withColumn("date", when(in_season, col("date"))).groupBy(
        *PLOT_DAY_KEY
    )
    daily_df = daily_df.agg(
        count("*").alias("readings"), avg(degrees_above_base).alias("degree_days")
    )

    plot_window = Window.partitionBy(*PLOT_KEY).orderBy("date")
    interpolated_df = daily_df.withColumns(
        {
            "bridged_days": when(
                in_season,
                coalesce(datediff("date", lag("date").over(plot_window)) - 1, lit(0)),
            ),
            "in_gap": (
                coalesce(lag("degree_days").over(plot_window), lit(0.0))
                + col("degree_days")
            )
            / 2,
        }
    )
    increment = col("degree_days") + col("bridged_days") * col("in_gap")
    return interpolated_df.withColumn(
        "accumulated", F.sum(increment).over(plot_window)
    ).drop("in_gap")


def build_weekly_rollup(readings_df: DataFrame) -> DataFrame:
    """Aggregate weekly metrics by region and crop, with subtotals for each dimension and a weekly total."""
    with_week_df = clean_readings(readings_df, "ts").withColumn(
        "week", truncate_to_week("ts")
    )
    # The grouping sets expand each input row into four, so pre-aggregate the readings by farm and week.
    farm_weekly_df = with_week_df.groupBy("week", "region", "label", "farm_id").agg(
        *partial_aggregates(WEEKLY_MEASURES)
    )
    grouping_sets = [
        ("week", "region", "label"),
        ("week", "region"),
        ("week", "label"),
        ("week",),
    ]
    by_region = grouping("region") == 0
    by_crop = grouping("label") == 0
    level = (
        when(by_region & by_crop, "region_crop")
        .when(by_region, "region")
        .when(by_crop, "crop")
    )
    rollup_df = farm_weekly_df.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        level.otherwise("total").alias("level"),
        F.sum("readings").alias("readings"),
        count_distinct("farm_id").alias("farms"),
        *means_from_partials(WEEKLY_MEASURES),
    )
    return rollup_df.select(
        "week",
        "level",
        "region",
        "label",
        "readings",
        "farms",
        *map(AVG_COLUMN_BY_MEASURE.get, WEEKLY_MEASURES),
    )


def estimate_active_farms(
    readings_df: DataFrame, window_days: int = HISTORY_DAYS
) -> DataFrame:
    """Estimate distinct reporting farms per crop, for each date and for the ``window_days`` days ending on it."""
    sketch = hll_sketch_agg(xxhash64("farm_id"), SKETCH_BITS).alias("farms")
    daily_df = (
        clean_readings(readings_df, *PLOT_KEY, "ts")
        .groupBy("label", "date")
        .agg(sketch)
    )
    rolling_window = (
        Window.partitionBy("label")
        .orderBy(unix_date("date"))
        .rangeBetween(1 - window_days, 0)
    )
    return daily_df.select(
        "label",
        "date",
        hll_sketch_estimate("farms").alias("day_farms"),
        hll_sketch_estimate(hll_union_agg("farms").over(rolling_window)).alias(
            "window_farms"
        ),
    )


def soil_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of change of nutrients and pH for each plot."""
    return compute_soil_slopes(load(spark, data_dir, "farm_readings"))


def growing_degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plot's cumulative growing degree days over the season, an indicator of crop development."""
    return compute_degree_days(load(spark, data_dir, "farm_readings"))


def region_crop_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up weekly farm counts, temperature, pH and rainfall by region and crop."""
    return build_weekly_rollup(load(spark, data_dir, "farm_readings"))


def approx_active_farms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active farms per crop, daily and over a rolling 20-day window."""
    return estimate_active_farms(load(spark, data_dir, "farm_readings"))
