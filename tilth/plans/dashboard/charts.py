"""KPIs and chart data per date and crop selection."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, least, lit

from tilth.functions.numbers import round_for_comparison
from tilth.operators.cleaning import clean_readings
from tilth.operators.joins import broadcast_if_small, lookup_join
from tilth.operators.means import mean_from_partials
from tilth.plans.dashboard.selection import explode_crop_choices
from tilth.plans.layers.gold import daily_stats, daily_totals
from tilth.plans.learning.climate import FORECAST_MEASURES, climate_forecast
from tilth.season import PLANNING_DAY
from tilth.sources.inputs import load

SELECTION_ALIASES = {"date": "selected_date", "crop": "selected_crop"}
CHART_COLUMNS = ("farm_id", "region", "label", "avg_n", "avg_p", "avg_k", "avg_ph")
BINS_PER_PH = 2
LAST_BIN = 14 * BINS_PER_PH - 1


def compute_slice_metrics(daily_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute mean temperature, humidity and map centre per date and crop selection, weighting daily rows equally."""
    return (
        explode_crop_choices(daily_df.filter(col("date").isNotNull()))
        .groupBy("date", "crop")
        .agg(
            count("*").alias("daily_rows"),
            avg("avg_temp").alias("temp"),
            avg("avg_humidity").alias("humidity"),
            *extra_aggs,
            avg("lat").alias("lat"),
            avg("lon").alias("lon"),
        )
    )


def compute_forecast_metrics(forecast_df: DataFrame) -> DataFrame:
    """Compute mean forecast temperature and humidity per date and crop selection, weighting plots equally."""
    mean_aggs = (avg(name).alias(name) for name in FORECAST_MEASURES)
    return (
        explode_crop_choices(forecast_df)
        .groupBy("date", "crop")
        .agg(count("*").alias("plots"), *mean_aggs)
    )


def select_chart_rows(daily_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Return the nutrient and pH bar chart rows for each distinct selection in ``requests_df``."""
    chart_df = explode_crop_choices(
        daily_df.filter(col("date").isNotNull())
    ).withColumnsRenamed(SELECTION_ALIASES)
    join_keys = list(SELECTION_ALIASES.values())
    selections_df = broadcast_if_small(requests_df.select(*join_keys).distinct())
    return lookup_join(chart_df, selections_df, join_keys, "left_semi").select(
        *join_keys, *CHART_COLUMNS
    )


def build_ph_histogram(daily_df: DataFrame) -> DataFrame:
    """Compute the count and share of daily rows in each 0.5-wide pH bin, per date and crop selection."""
    ph_bin = least(
        floor(round_for_comparison("avg_ph") * BINS_PER_PH), lit(LAST_BIN)
    ).cast("int")
    binned_df = daily_df.filter(col("date").isNotNull()).withColumn("bin", ph_bin)
    bin_counts_df = (
        explode_crop_choices(binned_df)
        .groupBy("date", "crop", "bin")
        .agg(count("*").alias("daily_rows"))
    )
    return bin_counts_df.withColumn(
        "share",
        col("daily_rows")
        / F.sum("daily_rows").over(Window.partitionBy("date", "crop")),
    )


def slice_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs for every selection, both as means of daily means and weighted by reading count."""
    return compute_slice_metrics(
        daily_totals(clean_readings(load(spark, data_dir, "farm_readings"))),
        mean_from_partials("temperature").alias("weighted_temp"),
        mean_from_partials("humidity").alias("weighted_humidity"),
    )


def forecast_view(
    spark: SparkSession, data_dir: str, today: date = PLANNING_DAY
) -> DataFrame:
    """Compute forecast KPIs for future dates on the timeline, which would otherwise be empty."""
    return compute_forecast_metrics(climate_forecast(spark, data_dir, today))


def soil_chart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nutrient and pH chart data for every selection that users made."""
    daily_df = daily_stats(clean_readings(load(spark, data_dir, "farm_readings")))
    return select_chart_rows(daily_df, load(spark, data_dir, "view_requests"))


def ph_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the soil pH distribution for every date and crop selection."""
    return build_ph_histogram(
        daily_stats(clean_readings(load(spark, data_dir, "farm_readings")))
    )
