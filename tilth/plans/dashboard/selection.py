"""Date and crop filters for the dashboard, and the view mode for each selection."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    datediff,
    explode,
    greatest,
    lead,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from tilth.columns import DAILY_KEY, PLOT_KEY, PLOT_DAY_KEY
from tilth.operators.cleaning import clean_readings
from tilth.operators.means import mean_aggregates
from tilth.operators.ordered import add_running_aggregates
from tilth.season import TODAY
from tilth.sources.inputs import load

# Cleaned labels are lowercase, so this sentinel cannot collide with a crop name.
ALL_CROPS = "All"
# Number of days the timeline covers before and after today.
TIMELINE_DAYS = 10


def explode_crop_choices(df: DataFrame) -> DataFrame:
    """Explode each row into one row per matching ``crop`` choice: ``ALL_CROPS`` and its label, if not null."""
    choices = explode(array(lit(ALL_CROPS), "label"))
    return df.withColumn("crop", choices).filter(col("crop").isNotNull())


def filter_daily_slice(daily: DataFrame, day: date, crop: str = ALL_CROPS) -> DataFrame:
    """Filter the daily rows to the selected date and crop."""
    day_rows = daily.filter(col("date") == lit(day))
    return day_rows if crop == ALL_CROPS else day_rows.filter(col("label") == crop)


def view_mode(day: Column, today: Column, row_count: Column) -> Column:
    return (
        when(day > today, "forecast")
        .when(coalesce(row_count, lit(0)) == 0, "no_data")
        .when(day == today, "live")
        .otherwise("historical")
    )


def _all_crops_choice(spark: SparkSession) -> DataFrame:
    return spark.range(1, numPartitions=1).select(lit(ALL_CROPS).alias("crop"))


def crop_choices(df: DataFrame) -> DataFrame:
    """Return the crop selector options with their ``position``: ``ALL_CROPS`` first, then the sorted labels."""
    crops = (
        df.select(col("label").alias("crop"))
        .dropna()
        .distinct()
        .withColumn("crops", lit(1))
    )
    numbered = add_running_aggregates(crops, [], ["crop"], sums=["crops"]).withColumn(
        "position", col("crops_before") + 1
    )
    all_crops_row = _all_crops_choice(df.sparkSession).select(
        lit(0).alias("position"), "crop"
    )
    return all_crops_row.unionByName(
        numbered.select(col("position").cast("int"), "crop")
    )


def timeline(
    df: DataFrame, today: date, days_each_side: int = TIMELINE_DAYS
) -> DataFrame:
    """Return the daily row count and view mode for every timeline date and crop choice."""
    start_date = lit(today - timedelta(days_each_side))
    end_date = lit(today + timedelta(days_each_side))
    # Set out-of-range dates to null so they group together while their crops still appear in the selector.
    masked = df.withColumn(
        "date", when(col("date").between(start_date, end_date), col("date"))
    )
    counts = (
        explode_crop_choices(masked.select(*DAILY_KEY).distinct())
        .groupBy("crop", "date")
        .agg(count("*").alias("rows"))
    )
    counts = counts.unionByName(
        _all_crops_choice(df.sparkSession), allowMissingColumns=True
    )
    date_counts = collect_list(when(col("date").isNotNull(), struct("date", "rows")))
    crops = counts.groupBy("crop").agg(map_from_entries(date_counts).alias("rows_on"))
    row_count = coalesce(try_element_at("rows_on", "date"), lit(0))
    return crops.withColumn("date", explode(sequence(start_date, end_date))).select(
        "date",
        "crop",
        row_count.alias("daily_rows"),
        view_mode(col("date"), lit(today), row_count).alias("mode"),
    )


def forward_fill_means(
    readings: DataFrame, today: date, lookback_days: int = TIMELINE_DAYS
) -> DataFrame:
    """Forward-fill each plot's daily means across the timeline, up to and including today."""
    history = clean_readings(readings, *PLOT_KEY).filter(
        col("ts") < lit(today + timedelta(days=1))
    )
    daily_means = history.groupBy(*PLOT_DAY_KEY).agg(
        *mean_aggregates(["temperature", "humidity", "ph"])
    )
    next_date = lead("date").over(Window.partitionBy(*PLOT_KEY).orderBy("date"))
    intervals = daily_means.withColumns(
        {
            "source_date": col("date"),
            "first": greatest("date", lit(today - timedelta(lookback_days))),
            "last": least(date_sub(next_date, 1), lit(today)),
        }
    )
    filled = intervals.filter(col("first") <= col("last")).withColumn(
        "date", explode(sequence("first", "last"))
    )
    age_days = datediff("date", "source_date").alias("age_days")
    return filled.select(
        *PLOT_DAY_KEY, "source_date", age_days, "avg_temp", "avg_humidity", "avg_ph"
    )


def crop_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crop selector options."""
    return crop_choices(clean_readings(load(spark, data_dir, "farm_readings")))


def timeline_modes(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the view mode for each crop choice and date of the 21-day timeline."""
    return timeline(clean_readings(load(spark, data_dir, "farm_readings")), today)


def timeline_gap_fill(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return forward-filled means and their age in days for each plot and timeline date through today."""
    return forward_fill_means(load(spark, data_dir, "farm_readings"), today)
