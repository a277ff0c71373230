"""Recent history per plot, used as the baseline for current values.

Readings are pre-aggregated by plot and day, so window functions run over daily rows rather than raw readings.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    lit,
    max_by,
    sqrt,
    struct,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from tilth.columns import PLOT_KEY, PLOT_DAY_KEY
from tilth.functions.numbers import snap_to_zero
from tilth.operators.cleaning import clean_readings
from tilth.operators.means import means_from_partials, partial_aggregates
from tilth.operators.ranking import get_order_columns
from tilth.operators.reshape import unpivot_measures
from tilth.season import HISTORY_DAYS
from tilth.sources.inputs import load

ADVICE_MEASURES = ("temperature", "ph")
ROLLING_MEASURES = ("temperature", "humidity", "ph")
LOCATION_COLUMNS = ("region", "lat", "lon")
MIN_HISTORY_VALUES = 10


def _date_window(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(unix_date("date"))


def compute_rolling_means(
    readings_df: DataFrame, window_days: int = HISTORY_DAYS
) -> DataFrame:
    """Compute rolling means of readings per plot over the ``window_days`` calendar days ending on each date."""
    daily_df = (
        clean_readings(readings_df, *PLOT_KEY, "ts")
        .groupBy(*PLOT_DAY_KEY)
        .agg(*partial_aggregates(ROLLING_MEASURES))
    )
    rolling_window = _date_window(*PLOT_KEY).rangeBetween(1 - window_days, 0)
    return daily_df.select(
        *PLOT_DAY_KEY,
        F.sum("readings").over(rolling_window).alias("readings"),
        count("*").over(rolling_window).cast("int").alias("days"),
        *means_from_partials(ROLLING_MEASURES, rolling_window),
    )


def summarise_recent_history(
    readings_df: DataFrame,
    window_days: int = HISTORY_DAYS,
    place: Sequence[str] = LOCATION_COLUMNS,
) -> DataFrame:
    """Compute each plot's mean temperature and pH over the ``window_days`` days ending on its latest reading.

    ``place`` lists the location columns to take from that reading. They are shuffled with every daily row,
    so pass only the columns you need.
    """
    latest_reading = F.max(struct(*get_order_columns(readings_df), *place))
    daily_location_cols = [latest_reading[name].alias(name) for name in place]
    daily_df = (
        clean_readings(readings_df, *PLOT_KEY, "ts")
        .groupBy(*PLOT_DAY_KEY)
        .agg(*partial_aggregates(ADVICE_MEASURES), *daily_location_cols)
    )
    age_days = datediff(F.max("date").over(Window.partitionBy(*PLOT_KEY)), "date")
    recent_df = daily_df.withColumn("age", age_days).filter(col("age") < window_days)
    latest_location_cols = [max_by(name, "date").alias(name) for name in place]
    return recent_df.groupBy(*PLOT_KEY).agg(
        *latest_location_cols, *means_from_partials(ADVICE_MEASURES)
    )


def compute_rolling_z_scores(
    readings_df: DataFrame, window_days: int = HISTORY_DAYS
) -> DataFrame:
    """Compute the z-score of each daily mean against the plot's readings from the previous ``window_days`` days."""
    values_df = unpivot_measures(
        clean_readings(readings_df, *PLOT_KEY, "ts"), PLOT_DAY_KEY, ADVICE_MEASURES
    )
    daily_df = values_df.groupBy(*PLOT_DAY_KEY, "measure").agg(
        count("*").alias("size"),
        avg("value").alias("day_mean"),
        var_pop("value").alias("variance"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    )
    history_window = _date_window(*PLOT_KEY, "measure").rangeBetween(-window_days, -1)
    with_history_df = daily_df.withColumns(
        {
            "history_values": coalesce(F.sum("size").over(history_window), lit(0)),
            "history_mean": F.sum(col("size") * col("day_mean")).over(history_window)
            / F.sum("size").over(history_window),
            "varies": F.min("least").over(history_window)
            < F.max("greatest").over(history_window),
            "history": collect_list(struct("size", "day_mean", "variance")).over(
                history_window
            ),
        }
    )

    # Sum squared deviations from the history mean; a running sum of raw squares would lose precision on small variances.
    def add_squared_deviations(acc, day_stats):
        deviation = day_stats["day_mean"] - col("history_mean")
        return acc + day_stats["size"] * (day_stats["variance"] + deviation * deviation)

    stddev = sqrt(
        aggregate("history", lit(0.0), add_squared_deviations)
        / (col("history_values") - 1)
    )
    z_score = when(
        col("varies") & (col("history_values") >= MIN_HISTORY_VALUES),
        try_divide(col("day_mean") - col("history_mean"), stddev),
    )
    scored_df = with_history_df.select(
        *PLOT_DAY_KEY,
        "measure",
        "day_mean",
        "history_values",
        "history_mean",
        z_score.alias("score"),
    )
    return scored_df.withColumn("score", snap_to_zero(col("score")))


def rolling_20_day_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-day rolling means quoted in advice, for every plot and day."""
    return compute_rolling_means(load(spark, data_dir, "farm_readings"))


def history_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores of each plot's daily temperature and pH against its previous 20 days."""
    return compute_rolling_z_scores(load(spark, data_dir, "farm_readings"))
