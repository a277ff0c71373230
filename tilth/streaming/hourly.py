"""Hourly metrics for the live view: regional climate, probe vs. weather temperature, and weather service health."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, window
from pyspark.sql.streaming import StreamingQuery

from tilth.columns import CELL_KEY, CLIMATE_COLUMNS
from tilth.functions.clock import truncate_to_hour, truncate_to_week
from tilth.operators.cleaning import clean_readings
from tilth.operators.means import mean_aggregates
from tilth.plans.weather.health import add_up_hours, get_call_outcomes, hourly_health
from tilth.plans.weather.replies import assign_weather_cells, filter_temperature_replies
from tilth.sources.inputs import load_stream
from tilth.sources.table import Partitioning, IdempotencyKey, Table, read_table
from tilth.streaming.runner import (
    StreamHome,
    deduplicate_new_records,
    start,
    start_upserts,
)

Aggregator = Callable[[DataFrame], DataFrame]


def _hourly_table(spark: SparkSession, home: StreamHome) -> Table:
    return Table(spark, home.path("hourly"), Partitioning("week"))


def _start_deduplicated_aggregation(
    events_df: DataFrame,
    ids: Sequence[str],
    home: StreamHome,
    keys: Sequence[str],
    aggregate_fn: Aggregator,
    merge_fn: Aggregator,
) -> StreamingQuery:
    """Deduplicate events on ``ids`` and aggregate them by ``keys`` into the ``hourly`` table.

    The last key must be the hour. The ``seen`` table tracks the ids already processed.
    """
    hourly_table = _hourly_table(events_df.sparkSession, home)
    seen_table = Table(events_df.sparkSession, home.path("seen"))

    def add_week_column(df: DataFrame) -> DataFrame:
        return df.withColumn("week", truncate_to_week(keys[-1]))

    def write_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        new_df = deduplicate_new_records(batch_df, ids, seen_table)
        # Write aggregates first: if the stream stops between the writes, the replayed batch still sees its events as new.
        hourly_table.fold(
            add_week_column(aggregate_fn(new_df)),
            keys,
            lambda partials_df: add_week_column(merge_fn(partials_df)),
            once=idempotency_key,
        )
        seen_table.append(new_df.select(*ids), once=idempotency_key)

    return start(events_df, home, write_batch)


def start_region_figures(readings: DataFrame, home: StreamHome) -> StreamingQuery:
    """Maintain climate metrics per region over three-hour sliding windows that start on every hour."""
    windowed_df = (
        clean_readings(readings, "ts")
        .groupBy("region", window("ts", "3 hours", "1 hour"))
        .agg(
            count("*").alias("readings"),
            *mean_aggregates(CLIMATE_COLUMNS),
            F.max("temperature").alias("max_temp"),
        )
    )
    metrics_df = windowed_df.withColumn(
        "window", col("window.start")
    ).withColumnRenamed("window", "window_start")
    table = _hourly_table(readings.sparkSession, home)
    return start_upserts(
        metrics_df.withColumn("week", truncate_to_week("window_start")),
        home,
        table,
        ["region", "window_start"],
    )


def start_probe_weather(
    readings: DataFrame, replies: DataFrame, home: StreamHome
) -> StreamingQuery:
    """Track mean probe and weather service temperatures per cell and hour, regardless of which arrives first.

    Both streams are unioned into one aggregation. A stream-stream join would hold every row in state and
    pair each reading with every reply in the same hour.
    """
    keys = [*CELL_KEY, "hour_start"]
    probes_df = assign_weather_cells(
        clean_readings(readings, "ts", "temperature")
    ).withColumn("hour_start", truncate_to_hour("ts"))
    weather_df = filter_temperature_replies(assign_weather_cells(replies)).withColumn(
        "hour_start", truncate_to_hour("requested_at")
    )
    events_df = probes_df.select(
        lit(True).alias("is_probe"), col("reading_id").alias("id"), *keys, "temperature"
    ).union(weather_df.select(lit(False), "reply_id", *keys, "temp"))
    source_filters = {"readings": col("is_probe"), "replies": ~col("is_probe")}

    def aggregate_events(new_df: DataFrame) -> DataFrame:
        return new_df.groupBy(*keys).agg(
            *(
                count_if(predicate).alias(name)
                for name, predicate in source_filters.items()
            ),
            *(
                F.sum(when(predicate, col("temperature"))).alias(f"{name}_sum")
                for name, predicate in source_filters.items()
            ),
        )

    def merge_aggregates(partials_df: DataFrame) -> DataFrame:
        metric_columns = [*source_filters, *(f"{name}_sum" for name in source_filters)]
        return partials_df.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in metric_columns)
        )

    return _start_deduplicated_aggregation(
        events_df, ["is_probe", "id"], home, keys, aggregate_events, merge_aggregates
    )


def start_weather_failures(replies: DataFrame, home: StreamHome) -> StreamingQuery:
    """Aggregate weather service call outcomes by hour and flag outages."""
    return _start_deduplicated_aggregation(
        get_call_outcomes(replies),
        ["reply_id"],
        home,
        ["hour_start"],
        hourly_health,
        add_up_hours,
    )


def stream_region_live_figures(
    spark: SparkSession, data_dir: str, home: StreamHome | None = None
) -> DataFrame:
    """Stream the readings and return each region's metrics over three-hour sliding windows."""
    home = home or StreamHome.new(spark)
    start_region_figures(
        load_stream(spark, data_dir, "farm_readings"), home
    ).awaitTermination()
    return read_table(spark, home.path("hourly")).drop("week")


def stream_probe_weather_join(
    spark: SparkSession, data_dir: str, home: StreamHome | None = None
) -> DataFrame:
    """Stream readings and weather replies, and return mean temperatures for the cells and hours that have both."""
    home = home or StreamHome.new(spark)
    readings = load_stream(spark, data_dir, "farm_readings")
    replies = load_stream(spark, data_dir, "weather_replies")
    start_probe_weather(readings, replies, home).awaitTermination()
    matched_df = read_table(spark, home.path("hourly")).filter(
        (col("readings") > 0) & (col("replies") > 0)
    )
    return matched_df.select(
        *CELL_KEY,
        "hour_start",
        "readings",
        "replies",
        (col("readings_sum") / col("readings")).alias("probe_temp"),
        (col("replies_sum") / col("replies")).alias("weather_temp"),
    )


def stream_weather_failures(
    spark: SparkSession, data_dir: str, home: StreamHome | None = None
) -> DataFrame:
    """Stream the weather replies and return hourly failures by type."""
    home = home or StreamHome.new(spark)
    start_weather_failures(
        load_stream(spark, data_dir, "weather_replies"), home
    ).awaitTermination()
    return read_table(spark, home.path("hourly")).drop("week")
