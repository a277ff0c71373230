"""Serve dashboard requests from the published daily table, in batch or interactively."""

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit, struct, when

from tilth.columns import PLOT_DAY_KEY
from tilth.functions.clock import truncate_to_day
from tilth.functions.numbers import round_one_decimal
from tilth.operators.joins import broadcast_if_small, lookup_join
from tilth.operators.reshape import union_by_name
from tilth.plans.dashboard.charts import (
    CHART_COLUMNS,
    SELECTION_ALIASES,
    compute_forecast_metrics,
    compute_slice_metrics,
)
from tilth.plans.dashboard.maps import build_map_points
from tilth.plans.dashboard.selection import (
    crop_choices,
    filter_daily_slice,
    timeline,
    view_mode,
)
from tilth.plans.layers.gold import DAILY_TABLE, daily_totals
from tilth.plans.layers.silver import to_silver
from tilth.plans.learning.climate import forecast_climate
from tilth.plans.upkeep.incremental import daily_table
from tilth.plans.weather.live import with_live_weather
from tilth.plans.weather.replies import (
    WEATHER_COLUMNS,
    weather_or_defaults,
    with_replies,
)
from tilth.season import TODAY
from tilth.sources.inputs import load
from tilth.sources.scratch import checkpoint, scratch_path
from tilth.sources.services import WeatherService, WeatherSource
from tilth.sources.table import Table, TableNotFoundError, read_table

log = logging.getLogger(__name__)

HISTORICAL_CONDITIONS = "Historical Record"
DAILY_TYPES = {
    **dict.fromkeys(("farm_id", "region", "label"), "string"),
    "date": "date",
    **dict.fromkeys(
        ("avg_temp", "avg_humidity", "avg_ph", "avg_n", "avg_p", "avg_k", "lat", "lon"),
        "double",
    ),
}


def load_daily(spark: SparkSession, path: str, day: date | None = None) -> DataFrame:
    """Read the daily table, optionally filtered to one day, and cast it to the dashboard schema.

    A missing table, as before the first gold run, logs a warning and returns an empty DataFrame. A table that
    exists but cannot be read raises an error, since showing "no data" would mask the failure.
    """
    try:
        daily = read_table(spark, path, only={"date": [day]} if day else None)
    except TableNotFoundError:
        log.warning("there is no daily table at %s, so the dashboard has no data", path)
        daily = spark.range(0).withColumns(dict.fromkeys(DAILY_TYPES, lit(None)))
    return daily.select(
        *(col(name).cast(data_type) for name, data_type in DAILY_TYPES.items())
    )


def _with_view(requests: DataFrame, daily: DataFrame) -> DataFrame:
    """Add each request's view ``mode``, map centre and the ``recorded`` weather for its slice."""
    slice_metrics = broadcast_if_small(
        compute_slice_metrics(daily).withColumnsRenamed(SELECTION_ALIASES)
    )
    joined = lookup_join(requests, slice_metrics, list(SELECTION_ALIASES.values()))
    mode = view_mode(
        col("selected_date"), truncate_to_day("requested_at"), col("daily_rows")
    )
    return joined.withColumns(
        {"mode": mode, "recorded": struct("temp", "humidity")}
    ).drop("temp", "humidity")


def _build_headline(requests: DataFrame, *extra_columns: Column) -> DataFrame:
    """Build the headline metrics for each request from its view mode and its live or recorded weather."""
    is_live = col("mode") == "live"
    is_historical = col("mode") == "historical"
    live_weather = weather_or_defaults()
    return requests.select(
        "request_id",
        "mode",
        *(
            when(is_live | is_historical, col(axis)).alias(axis)
            for axis in ("lat", "lon")
        ),
        *(
            round_one_decimal(
                when(is_live, live_weather[name]).when(
                    is_historical, col("recorded")[name]
                )
            ).alias(name)
            for name in ("temp", "humidity")
        ),
        when(is_live, live_weather["description"])
        .when(is_historical, HISTORICAL_CONDITIONS)
        .alias("conditions"),
        *extra_columns,
    )


def answer_page_loads(
    requests: DataFrame, daily: DataFrame, weather_responses: DataFrame
) -> DataFrame:
    """Return headline metrics for every logged request. Each slice is aggregated once and reused across requests."""
    live_requests = requests.filter(
        col("selected_date") == truncate_to_day("requested_at")
    )
    return _build_headline(
        with_replies(
            _with_view(requests, daily),
            live_requests,
            weather_responses,
            *WEATHER_COLUMNS,
        )
    )


@dataclass(frozen=True)
class Page:
    """Page data for one date and crop. Chart and map data are empty unless the view is live or historical.

    The headline's ``weather_status`` distinguishes a failed weather request from an actual temperature of zero.
    """

    headline: DataFrame
    daily_rows: DataFrame

    @property
    def chart_rows(self) -> DataFrame:
        return self.daily_rows.select(*CHART_COLUMNS)

    @property
    def map_points(self) -> DataFrame:
        return build_map_points(self.daily_rows)

    def as_table(self) -> DataFrame:
        """Return chart rows with coordinates and headline metrics, or only the metrics if there are no chart rows."""
        centre_columns = (col(axis).alias(f"centre_{axis}") for axis in ("lat", "lon"))
        metrics = checkpoint(
            self.headline.select("mode", *centre_columns, "temp", "humidity")
        )
        headline = metrics.select(struct("*")).scalar().alias("headline")
        detail_rows = self.daily_rows.select("*", headline).select(
            *CHART_COLUMNS, "lat", "lon", "headline.*"
        )
        return union_by_name(
            [detail_rows, metrics.filter(col("mode").isin("forecast", "no_data"))]
        )


class Dashboard:
    """Serves pages for an interactive front end.

    Each page reads only its selected day, a single partition if the table is partitioned by date. Inside a ``with``
    block, loaded DataFrames are cached. When today is selected, ``weather`` is queried for the map centre.
    """

    def __init__(self, spark: SparkSession, daily_path: str, weather: WeatherSource):
        self.spark = spark
        self.daily_path = daily_path
        self.weather = weather
        self._cached: dict[date | None, DataFrame] | None = None

    def __enter__(self) -> "Dashboard":
        self._cached = {}
        return self

    def __exit__(self, *exc_info) -> None:
        for df in self._cached.values():
            df.unpersist()
        self._cached = None

    @property
    def daily(self) -> DataFrame:
        return self._load(None)

    def _load(self, day: date | None) -> DataFrame:
        if self._cached is None:
            return load_daily(self.spark, self.daily_path, day)
        if day not in self._cached:
            self._cached[day] = load_daily(self.spark, self.daily_path, day).persist()
        return self._cached[day]

    def crop_choices(self) -> DataFrame:
        return crop_choices(self.daily).orderBy("position")

    def timeline(self, today: date) -> DataFrame:
        return timeline(self.daily, today)

    def outlook(self, today: date) -> DataFrame:
        """Forecast temperature and humidity for each future timeline date and crop choice."""
        daily_climate = self.daily.groupBy(*PLOT_DAY_KEY).agg(
            avg("avg_temp").alias("temp"), avg("avg_humidity").alias("humidity")
        )
        return compute_forecast_metrics(forecast_climate(daily_climate.dropna(), today))

    def page(self, day: date, crop: str, today: date) -> Page:
        daily_rows = filter_daily_slice(self._load(day), day, crop).filter(
            lit(day <= today)
        )
        selection = {
            "requested_at": lit(today),
            "selected_date": lit(day),
            "selected_crop": lit(crop),
        }
        view = _with_view(
            daily_rows.sparkSession.range(1, numPartitions=1)
            .toDF("request_id")
            .withColumns(selection),
            daily_rows,
        )
        if day == today:
            view = with_live_weather(checkpoint(view), self.weather, tasks=1)
        else:
            view = view.withColumns(
                dict.fromkeys(("status", *WEATHER_COLUMNS), lit(None))
            )
        status = (
            when(col("mode") == "live", col("status"))
            .cast("string")
            .alias("weather_status")
        )
        return Page(_build_headline(view, status).drop("request_id"), daily_rows)


def dashboard_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily table and return the view mode, weather and map centre for every logged request."""
    path = scratch_path(spark, DAILY_TABLE)
    Table(spark, path).overwrite(
        daily_totals(to_silver(load(spark, data_dir, "farm_readings")))
    )
    requests = load(spark, data_dir, "view_requests")
    weather_responses = load(spark, data_dir, "weather_replies")
    return answer_page_loads(requests, load_daily(spark, path), weather_responses)


def dashboard_page(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    day: date = TODAY - timedelta(days=3),
    crop: str = "rice",
    weather: WeatherSource = WeatherService(),
) -> DataFrame:
    """Publish the daily table partitioned by date and return the page for one date and crop."""
    table = daily_table(spark, scratch_path(spark, DAILY_TABLE))
    table.overwrite(daily_totals(to_silver(load(spark, data_dir, "farm_readings"))))
    with Dashboard(spark, table.path, weather) as dashboard:
        return checkpoint(dashboard.page(day, crop, today).as_table())
