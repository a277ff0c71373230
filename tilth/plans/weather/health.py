"""Weather service health metrics: hourly failure counts and outages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, make_dt_interval

from tilth.functions.clock import truncate_to_hour
from tilth.operators.ordered import add_running_aggregates
from tilth.plans.weather.replies import (
    API_ERROR,
    CONNECTION_ERROR,
    KEY_MISSING,
    OK,
    parse_replies,
)
from tilth.sources.inputs import load

STATUS_COUNTS = {
    "ok": OK,
    "api_error": API_ERROR,
    "key_missing": KEY_MISSING,
    "connection_error": CONNECTION_ERROR,
}


def get_call_outcomes(replies: DataFrame) -> DataFrame:
    """Return ``reply_id``, ``hour_start`` and ``status`` for every logged row, including duplicates."""
    return parse_replies(replies).select(
        "reply_id", truncate_to_hour("requested_at").alias("hour_start"), "status"
    )


def hourly_health(outcomes: DataFrame) -> DataFrame:
    """Count calls per hour by status, flagging an ``outage`` when more than half fail."""
    counts = [
        count_if(col("status") == status).alias(name)
        for name, status in STATUS_COUNTS.items()
    ]
    return _with_outage_flag(
        outcomes.groupBy("hour_start").agg(count("*").alias("calls"), *counts)
    )


def add_up_hours(partial: DataFrame) -> DataFrame:
    """Merge partial ``hourly_health`` aggregates into one row per hour."""
    sums = (F.sum(name).alias(name) for name in ("calls", *STATUS_COUNTS))
    return _with_outage_flag(partial.groupBy("hour_start").agg(*sums))


def _with_outage_flag(hourly_counts: DataFrame) -> DataFrame:
    return hourly_counts.withColumn("outage", col("ok") * 2 < col("calls"))


def find_outage_periods(health: DataFrame) -> DataFrame:
    """Group consecutive outage hours into periods, with call counts by status."""
    outage_hours = health.filter("outage").withColumn("hours", lit(1))
    # Gaps and islands: the timestamp minus the count of earlier outage hours is constant across consecutive hours.
    period_key = col("hour_start") - make_dt_interval(hours=col("hours_before"))
    return (
        add_running_aggregates(outage_hours, [], ["hour_start"], sums=["hours"])
        .groupBy(period_key.alias("period"))
        .agg(
            F.min("hour_start").alias("first_hour"),
            F.max("hour_start").alias("last_hour"),
            *(F.sum(name).alias(name) for name in ("hours", "calls", *STATUS_COUNTS)),
        )
        .drop("period")
    )


def weather_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which most weather calls failed, leaving pages and advice without live weather."""
    return find_outage_periods(
        hourly_health(
            get_call_outcomes(load(spark, data_dir, "weather_replies")).distinct()
        )
    )
