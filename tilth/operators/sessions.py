"""Sessionization: group each key's events into sessions separated by an inactivity gap."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor

from tilth.functions.clock import timestamp_ntz_literal, seconds_between

_EPOCH = datetime(1970, 1, 1)


def aggregate_to_spans(
    events_df: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Aggregate events into one span (``first``, ``last``, ``events``) per key and time bucket.

    Buckets are ``gap`` wide, so all events in a bucket belong to the same session. Even a hot key produces
    at most one span per bucket.
    """
    bucket = floor(
        seconds_between(timestamp_ntz_literal(_EPOCH), time_col)
        / int(gap.total_seconds())
    )
    bucketed_df = events_df.select(
        *keys,
        bucket.alias("_block"),
        col(time_col).alias("first"),
        col(time_col).alias("last")
    )
    return (
        bucketed_df.groupBy(*keys, "_block")
        .agg(*_span_bounds(), count("*").alias("events"))
        .drop("_block")
    )


def merge_spans(spans_df: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    """Merge spans that overlap or are at most ``gap`` apart into sessions. The output can be merged again."""
    window = Window.partitionBy(*keys).orderBy("first", "last")
    max_previous_end = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans_df.withColumn(
        "_starts", seconds_between(max_previous_end, "first") > int(gap.total_seconds())
    )
    sessionized_df = flagged_df.withColumn("_session", count_if("_starts").over(window))
    return (
        sessionized_df.groupBy(*keys, "_session")
        .agg(*_span_bounds(), F.sum("events").alias("events"))
        .drop("_session")
    )


def _span_bounds() -> list[Column]:
    return [F.min("first").alias("first"), F.max("last").alias("last")]
