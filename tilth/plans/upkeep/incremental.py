"""Incremental merges of new readings into the gold tables, shared by streaming and batch jobs."""

from pyspark.sql import Column, DataFrame, SparkSession

from tilth.columns import DAILY_KEY, MEASURES, PLOT_KEY
from tilth.operators.means import means_from_partials, merge_partial_aggregates
from tilth.plans.layers.gold import (
    DAILY_METRICS,
    DAILY_MEASURES,
    current_status,
    daily_totals,
    map_position,
)
from tilth.sources.table import Partitioning, IdempotencyKey, Table, Version

# Columns of the daily and status tables that appear in reports.
DAILY_COLUMNS = (*DAILY_KEY, "readings", *DAILY_METRICS)
STATUS_COLUMNS = (*PLOT_KEY, "reading_id", "ts", *MEASURES, "region", "lat", "lon")


def daily_table(spark: SparkSession, path: str) -> Table:
    """Return the daily table. A new table is partitioned by date, so a batch or page reads only the dates it needs."""
    return Table(spark, path, Partitioning("date"))


def add_up_days(partial: DataFrame, *extra: Column) -> DataFrame:
    """Merge partial sums and counts into the equivalent of ``daily_totals`` over all their readings."""
    aggregates = [
        *means_from_partials(DAILY_MEASURES),
        *map_position(),
        *merge_partial_aggregates(DAILY_MEASURES),
    ]
    return partial.groupBy(*DAILY_KEY).agg(*aggregates, *extra)


def merge_into_daily(
    daily: Table, silver: DataFrame, batch_key: IdempotencyKey
) -> Version:
    """Merge a batch of silver rows, including late arrivals, into the daily aggregates.

    Sums are not idempotent, so ``batch_key`` is recorded in the same commit and a replayed batch is skipped.
    """
    return daily.fold(daily_totals(silver), DAILY_KEY, add_up_days, once=batch_key)


def merge_into_status(
    status: Table, silver: DataFrame, batch_key: IdempotencyKey | None = None
) -> Version:
    """Merge a batch of silver rows, keeping the latest per plot. Batches can be replayed or applied in any order."""
    return status.fold(current_status(silver), PLOT_KEY, current_status, once=batch_key)
