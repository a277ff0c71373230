"""Exact order statistics that, unlike Spark's ``percentile``, do not load all of a group's values into one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, least, when

from tilth.operators.ordered import add_running_aggregates


def compute_cumulative_weights(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return one row per key and distinct ``value``, with its ``weight``, ``weight_before`` and ``weight_total``.

    Group the result by the same keys and aggregate it with ``percentile`` or ``nearest_rank_percentile``.
    """
    histogram = df.groupBy(*keys, "value").agg(
        count("*").alias("weight"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return add_running_aggregates(histogram, keys, ["value"], sums=["weight"])


def value_at_rank(rank: Column) -> Column:
    """Return an aggregate for the value at a zero-based ``rank`` in ascending order."""
    return F.max(when(col("weight_before") <= rank, col("value")))


def nearest_rank_percentile(percent: int) -> Column:
    """Return an aggregate for the smallest value with at least ``percent``% of the values at or below it."""
    return F.max(
        when(col("weight_before") * 100 < col("weight_total") * percent, col("value"))
    )


def percentile(fraction: float) -> Column:
    """Return an aggregate for the percentile, linearly interpolated between the two nearest values."""
    rank = (col("weight_total") - 1) * fraction
    lower = value_at_rank(floor(rank))
    upper = value_at_rank(ceil(rank))
    return least(lower + (upper - lower) * F.max(rank - floor(rank)), upper)
