"""Means, and partial aggregates (sums and counts) that can be merged across batches, days and groups."""

from collections.abc import Iterable

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, try_divide

from tilth.columns import AVG_COLUMN_BY_MEASURE


def mean_aggregates(measures: Iterable[str]) -> list[Column]:
    """Return a mean aggregate for each measure, aliased to its output column name."""
    return [avg(name).alias(AVG_COLUMN_BY_MEASURE[name]) for name in measures]


def partial_aggregates(measures: Iterable[str]) -> list[Column]:
    """Return aggregates for the ``readings`` count and each measure's ``<measure>_sum`` and ``<measure>_count``."""
    aggregates = [F.count("*").alias("readings")]
    for name in measures:
        aggregates += [
            F.sum(col(name).cast("double")).alias(f"{name}_sum"),
            F.count(name).alias(f"{name}_count"),
        ]
    return aggregates


def merge_partial_aggregates(measures: Iterable[str]) -> list[Column]:
    """Return aggregates that merge ``partial_aggregates`` rows into overall sums and counts."""
    names = [
        "readings",
        *(f"{name}_{suffix}" for name in measures for suffix in ("sum", "count")),
    ]
    return [F.sum(name).alias(name) for name in names]


def mean_from_partials(measure: str, window: WindowSpec | None = None) -> Column:
    """Compute the mean of the underlying readings from a group or ``window`` of ``partial_aggregates`` rows."""
    total = F.sum(f"{measure}_sum")
    count = F.sum(f"{measure}_count")
    return (
        try_divide(total.over(window), count.over(window))
        if window
        else try_divide(total, count)
    )


def means_from_partials(
    measures: Iterable[str], window: WindowSpec | None = None
) -> list[Column]:
    return [
        mean_from_partials(name, window).alias(AVG_COLUMN_BY_MEASURE[name])
        for name in measures
    ]
