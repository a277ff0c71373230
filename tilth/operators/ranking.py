"""Latest-row and top-N selection per key, with map-side reduction before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, max_by, row_number, struct

from tilth.columns import MEASURES
from tilth.functions import ColumnOrName

# Readings often share a timestamp, so the ID breaks ties. Null timestamps sort as the oldest.
READING_ORDER = ("ts", "reading_id")


def get_order_columns(readings: DataFrame) -> Sequence[str]:
    """Return ``READING_ORDER``, or use the measures as tiebreakers if there is no ``reading_id``, as in sample files."""
    return READING_ORDER if "reading_id" in readings.columns else ("ts", *MEASURES)


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName] = READING_ORDER,
    **aggregates: Column,
) -> DataFrame:
    """Return the full row with the greatest ``order_by`` value per key, plus any ``aggregates`` over all the key's rows."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("_row"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return latest.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns), *aggregates
    )


def get_top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with their one-based rank in ``place``.

    Spark applies the limit both before and after the shuffle when ``n`` is within its window group limit threshold.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= n)
