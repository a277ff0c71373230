"""Column profiling, deduplication and arrival delay statistics for the raw readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnan,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tilth.functions.clock import truncate_to_day, seconds_between
from tilth.functions.numbers import finite_or_null
from tilth.operators.joins import split_by_bloom_filter
from tilth.operators.percentiles import (
    nearest_rank_percentile,
    compute_cumulative_weights,
)
from tilth.sources.inputs import load
from tilth.sources.scratch import checkpoint, scratch_path
from tilth.sources.table import Table

DELIVERY_COLUMNS = ("reading_id", "received_at")
WEEK_SECONDS = 7 * 24 * 3600

# Min/max categories in a profile, each mapped to the column types it covers and its output type.
MIN_MAX_TYPES = {
    "number": (NumericType, "double"),
    "text": (StringType, "string"),
    "time": ((TimestampNTZType, TimestampType, DateType), "timestamp_ntz"),
}


def profile_columns(rows: DataFrame) -> DataFrame:
    """Compute the row, null and NaN counts and the minimum and maximum of every column in a single scan."""
    return rows.agg(array(*map(_profile_column, rows.schema)).alias("profiles")).select(
        inline("profiles")
    )


def _profile_column(field: StructField) -> Column:
    column = col(f"`{field.name}`")
    is_float = isinstance(field.dataType, DoubleType | FloatType)
    stats = [
        lit(field.name).alias("column_name"),
        count("*").alias("row_count"),
        (count("*") - count(column)).alias("null_count"),
        (count_if(isnan(column)) if is_float else lit(0).cast("bigint")).alias(
            "nan_count"
        ),
    ]
    for category, (input_types, output_type) in MIN_MAX_TYPES.items():
        for agg_name, agg_func in (("min", F.min), ("max", F.max)):
            bound = (
                agg_func(finite_or_null(column) if is_float else column)
                if isinstance(field.dataType, input_types)
                else lit(None)
            )
            stats.append(bound.cast(output_type).alias(f"{agg_name}_{category}"))
    return struct(*stats)


def keep_first_deliveries(
    rows: DataFrame, columns: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Deduplicate on ``columns``, ignoring id and arrival time. Return each group's earliest row and ``aggregates``."""
    deduplicated = rows.groupBy(
        *(name for name in columns if name not in DELIVERY_COLUMNS)
    ).agg(
        F.min(struct("received_at", "reading_id")).alias("first"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return deduplicated.select(
        *(f"first.{name}" if name in DELIVERY_COLUMNS else name for name in columns),
        *aggregates,
    )


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Return the first delivery of each reading, with its number of ``copies`` and distinct ``ids``.

    A reading with a unique hash has no duplicates, so it skips the shuffle. The rest are compared on all columns,
    so hash collisions do not affect the result. The input is scanned three times, so pass a stored table.
    """
    hashed = readings.withColumn(
        "_hash",
        xxhash64(*(name for name in readings.columns if name not in DELIVERY_COLUMNS)),
    )
    duplicate_hashes = checkpoint(
        hashed.groupBy("_hash").count().filter(col("count") > 1).select("_hash")
    )
    unique_readings, possible_duplicates = split_by_bloom_filter(
        hashed, duplicate_hashes, ["_hash"]
    )
    deliveries = possible_duplicates.groupBy(*readings.columns).agg(
        count("*").alias("copies")
    )
    first_deliveries = keep_first_deliveries(
        deliveries, readings.columns, copies=F.sum("copies"), ids=count("*")
    )
    # Grouping normalises -0.0 to 0.0. Adding zero does the same for the rows that were not grouped.
    normalised_doubles = {
        name: col(name) + 0.0
        for name, data_type in readings.dtypes
        if data_type == "double"
    }
    return first_deliveries.unionByName(
        unique_readings.drop("_hash").withColumns(
            {**normalised_doubles, "copies": lit(1), "ids": lit(1)}
        )
    )


def compute_arrival_delays(readings: DataFrame) -> DataFrame:
    """Compute arrival delay statistics per measurement date, with delays in seconds."""
    delays = readings.select("ts", *DELIVERY_COLUMNS).distinct()
    delays = delays.withColumns(
        {
            "date": truncate_to_day("ts"),
            "value": seconds_between("ts", "received_at").cast("double"),
        }
    )
    histogram = compute_cumulative_weights(
        delays,
        ["date"],
        overnight=count_if(truncate_to_day("received_at") > col("date")),
    )

    def count_readings_where(condition: Column) -> Column:
        return F.sum(when(condition, col("weight")).otherwise(0))

    return histogram.groupBy("date").agg(
        F.sum("weight").alias("readings"),
        count_readings_where(col("value") < 0).alias("clock_ahead"),
        F.sum("overnight").alias("after_midnight"),
        count_readings_where(col("value") > WEEK_SECONDS).alias("over_week"),
        nearest_rank_percentile(50).alias("median_delay"),
        nearest_rank_percentile(99).alias("p99_delay"),
        F.max("value").alias("max_delay"),
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row, null and NaN counts and the value range of each column in the raw readings."""
    return profile_columns(load(spark, data_dir, "farm_readings"))


def readings_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and publish the readings, so that repeated deliveries do not bias the means."""
    table = Table(spark, scratch_path(spark, "readings"))
    table.overwrite(deduplicate_readings(load(spark, data_dir, "farm_readings")))
    return table.read().select(
        "reading_id", "farm_id", "label", "ts", "received_at", "copies", "ids"
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late each day's readings arrive, which indicates how long its gold rows keep changing."""
    return compute_arrival_delays(load(spark, data_dir, "farm_readings"))
