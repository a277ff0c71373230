"""Streams that incrementally load the data layers as new records arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_distinct, count_if
from pyspark.sql.streaming import StreamingQuery

from tilth.operators.cleaning import get_rejected_readings
from tilth.plans.layers.samples import store_lines
from tilth.plans.layers.silver import silver_table, to_silver
from tilth.plans.upkeep.incremental import (
    DAILY_COLUMNS,
    STATUS_COLUMNS,
    daily_table,
    merge_into_daily,
    merge_into_status,
)
from tilth.sources.inputs import load_stream
from tilth.sources.sample_files import parse_files
from tilth.sources.table import IdempotencyKey, Table, read_table
from tilth.streaming.runner import StreamHome, deduplicate_new_records, start


def start_sample_ingest(files: DataFrame, home: StreamHome) -> StreamingQuery:
    """Parse lines from ``stream_sample_files``, appending valid ones to ``samples`` and the rest to ``quarantine``."""
    samples, quarantine = (
        Table(files.sparkSession, home.path(name)) for name in ("samples", "quarantine")
    )
    return start(
        files,
        home,
        lambda batch_df, idempotency_key: store_lines(
            parse_files(batch_df), samples, quarantine, idempotency_key
        ),
    )


def build_ingest_report(samples_df: DataFrame, quarantine_df: DataFrame) -> DataFrame:
    """Return the valid and rejected line counts, distinct label count and mean pH for each sample file."""
    lines_df = samples_df.unionByName(quarantine_df, allowMissingColumns=True)
    return lines_df.groupBy("file_name").agg(
        count_if(col("reason").isNull()).alias("good_lines"),
        count("reason").alias("bad_lines"),
        count_distinct("label").alias("labels"),
        avg("ph").alias("avg_ph"),
    )


def start_silver(readings: DataFrame, home: StreamHome) -> StreamingQuery:
    """Deduplicate readings, appending valid ones to ``silver`` and the rest to ``quarantine``."""
    spark = readings.sparkSession
    silver = silver_table(spark, home.path("silver"))
    quarantine = Table(spark, home.path("quarantine"))

    def write_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        new_df = deduplicate_new_records(batch_df, ["reading_id"], silver, quarantine)
        silver.append(to_silver(new_df), once=idempotency_key)
        quarantine.append(get_rejected_readings(new_df), once=idempotency_key)

    return start(readings, home, write_batch)


def start_daily_stats(readings: DataFrame, home: StreamHome) -> StreamingQuery:
    """Merge each micro-batch into the ``daily`` table. The table stores the running sums, so the query is stateless."""
    daily = daily_table(readings.sparkSession, home.path("daily"))
    silver_df = to_silver(readings.filter(col("ts").isNotNull()))
    return start(
        silver_df,
        home,
        lambda batch_df, idempotency_key: merge_into_daily(
            daily, batch_df, idempotency_key
        ),
    )


def start_current_status(readings: DataFrame, home: StreamHome) -> StreamingQuery:
    """Merge each micro-batch into the ``status`` table. A late reading never replaces a newer one."""
    status = Table(readings.sparkSession, home.path("status"))
    return start(
        to_silver(readings),
        home,
        lambda batch_df, idempotency_key: merge_into_status(
            status, batch_df, idempotency_key
        ),
    )


def stream_silver(
    spark: SparkSession, data_dir: str, home: StreamHome | None = None
) -> DataFrame:
    """Stream the readings into a silver table, dropping duplicate deliveries, and return the table."""
    home = home or StreamHome.new(spark)
    start_silver(load_stream(spark, data_dir, "farm_readings"), home).awaitTermination()
    return read_table(spark, home.path("silver")).drop("multiplier_id")


def stream_daily_stats(
    spark: SparkSession, data_dir: str, home: StreamHome | None = None
) -> DataFrame:
    """Stream the readings into a daily table, and return the table."""
    home = home or StreamHome.new(spark)
    start_daily_stats(
        load_stream(spark, data_dir, "farm_readings"), home
    ).awaitTermination()
    return read_table(spark, home.path("daily")).select(*DAILY_COLUMNS)


def stream_current_status(
    spark: SparkSession, data_dir: str, home: StreamHome | None = None
) -> DataFrame:
    """Stream the readings into a status table, and return the table."""
    home = home or StreamHome.new(spark)
    start_current_status(
        load_stream(spark, data_dir, "farm_readings"), home
    ).awaitTermination()
    return read_table(spark, home.path("status")).select(*STATUS_COLUMNS)
