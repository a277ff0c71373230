"""Health checks, summaries and row count reconciliation for the bronze, silver and gold layers."""

import logging
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    grouping,
    lit,
    row_number,
    struct,
    to_json,
    when,
)

from tilth.columns import DAILY_KEY, PLOT_KEY
from tilth.functions.text import normalise_crop_name
from tilth.operators.cleaning import clean_readings
from tilth.operators.reshape import union_by_name
from tilth.plans.layers.gold import GOLD_TABLES, current_status, run_gold
from tilth.plans.layers.refresh import Lake
from tilth.plans.layers.silver import run_rejects, run_silver
from tilth.sources.inputs import input_path, load
from tilth.sources.scratch import checkpoint, checkpoint_with_metrics, scratch_path
from tilth.sources.table import TableNotFoundError, read_table

log = logging.getLogger(__name__)

TOP_CROPS = 20
PREVIEW_ROWS = 10


class ReconciliationError(RuntimeError):
    """Raised when row counts show missing or unexpected rows between two layers."""


def check_layers(
    spark: SparkSession, layer_paths: Mapping[str, str], crops: int = TOP_CROPS
) -> DataFrame:
    """Report the status, row count and most frequent crops of each layer.

    A layer that is empty, or whose status is ``missing`` or ``error``, yields a single row with ``place`` 0.
    """
    reports = {
        name: _check_layer(spark, path, crops) for name, path in layer_paths.items()
    }
    return union_by_name(
        [
            report.select(lit(name).alias("layer"), "*")
            for name, report in reports.items()
        ]
    )


def _check_layer(spark: SparkSession, path: str, crops: int) -> DataFrame:
    try:
        crop_counts = (
            read_table(spark, path)
            .groupBy("label")
            .agg(F.count("*").alias("label_rows"))
        )
        crop_counts, metrics = checkpoint_with_metrics(
            crop_counts, rows=F.sum("label_rows")
        )
    except TableNotFoundError:
        return _build_status_only_row(spark, "missing")
    except (PySparkException, Py4JJavaError, ValueError) as error:
        log.warning("cannot read %s: %s", path, str(error)[:300])
        return _build_status_only_row(spark, "error")
    if not metrics["rows"]:
        return _build_status_only_row(spark, "ok", total_rows=0)
    sort_order = [desc("label_rows"), asc_nulls_last("label")]
    top_crops = crop_counts.orderBy(*sort_order).limit(crops)
    return top_crops.select(
        row_number().over(Window.orderBy(*sort_order)).alias("place"),
        lit("ok").alias("status"),
        lit(metrics["rows"]).cast("bigint").alias("total_rows"),
        col("label").cast("string"),
        "label_rows",
    )


def _build_status_only_row(
    spark: SparkSession, status: str, total_rows: int | None = None
) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        lit(0).alias("place"),
        lit(status).alias("status"),
        lit(total_rows).cast("bigint").alias("total_rows"),
        lit(None).cast("string").alias("label"),
        lit(None).cast("bigint").alias("label_rows"),
    )


def describe_gold(spark: SparkSession, gold_dir: str) -> DataFrame:
    """Return the row count, farm count and latest date for the current version of each gold table."""
    aggregates = [
        F.count("*").alias("row_count"),
        count_distinct("farm_id").alias("farm_count"),
        F.max("date").alias("last_date"),
    ]
    tables = {name: read_table(spark, f"{gold_dir}/{name}") for name in GOLD_TABLES}
    return union_by_name(
        [
            df.agg(lit(name).alias("table_name"), *aggregates)
            for name, df in tables.items()
        ]
    )


def preview(rows: DataFrame, count: int = PREVIEW_ROWS) -> DataFrame:
    """Return up to ``count`` arbitrary rows, each with the table's total row count."""
    return rows.limit(count).select(
        rows.agg(F.count("*")).scalar().alias("total_rows"), "*"
    )


def file_sizes(rows: DataFrame) -> DataFrame:
    """Return the size and row count of each file in a stored table. Many small files mean it needs compaction."""
    file_columns = [
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_size").alias("bytes"),
    ]
    return rows.groupBy(*file_columns).agg(F.count("*").alias("row_count"))


def region_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("region").agg(F.count("*").alias("row_count"))


def status_overview(status: DataFrame) -> DataFrame:
    """Return status table row counts in three sections: ``total``, ``label_region`` and ``position``."""
    columns = ("label", "region", "lat", "lon")
    section = when(grouping("label") == 0, "label_region").otherwise("position")
    group_counts = status.groupingSets([columns[:2], columns[2:]], *columns).agg(
        section.alias("section"), F.count("*").alias("row_count")
    )
    # An empty grouping set returns no row for an empty table, so compute the total separately.
    total_count = coalesce(
        F.sum(when(col("section") == "label_region", col("row_count"))), lit(0)
    )
    total_row = group_counts.agg(
        lit("total").alias("section"), total_count.alias("row_count")
    )
    return group_counts.unionByName(total_row, allowMissingColumns=True).select(
        "section", *columns, "row_count"
    )


def reconcile(
    bronze: DataFrame,
    rejected: DataFrame,
    silver: DataFrame,
    daily: DataFrame,
    status: DataFrame,
) -> DataFrame:
    """Return each table's row count per crop, raising ``ReconciliationError`` if the counts do not reconcile.

    The bronze count must equal rejected plus silver, and each gold table must have one row per silver key.
    """

    def count_by_crop(rows: DataFrame, **aggregates: Column) -> DataFrame:
        return rows.groupBy(normalise_crop_name("label").alias("label")).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )

    row_count = F.count("*")
    is_out_of_range = col("reason") == "ph_out_of_range"
    daily_counts = silver.groupBy(*DAILY_KEY).agg(row_count.alias("rows"))
    plot_counts = daily_counts.groupBy(*PLOT_KEY).agg(
        F.sum("rows").alias("rows"), row_count.alias("days")
    )
    table_counts = [
        count_by_crop(bronze, bronze_rows=row_count),
        count_by_crop(
            rejected,
            missing_rows=count_if(~is_out_of_range),
            out_of_range_rows=count_if(is_out_of_range),
        ),
        count_by_crop(
            plot_counts,
            silver_rows=F.sum("rows"),
            silver_days=F.sum("days"),
            silver_plots=row_count,
        ),
        count_by_crop(daily, daily_rows=row_count),
        count_by_crop(status, status_rows=row_count),
    ]
    combined = union_by_name(table_counts).fillna(0)
    counts = combined.groupBy("label").agg(
        *(F.sum(name).alias(name) for name in combined.columns[1:])
    )
    is_reconciled = (
        (
            col("bronze_rows")
            == col("missing_rows") + col("out_of_range_rows") + col("silver_rows")
        )
        & (col("daily_rows") == col("silver_days"))
        & (col("status_rows") == col("silver_plots"))
    )
    counts, mismatches = checkpoint_with_metrics(
        counts,
        crops=count_if(~is_reconciled),
        example=F.min(when(~is_reconciled, to_json(struct(*counts.columns)))),
    )
    if mismatches["crops"]:
        raise ReconciliationError(
            f"the counts of {mismatches['crops']} crops do not add up, such as {mismatches['example']}"
        )
    return counts.drop("silver_days", "silver_plots")


def layer_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold from the readings, and reconcile row counts per crop across the layers."""
    bronze_path = input_path(data_dir, "farm_readings")
    lake = Lake(scratch_path(spark, "lake"))
    run_rejects(spark, bronze_path, lake.quarantine)
    run_silver(spark, bronze_path, lake.silver, area=None)
    run_gold(spark, lake.silver, lake.gold)
    paths = (bronze_path, lake.quarantine, lake.silver, lake.daily, lake.status)
    return reconcile(*(read_table(spark, path) for path in paths))


def bronze_inspect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview ten raw readings along with the total row count."""
    return preview(
        load(spark, data_dir, "farm_readings").select(
            "farm_id", "label", "temperature", "ts"
        )
    )


def gold_region_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plots per region, based on each plot's latest reading."""
    readings = clean_readings(load(spark, data_dir, "farm_readings")).select(
        *PLOT_KEY, "ts", "reading_id", "region"
    )
    return region_counts(current_status(readings))


def gold_status_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the status table's rows in total, per crop and region, and per position."""
    readings = clean_readings(load(spark, data_dir, "farm_readings")).select(
        *PLOT_KEY, "ts", "reading_id", "region", "lat", "lon"
    )
    return status_overview(checkpoint(current_status(readings)))
