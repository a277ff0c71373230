"""Apply lab corrections and withdrawals of readings to the silver and gold tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from tilth.columns import DAILY_KEY, NUTRIENT_COLUMNS
from tilth.functions.numbers import finite_or_null
from tilth.operators.cleaning import (
    LEGACY_COLUMN_NAMES,
    is_valid_reading,
    normalise_readings,
)
from tilth.operators.joins import lookup_join, selective_semi_join
from tilth.operators.means import partial_aggregates
from tilth.operators.ranking import get_latest_per_key
from tilth.operators.reshape import count_duplicates, explode_counts
from tilth.plans.layers.gold import (
    DAILY_MEASURES,
    DAILY_TABLE,
    daily_totals,
    map_position,
)
from tilth.plans.layers.silver import (
    Area,
    select_silver_columns,
    silver_table,
    to_silver,
)
from tilth.plans.upkeep.incremental import add_up_days
from tilth.sources.inputs import load
from tilth.sources.scratch import checkpoint, scratch_path
from tilth.sources.table import Table, Version

CORRECTABLE_COLUMNS = (*NUTRIENT_COLUMNS, "ph")


def get_latest_fixes(fixes: DataFrame) -> DataFrame:
    """Return the latest fix for each reading: its ``fix_id``, ``withdrawn`` flag and ``corrected`` values."""
    latest_fixes = get_latest_per_key(
        fixes.filter(col("fix_kind").isin("update", "delete")),
        ["reading_id"],
        ["fixed_at", "fix_id"],
    )
    return latest_fixes.select(
        "reading_id",
        "fix_id",
        (col("fix_kind") == "delete").alias("withdrawn"),
        struct(*NUTRIENT_COLUMNS, finite_or_null("ph").alias("ph")).alias("corrected"),
    )


def build_corrected_readings(
    bronze: DataFrame, fixes: DataFrame, area: Area | None = None
) -> DataFrame:
    """Convert bronze rows to silver with their latest fix applied, flagging withdrawn or invalid rows as ``gone``."""
    corrected = count_duplicates(
        bronze.withColumnsRenamed(LEGACY_COLUMN_NAMES), "copy"
    ).join(get_latest_fixes(fixes), "reading_id", "left")
    corrected = normalise_readings(
        corrected.withColumns(
            {name: coalesce(f"corrected.{name}", name) for name in CORRECTABLE_COLUMNS}
        )
    )
    flagged = corrected.withColumn(
        "gone", col("withdrawn").eqNullSafe(True) | ~is_valid_reading()
    )
    return select_silver_columns(
        explode_counts(flagged.drop("fix_id", "withdrawn", "corrected"), "copy").drop(
            "copy"
        ),
        area,
    )


def apply_fixes(
    silver: Table, bronze: DataFrame, fixes: DataFrame, area: Area | None = None
) -> Version:
    """Merge the fix log into silver. ``fixes`` must contain every fix for each reading it references.

    Corrections are applied to the bronze row, so they are idempotent and can restore a reading that cleaning
    dropped. Only readings with a fix are shuffled and written. ``area`` must match the area that silver was
    built with. If the silver table does not exist yet, it is first built from bronze.
    """
    if not silver.current():
        silver.overwrite(to_silver(bronze, area))
    changes = build_corrected_readings(
        selective_semi_join(bronze, fixes, ["reading_id"]), fixes, area
    )
    return silver.upsert(changes, ["reading_id"], deleted="gone")


def restate_days(daily: Table, silver: DataFrame, fixes: DataFrame) -> DataFrame:
    """Recompute the daily rows affected by withdrawn readings, delete those left empty, and return the changes.

    A maximum cannot be updated incrementally after a delete, so the affected rows (and only those) are
    re-aggregated from their remaining readings.
    """
    withdrawals = checkpoint(
        get_latest_fixes(fixes).filter("withdrawn").select("reading_id", "withdrawn")
    )
    affected_day_readings = selective_semi_join(
        silver, selective_semi_join(silver, withdrawals, ["reading_id"]), DAILY_KEY
    )
    # Pre-aggregate duplicates before the join.
    group_keys = [*DAILY_KEY, "reading_id"]
    partials = affected_day_readings.groupBy(*group_keys).agg(
        *partial_aggregates(DAILY_MEASURES), *map_position()
    )

    masked_columns = {
        name: when(col("withdrawn").isNull(), col(name))
        for name in partials.columns
        if name not in group_keys
    }
    masked_partials = lookup_join(partials, withdrawals, ["reading_id"]).withColumns(
        {"old_readings": col("readings"), **masked_columns}
    )
    restated_days = add_up_days(
        masked_partials, F.sum("old_readings").alias("old_readings")
    ).fillna({"readings": 0})
    changes = checkpoint(restated_days.withColumn("emptied", col("readings") == 0))
    daily.upsert(
        changes.select(*daily.version().columns, "emptied"),
        DAILY_KEY,
        deleted="emptied",
    )
    return changes.select(
        *DAILY_KEY,
        when(col("emptied"), "deleted").otherwise("updated").alias("change"),
        "old_readings",
        col("readings").alias("new_readings"),
        "avg_temp",
        "avg_ph",
        "lat",
        "lon",
    )


def silver_apply_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver, merge the lab's fixes into it, and return the resulting readings."""
    silver = silver_table(spark, scratch_path(spark, "silver"))
    fixes = load(spark, data_dir, "reading_fixes")
    apply_fixes(silver, load(spark, data_dir, "farm_readings"), fixes)
    readings = (
        silver.read()
        .select("reading_id", "farm_id", "label", "ts", *CORRECTABLE_COLUMNS)
        .dropDuplicates(["reading_id"])
    )
    return readings.join(
        get_latest_fixes(fixes).select("reading_id", "fix_id"), "reading_id", "left"
    )


def gold_daily_restate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily table, restate it without the withdrawn readings, and report the rows that changed."""
    silver = to_silver(load(spark, data_dir, "farm_readings"))
    daily = Table(spark, scratch_path(spark, DAILY_TABLE))
    daily.overwrite(daily_totals(silver))
    return restate_days(daily, silver, load(spark, data_dir, "reading_fixes"))
