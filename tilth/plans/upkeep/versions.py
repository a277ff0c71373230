"""Time travel queries over the published versions of a table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from tilth.columns import PLOT_KEY
from tilth.operators.joins import pack_keys
from tilth.operators.reshape import union_by_name
from tilth.plans.layers.gold import STATUS_TABLE
from tilth.plans.layers.silver import to_silver
from tilth.plans.upkeep.incremental import merge_into_status
from tilth.season import PLANNING_DAY
from tilth.sources.inputs import load
from tilth.sources.scratch import scratch_path
from tilth.sources.table import Table, Version


def read_all_versions(table: Table) -> DataFrame:
    """Union all versions of the table, adding ``version`` and ``is_current`` columns."""
    current_version = table.version().number
    snapshots = [
        table.read(version).withColumns(
            {"version": lit(version), "is_current": lit(version == current_version)}
        )
        for version in range(current_version + 1)
    ]
    return union_by_name(snapshots)


def get_schema_history(table: Table) -> DataFrame:
    """Return the position, data type and non-null count of each column in every version."""

    def profile_version(version: Version) -> DataFrame:
        column_stats = [
            struct(
                lit(version.number).alias("version"),
                lit(name).alias("column_name"),
                lit(position).alias("position"),
                lit(data_type).alias("data_type"),
                count(name).alias("filled_rows"),
            )
            for position, (name, data_type) in enumerate(
                version.columns.items(), start=1
            )
        ]
        return (
            table.read(version.number)
            .agg(array(*column_stats).alias("columns"))
            .select(inline("columns"))
        )

    return union_by_name([profile_version(version) for version in table.history()])


def compare_versions(
    table: Table,
    old_version: int,
    new_version: int,
    keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Return the keys that were ``added``, ``removed`` or ``changed`` in ``columns``, with old and new values."""
    old_snapshot, new_snapshot = (
        table.read(version).select(
            pack_keys(keys).alias("key"), struct(*columns).alias(side)
        )
        for side, version in (("old", old_version), ("new", new_version))
    )
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .otherwise("changed")
    )
    value_columns = [
        col(side)[name].alias(f"{side}_{name}")
        for name in columns
        for side in ("old", "new")
    ]
    diff = old_snapshot.join(new_snapshot, "key", "full").filter(
        ~col("old").eqNullSafe(col("new"))
    )
    return diff.select("key.*", change_type.alias("change"), *value_columns)


def status_version_diff(
    spark: SparkSession, data_dir: str, since: date = PLANNING_DAY
) -> DataFrame:
    """Publish the status as known before ``since``, then the current status, and return the plots that differ."""
    readings = load(spark, data_dir, "farm_readings")
    is_before_cutoff = col("received_at") < lit(since)
    status_table = Table(spark, scratch_path(spark, STATUS_TABLE))
    old_version = merge_into_status(
        status_table, to_silver(readings.filter(is_before_cutoff))
    )
    new_version = merge_into_status(
        status_table, to_silver(readings.filter(~is_before_cutoff))
    )
    return compare_versions(
        status_table,
        old_version.number,
        new_version.number,
        PLOT_KEY,
        ["reading_id", "ph", "temperature"],
    )
