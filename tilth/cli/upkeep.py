"""Maintenance commands that update published tables in place and manage their versions and files."""

from argparse import Namespace

from pyspark.sql import SparkSession

from tilth.cli.commands import OUTPUT_ARGS, CommandGroup, argument, publish_or_show
from tilth.plans.layers.bronze import reload_crops
from tilth.plans.layers.refresh import Lake
from tilth.plans.layers.silver import INDIA, silver_table, to_silver
from tilth.plans.upkeep.corrections import apply_fixes, restate_days
from tilth.plans.upkeep.incremental import (
    daily_table,
    merge_into_daily,
    merge_into_status,
)
from tilth.plans.upkeep.nightly import process_nightly_batch
from tilth.plans.upkeep.registry import apply_forms
from tilth.plans.upkeep.versions import compare_versions
from tilth.sources.export import Export
from tilth.sources.table import IdempotencyKey, Table, read_table

commands = CommandGroup()

TABLE_ARG = argument("table", "the table's path")
ASSIGNED_PLACES_ARG = argument(
    "--assigned-places",
    "silver was built without --reported-places",
    action="store_const",
    const=INDIA,
    dest="area",
)


@commands.add(
    argument("source", "Parquet files, a CSV file or a table"),
    TABLE_ARG,
    argument(
        "--replace-schema",
        "allow other columns than the table has",
        action="store_true",
    ),
)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a table with the source data, creating a new version."""
    version = Table(spark, args.table).overwrite(
        read_table(spark, args.source), replace_schema=args.replace_schema
    )
    print(f"version {version.number}: {version.rows_written} rows")


@commands.add(
    argument("source", "the table that holds the new rows"),
    argument("target", "the bronze table"),
    argument("crops", "the labels to reload, exactly as they are stored", nargs="+"),
)
def reload(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the selected crops in a bronze table, leaving the others unchanged."""
    version = reload_crops(spark, args.source, args.target, args.crops)
    print(f"bronze: {version.rows_written} rows reloaded")


@commands.add(
    argument("readings", "the batch of raw readings"),
    argument("daily", "the daily table"),
    argument("status", "the status table"),
    argument("--batch", "the name by which the batch is recognised; default: its path"),
    argument("--silver", "also append the batch to this silver table", metavar="PATH"),
    ASSIGNED_PLACES_ARG,
)
def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of readings into the daily and status tables. Idempotent per batch."""
    readings_df = to_silver(read_table(spark, args.readings), args.area)
    batch_key = IdempotencyKey(args.batch or args.readings)
    if args.silver:
        silver_table(spark, args.silver).append(readings_df, once=batch_key)
    daily_version = merge_into_daily(
        daily_table(spark, args.daily), readings_df, batch_key
    )
    status_version = merge_into_status(
        Table(spark, args.status), readings_df, batch_key
    )
    print(
        f"daily table: version {daily_version.number}, status table: version {status_version.number}"
    )


@commands.add(
    argument("fixes", "the log of lab fixes"),
    argument("readings", "the raw readings that they refer to"),
    argument("silver", "the silver table; it is built first if it does not exist"),
    ASSIGNED_PLACES_ARG,
)
def correct(spark: SparkSession, args: Namespace) -> None:
    """Merge lab corrections and withdrawals into a silver table."""
    readings_df = read_table(spark, args.readings)
    fixes_df = read_table(spark, args.fixes)
    print(
        f"silver: version {apply_fixes(silver_table(spark, args.silver), readings_df, fixes_df, args.area).number}"
    )


@commands.add(
    argument("fixes", "the log of lab fixes"),
    argument("readings", "the readings that the daily table was built from"),
    argument("daily", "the daily table"),
    ASSIGNED_PLACES_ARG,
    *OUTPUT_ARGS,
)
def restate(spark: SparkSession, args: Namespace) -> None:
    """Restate a daily table to exclude withdrawn readings, and report the changed rows."""
    readings_df = to_silver(read_table(spark, args.readings), args.area)
    fixes_df = read_table(spark, args.fixes)
    publish_or_show(restate_days(Table(spark, args.daily), readings_df, fixes_df), args)


@commands.add(
    argument("root", "the folder that holds bronze, silver and gold"),
    argument("readings", "the batch of new raw readings"),
    argument("fixes", "the batch of new lab fixes"),
    argument(
        "--batch", "the name by which the batch is recognised; default: its two paths"
    ),
    ASSIGNED_PLACES_ARG,
)
def nightly(spark: SparkSession, args: Namespace) -> None:
    """Process a batch of readings and fixes through all layers. Idempotent per batch."""
    readings_df = read_table(spark, args.readings)
    fixes_df = read_table(spark, args.fixes)
    batch_key = IdempotencyKey(args.batch or f"{args.readings} {args.fixes}")
    for name, version in process_nightly_batch(
        Lake(args.root), readings_df, fixes_df, batch_key, args.area
    ).items():
        print(f"{name}: version {version.number}")


@commands.add(
    argument("forms", "the hand-filled forms"),
    argument("registry", "the registry table; see 'publish'"),
    argument("quarantine", "the table for forms that cannot be accepted"),
    *OUTPUT_ARGS,
)
def register(spark: SparkSession, args: Namespace) -> None:
    """Apply forms to the farm registry, and report the changed records."""
    registry = Table(spark, args.registry)
    quarantine = Table(spark, args.quarantine)
    publish_or_show(
        apply_forms(registry, read_table(spark, args.forms), quarantine), args
    )


@commands.add(
    TABLE_ARG,
    argument("target", "a new folder for the files"),
    argument("--version", "default: the current one", type=int),
    argument(
        "--format",
        "any format that Spark can write; default: parquet",
        default="parquet",
    ),
)
def export(spark: SparkSession, args: Namespace) -> None:
    """Export a table version as plain data files for other tools."""
    Export(args.target, args.format).write(Table(spark, args.table), args.version)


@commands.add(TABLE_ARG)
def history(spark: SparkSession, args: Namespace) -> None:
    """List the versions of a table."""
    for version in Table(spark, args.table).history():
        print(
            version.number,
            version.published_at,
            f"{version.rows_written} rows written",
            version.schema,
            sep="\t",
        )


@commands.add(
    TABLE_ARG,
    argument("old", "the earlier version", type=int),
    argument("new", "the later version", type=int),
    argument("--keys", "the columns that identify a row", nargs="+", required=True),
    argument("--columns", "the columns to compare", nargs="+", required=True),
    *OUTPUT_ARGS,
)
def diff(spark: SparkSession, args: Namespace) -> None:
    """Show the rows that differ between two versions of a table."""
    publish_or_show(
        compare_versions(
            Table(spark, args.table), args.old, args.new, args.keys, args.columns
        ),
        args,
    )


@commands.add(TABLE_ARG)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table into fewer files. Stop any streaming writers first."""
    version = Table(spark, args.table).compact()
    print(f"version {version.number}: {version.rows_written} rows")


@commands.add(
    TABLE_ARG,
    argument(
        "--keep", "how many versions stay readable; default: 10", type=int, default=10
    ),
)
def unused(spark: SparkSession, args: Namespace) -> None:
    """List the directories referenced only by old table versions. Nothing is deleted."""
    for folder in Table(spark, args.table).unused_folders(args.keep):
        print(folder)
