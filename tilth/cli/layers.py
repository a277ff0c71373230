"""CLI commands that build the bronze, silver and gold layers in batch or streaming mode."""

from argparse import Namespace
from datetime import datetime

from pyspark.sql import SparkSession

from tilth.cli.commands import CommandGroup, argument
from tilth.plans.layers.bronze import NUM_FARMS, run_bronze
from tilth.plans.layers.gold import run_gold
from tilth.plans.layers.refresh import LAYERS, Lake, refresh
from tilth.plans.layers.samples import store_lines
from tilth.plans.layers.silver import INDIA, run_rejects, run_silver
from tilth.season import utc_now
from tilth.sources.sample_files import parse_files, read_sample_files
from tilth.sources.table import IdempotencyKey, Table
from tilth.streaming.launch import STREAMS, launch_stream
from tilth.streaming.runner import StreamHome

commands = CommandGroup()

REPLICATION_ARGS = (
    argument(
        "--farms",
        f"how many farms get a copy of each sample; default: {NUM_FARMS}",
        type=int,
        default=NUM_FARMS,
    ),
    argument(
        "--run-time",
        "the time of the first farm's readings, in UTC; default: now",
        type=datetime.fromisoformat,
    ),
)


@commands.add(
    argument("source", "a CSV file, or a folder of them"),
    argument("target", "the bronze table"),
    argument("quarantine", "the table for lines that do not parse"),
    *REPLICATION_ARGS,
)
def bronze(spark: SparkSession, args: Namespace) -> None:
    """Publish the bronze table from soil sample CSV files."""
    run_time = args.run_time or utc_now()
    result = run_bronze(
        spark,
        args.source,
        args.target,
        args.quarantine,
        run_time=run_time,
        farms=args.farms,
    )
    print(
        f"bronze: {result.bronze.rows_written} rows, {result.quarantine.rows_written} lines set aside"
    )


@commands.add(
    argument("source", "a CSV file, or a folder of them"),
    argument("samples", "the typed table"),
    argument("quarantine", "the table for lines that do not parse"),
    argument(
        "--batch",
        "the name by which the files are recognised if they come again; default: their path",
    ),
)
def load(spark: SparkSession, args: Namespace) -> None:
    """Append CSV files with arbitrary headers to a typed samples table, matching columns by name."""
    parsed_df = parse_files(read_sample_files(spark, args.source), by_name=True)
    store_lines(
        parsed_df,
        Table(spark, args.samples),
        Table(spark, args.quarantine),
        IdempotencyKey(args.batch or args.source),
    )
    for status, line_count in sorted(parsed_df.groupBy("status").count().collect()):
        print(f"{status}: {line_count} lines")


@commands.add(
    argument("source", "the bronze table"),
    argument("target", "the silver table"),
    argument(
        "--reported-places",
        "keep each reading's own region and position",
        action="store_true",
    ),
    argument(
        "--quarantine", "also publish the rejected rows, at this path", metavar="PATH"
    ),
)
def silver(spark: SparkSession, args: Namespace) -> None:
    """Publish the silver table from a bronze table."""
    version = run_silver(
        spark, args.source, args.target, None if args.reported_places else INDIA
    )
    print(f"silver: {version.rows_written} rows")
    if args.quarantine:
        print(
            f"quarantine: {run_rejects(spark, args.source, args.quarantine).rows_written} rows"
        )


@commands.add(
    argument("source", "the silver table"),
    argument("folder", "the folder for the two gold tables"),
    argument("--force", "rebuild tables that are up to date", action="store_true"),
)
def gold(spark: SparkSession, args: Namespace) -> None:
    """Publish both gold tables from a silver table."""
    for name, version in run_gold(spark, args.source, args.folder, args.force).items():
        print(f"{name}: {version.rows_written} rows")


@commands.add(
    argument("root", "the folder that holds all layers"),
    argument("--samples", "the CSV files; needed for bronze", metavar="PATH"),
    argument("--layers", "default: all", nargs="+", choices=LAYERS, default=LAYERS),
    *REPLICATION_ARGS,
)
def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild all or selected layers under one root folder."""
    lake = Lake(args.root)
    run_time = args.run_time or utc_now()
    rows_written = refresh(
        spark,
        lake,
        args.layers,
        sample_files=args.samples,
        run_time=run_time,
        farms=args.farms,
    )
    for name, row_count in rows_written.items():
        print(f"{name}: {row_count} rows")


@commands.add(
    argument("name", "which stream to run", choices=STREAMS),
    argument(
        "source", "the folder of input tables or, for 'samples', that of the CSV files"
    ),
    argument("root", "the folder for the stream's progress and tables"),
    argument(
        "--every",
        "keep running, with a batch every '1 minute' or so",
        metavar="INTERVAL",
    ),
    argument(
        "--files", "how many new files a batch takes; default: 16 GB of them", type=int
    ),
)
def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming query that writes to tables under a root folder. Rerun it to resume from its checkpoint."""
    launch_stream(
        spark, args.name, args.source, StreamHome(args.root, args.every), args.files
    ).awaitTermination()
