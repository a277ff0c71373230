"""Gold layer: daily statistics and the current status of every plot."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.columns import DAILY_KEY, AVG_COLUMN_BY_MEASURE, MEASURES, PLOT_KEY
from tilth.operators.cleaning import LEGACY_COLUMN_NAMES, clean_readings
from tilth.operators.joins import selective_semi_join
from tilth.operators.means import mean_aggregates, partial_aggregates
from tilth.operators.ranking import get_latest_per_key, get_order_columns
from tilth.plans.layers.silver import to_silver
from tilth.sources.inputs import load
from tilth.sources.scratch import scratch_path
from tilth.sources.table import Table, Version, read_with_idempotency_key

DAILY_TABLE = "farm_daily_stats"
STATUS_TABLE = "farm_current_status"
DAILY_MEASURES = ("temperature", "humidity", "ph", "n", "p", "k")
DAILY_METRICS = (
    *(AVG_COLUMN_BY_MEASURE[name] for name in DAILY_MEASURES),
    "lat",
    "lon",
)


def map_position() -> list[Column]:
    """Return aggregates for a group's coordinates. The maximum ``lat`` and ``lon`` may come from different readings."""
    return [F.max("lat").alias("lat"), F.max("lon").alias("lon")]


def daily_stats(silver: DataFrame, *extra: Column) -> DataFrame:
    """Compute climate and soil means, coordinates and any ``extra`` aggregates per farm, region, crop and day."""
    return silver.groupBy(*DAILY_KEY).agg(
        *mean_aggregates(DAILY_MEASURES), *map_position(), *extra
    )


def daily_totals(silver: DataFrame) -> DataFrame:
    """Build the stored daily table: ``daily_stats`` plus the sums and counts needed for incremental updates."""
    return daily_stats(silver, *partial_aggregates(DAILY_MEASURES))


def current_status(silver: DataFrame) -> DataFrame:
    """Return the latest reading for each plot, with all columns."""
    return get_latest_per_key(silver, PLOT_KEY, get_order_columns(silver))


def filter_latest_candidates(silver: DataFrame) -> DataFrame:
    """Keep the readings at each plot's latest timestamp, breaking ties on the first measure if there is no ``reading_id``.

    Spark uses a sort aggregate for the maximum of a whole row, but a hash aggregate for a numeric maximum. Rows
    generated from sample files share one timestamp per farm, so the timestamp alone would not filter any out.
    """
    order_columns = get_order_columns(silver)[
        : 1 if "reading_id" in silver.columns else 2
    ]
    *prefix_columns, last_column = order_columns
    maxima = silver.groupBy(*PLOT_KEY, *prefix_columns).agg(
        F.max(last_column).alias(last_column)
    )
    return selective_semi_join(
        silver,
        (
            get_latest_per_key(maxima, PLOT_KEY, prefix_columns)
            if prefix_columns
            else maxima
        ),
        [*PLOT_KEY, *order_columns],
    )


def status_from_history(silver: DataFrame) -> DataFrame:
    """Compute ``current_status`` for plots with many readings. Scans the input twice but sorts only the candidates."""
    return current_status(filter_latest_candidates(silver))


GOLD_TABLES = {DAILY_TABLE: daily_totals, STATUS_TABLE: status_from_history}


def publish_gold(
    spark: SparkSession, source_path: str, target_dir: str, force: bool = False
) -> Iterator[tuple[str, Version]]:
    """Publish the gold tables to ``target_dir`` sequentially, all from the same silver version.

    Tables already built from that version are skipped unless ``force`` is set, so a job
    interrupted between tables resumes where it stopped.
    """
    snapshot, source_key = read_with_idempotency_key(spark, source_path)
    silver = snapshot.withColumnsRenamed(LEGACY_COLUMN_NAMES)
    for name, transform in GOLD_TABLES.items():
        table = Table(spark, f"{target_dir}/{name}")
        idempotency_key = None if force else source_key
        version = table.current()
        if not (version and version.holds(idempotency_key)):
            version = table.overwrite(
                transform(silver), replace_schema=True, once=idempotency_key
            )
        yield name, version


def run_gold(
    spark: SparkSession, source_path: str, target_dir: str, force: bool = False
) -> dict[str, Version]:
    return dict(publish_gold(spark, source_path, target_dir, force))


def _read_gold_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    table = Table(spark, scratch_path(spark, name))
    table.overwrite(
        GOLD_TABLES[name](to_silver(load(spark, data_dir, "farm_readings"))),
        replace_schema=True,
    )
    return table.read()


def gold_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the daily means for each farm, region and crop."""
    return _read_gold_table(spark, data_dir, DAILY_TABLE).select(
        *DAILY_KEY, *DAILY_METRICS
    )


def gold_current_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the latest valid reading for each plot."""
    return _read_gold_table(spark, data_dir, STATUS_TABLE)


def latest_per_farm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid reading for each farm, regardless of crop."""
    readings = clean_readings(load(spark, data_dir, "farm_readings"))
    return get_latest_per_key(
        readings.select("farm_id", "reading_id", "label", "ts", "region", *MEASURES),
        ["farm_id"],
    )
