"""Bronze layer: soil samples replicated across farms, with added noise and timestamps."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    lit,
    make_dt_interval,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from tilth.functions.clock import timestamp_ntz_literal
from tilth.functions.noise import uniform_noise
from tilth.functions.numbers import fast_round_two_decimals
from tilth.operators.reshape import number_duplicates
from tilth.sources.sample_files import (
    SAMPLE_SCHEMA,
    bad_lines,
    good_lines,
    parse_files,
    read_sample_files,
)
from tilth.sources.table import Partitioning, Table, Version, read_table

NUM_FARMS = 500
FARM_PREFIX = "FARM_"
# Maximum absolute noise per measure, in degrees Celsius and percentage points of relative humidity.
NOISE_SCALES = {"temperature": 1.0, "humidity": 2.5}

ROWS_PER_TASK = 4_000_000


@dataclass(frozen=True)
class BronzeRun:
    bronze: Version
    quarantine: Version


def replicate_across_farms(
    samples: DataFrame, farms: int, run_time: datetime, num_partitions: int
) -> DataFrame:
    """Return one row per sample and farm. Farm ``i`` is timestamped ``i`` minutes before ``run_time``.

    Noise is seeded by a sample's values and duplicate index, so it is independent of the source file and line.
    Samples are range-partitioned by crop and hash before the explode, so the expanded data is never shuffled,
    a rare crop is written to one file and a skewed crop is spread across many tasks.
    """
    if farms < 1:
        raise ValueError("there must be at least one farm")
    numbered = number_duplicates(samples.select(*SAMPLE_SCHEMA), "repeat")
    # Hash the JSON representation so that samples with nulls in different columns do not collide.
    hashed = numbered.withColumn("sample", xxhash64(to_json(struct("*"))))
    farm_index = col("multiplier_id")
    replicated = hashed.repartitionByRange(
        num_partitions, "label", "sample"
    ).withColumn(
        "multiplier_id", explode(sequence(lit(0), lit(farms - 1).cast("bigint")))
    )
    noisy_columns = {
        name: fast_round_two_decimals(
            col(name) + uniform_noise(scale, name, "sample", farm_index)
        )
        for name, scale in NOISE_SCALES.items()
    }
    return replicated.withColumns(noisy_columns).select(
        *SAMPLE_SCHEMA,
        farm_index,
        concat(lit(FARM_PREFIX), farm_index).alias("farm_id"),
        (timestamp_ntz_literal(run_time) - make_dt_interval(mins=farm_index)).alias(
            "ts"
        ),
    )


def run_bronze(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    quarantine_path: str,
    *,
    run_time: datetime,
    farms: int = NUM_FARMS,
) -> BronzeRun:
    """Publish the bronze table, partitioned by crop, from the CSV files at ``source_path``.

    Malformed lines are written to ``quarantine_path``. A bronze table with a different schema is not overwritten.
    """
    observation = Observation()
    parsed = parse_files(
        read_sample_files(spark, source_path).observe(
            observation, count("*").alias("count")
        )
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(observation.get["count"] * farms / ROWS_PER_TASK),
    )
    table = Table(spark, target_path, Partitioning("label", rebalance=False))
    return BronzeRun(
        bronze=table.overwrite(
            replicate_across_farms(good_lines(parsed), farms, run_time, num_partitions)
        ),
        quarantine=Table(spark, quarantine_path).overwrite(bad_lines(parsed)),
    )


def reload_crops(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    labels: Sequence[str | None],
) -> Version:
    """Overwrite the bronze partitions that exactly match ``labels`` with rows from the table at ``source_path``.

    The overwrite is atomic and leaves all other partitions unchanged.
    """
    return Table(spark, target_path).replace_partitions(
        read_table(spark, source_path, only={"label": labels}), labels
    )
