"""Run the bronze, silver and gold jobs in order under one root directory."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import SparkSession

from tilth.plans.layers.bronze import NUM_FARMS, run_bronze
from tilth.plans.layers.gold import DAILY_TABLE, STATUS_TABLE, run_gold
from tilth.plans.layers.silver import run_silver

LAYERS = ("bronze", "silver", "gold")


@dataclass(frozen=True)
class Lake:
    """Table paths under the data lake root."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def fixes(self) -> str:
        return f"{self.root}/fixes"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    @property
    def daily(self) -> str:
        return f"{self.gold}/{DAILY_TABLE}"

    @property
    def status(self) -> str:
        return f"{self.gold}/{STATUS_TABLE}"


def refresh(
    spark: SparkSession,
    lake: Lake,
    layers: Collection[str] = LAYERS,
    *,
    sample_files: str | None = None,
    run_time: datetime | None = None,
    farms: int = NUM_FARMS,
) -> dict[str, int]:
    """Rebuild each selected layer from its stored upstream data and return the number of rows written per table.

    Writes are atomic and the jobs are deterministic, so rerunning after a failure produces the same tables.
    """
    if unknown := set(layers) - set(LAYERS):
        raise ValueError(f"unknown layers: {sorted(unknown)}")
    versions = {}
    if "bronze" in layers:
        if sample_files is None or run_time is None:
            raise ValueError("the bronze layer needs sample files and a run time")
        versions |= vars(
            run_bronze(
                spark,
                sample_files,
                lake.bronze,
                lake.quarantine,
                run_time=run_time,
                farms=farms,
            )
        )
    if "silver" in layers:
        versions["silver"] = run_silver(spark, lake.bronze, lake.silver)
    if "gold" in layers:
        versions |= run_gold(spark, lake.silver, lake.gold)
    return {name: version.rows_written for name, version in versions.items()}
