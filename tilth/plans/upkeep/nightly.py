"""Incrementally apply a batch of new readings and lab fixes to all published tables."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from tilth.columns import DAILY_KEY, PLOT_KEY
from tilth.operators.joins import (
    estimate_size_bytes,
    lookup_join,
    selective_anti_join,
    selective_semi_join,
)
from tilth.operators.reshape import union_by_name
from tilth.plans.layers.gold import (
    DAILY_TABLE,
    STATUS_TABLE,
    current_status,
    daily_totals,
)
from tilth.plans.layers.refresh import Lake
from tilth.plans.layers.silver import Area, silver_table, to_silver
from tilth.plans.upkeep.corrections import build_corrected_readings
from tilth.session import get_broadcast_threshold
from tilth.sources.scratch import checkpoint, checkpoint_with_metrics
from tilth.sources.table import IdempotencyKey, Table, Version

READING_KEY = ["reading_id"]

# Filters out the readings that a batch recomputes.
RowFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SilverChanges:
    """A batch's changes to silver: rows ``added``, rows recomputed or deleted (``derived``), and affected ``days``."""

    added: DataFrame
    derived: DataFrame
    others: RowFilter
    days: DataFrame
    day_bytes: int


def process_nightly_batch(
    lake: Lake,
    readings: DataFrame,
    fixes: DataFrame,
    batch_key: IdempotencyKey,
    area: Area | None = None,
) -> dict[str, Version]:
    """Incrementally update silver and gold to match a full rebuild from all readings and fixes so far.

    The batch is first appended to bronze and the fix log. Any reading it references that has a fix or already
    exists in silver is then recomputed from those two tables, so a fix applies whether it arrives before or after
    its reading. The remaining readings are inserted into silver directly. Only the affected days and plots are
    shuffled and written. ``area`` must match the area that silver was built with.

    Each table commits ``batch_key`` with its changes. Replaying a batch resumes an interrupted run and is otherwise
    a no-op. An interrupted batch must be completed before the next one is submitted.

    A new batch is read and cleaned only once: later steps read the files just written to bronze and silver.
    A replayed batch cannot do this, because the latest write to those tables may no longer be its own.
    """
    spark = readings.sparkSession
    bronze = Table(spark, lake.bronze)
    fix_log = Table(spark, lake.fixes)
    silver = silver_table(spark, lake.silver)
    daily = Table(spark, lake.daily)
    status = Table(spark, lake.status)
    committed = [
        table.version().holds(batch_key) for table in (bronze, silver, daily, status)
    ]
    if not all(committed):
        is_new_batch = not any(committed)
        bronze_version = bronze.append(readings, once=batch_key)
        if is_new_batch:
            readings = bronze.written_by(bronze_version)
        fix_log.append(fixes, once=batch_key)
        existing_silver = silver.read()
        all_fixes = fix_log.read()
        known_ids = existing_silver.select(*READING_KEY).union(
            all_fixes.select(*READING_KEY)
        )
        ids_to_recompute = _find_existing_ids(readings, known_ids).union(
            fixes.select(*READING_KEY)
        )
        ids_to_recompute, metrics = checkpoint_with_metrics(
            ids_to_recompute.distinct(), bytes=estimate_size_bytes(READING_KEY)
        )
        source_dfs = (
            selective_semi_join(df, ids_to_recompute, READING_KEY, metrics["bytes"])
            for df in (bronze.read(), all_fixes)
        )
        recomputed = checkpoint(build_corrected_readings(*source_dfs, area))
        exclude_recomputed = partial(
            _exclude_readings,
            ids=checkpoint(recomputed.select(*READING_KEY).distinct()),
            id_bytes=metrics["bytes"],
        )
        # ``gone`` is null for new readings, so readers of silver can skip looking for rows that they replace.
        changes = union_by_name(
            [recomputed, to_silver(exclude_recomputed(readings), area)]
        )
        silver_version = silver.upsert(
            changes, READING_KEY, deleted="gone", once=batch_key
        )
        if is_new_batch:
            changes = silver.written_by(silver_version, deleted="gone")
        affected_days, metrics = checkpoint_with_metrics(
            changes.select(*DAILY_KEY).distinct(), bytes=estimate_size_bytes(DAILY_KEY)
        )
        silver_changes = SilverChanges(
            _drop_deleted_rows(changes),
            recomputed,
            exclude_recomputed,
            affected_days,
            metrics["bytes"],
        )
        daily.upsert(
            _compute_daily_changes(existing_silver, silver_changes),
            DAILY_KEY,
            deleted="gone",
            once=batch_key,
        )
        status.upsert(
            _compute_status_changes(status.read(), existing_silver, silver_changes),
            PLOT_KEY,
            deleted="gone",
            once=batch_key,
        )
    return {
        "silver": silver.version(),
        DAILY_TABLE: daily.version(),
        STATUS_TABLE: status.version(),
    }


def _find_existing_ids(readings: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Return the ``known_ids`` that appear in ``readings``.

    Ids are assigned on arrival, so filtering on the batch's id range skips most older files.
    """
    batch_ids = readings.select(*READING_KEY).distinct()
    reading_id = col("reading_id")
    batch_ids, metrics = checkpoint_with_metrics(
        batch_ids,
        bytes=estimate_size_bytes(READING_KEY),
        least=F.min(reading_id),
        greatest=F.max(reading_id),
    )
    in_range = (
        reading_id.between(metrics["least"], metrics["greatest"]) | reading_id.isNull()
    )
    return selective_semi_join(
        known_ids.filter(in_range), batch_ids, READING_KEY, metrics["bytes"]
    )


def _exclude_readings(rows: DataFrame, ids: DataFrame, id_bytes: int) -> DataFrame:
    if id_bytes <= get_broadcast_threshold(rows.sparkSession):
        return lookup_join(rows, broadcast(ids), READING_KEY, "left_anti")
    return selective_anti_join(rows, ids, READING_KEY)


def _compute_daily_changes(
    silver: DataFrame, silver_changes: SilverChanges
) -> DataFrame:
    unchanged = silver_changes.others(
        selective_semi_join(
            silver, silver_changes.days, DAILY_KEY, silver_changes.day_bytes
        )
    )
    keys_with_deletions = silver_changes.derived.filter("gone").select(*DAILY_KEY)
    return _with_deletions(
        daily_totals(union_by_name([unchanged, silver_changes.added])),
        keys_with_deletions,
    )


def _compute_status_changes(
    status: DataFrame, silver: DataFrame, silver_changes: SilverChanges
) -> DataFrame:
    """Compute each affected plot's latest reading from its stored status and the changed readings.

    A plot's silver history is only needed if its current status reading was deleted.
    """
    existing_status = checkpoint(
        selective_semi_join(status, silver_changes.days, PLOT_KEY)
    )
    invalidated_plots = selective_semi_join(
        existing_status, silver_changes.derived.filter("gone"), READING_KEY
    ).select(*PLOT_KEY)
    invalidated_plots, metrics = checkpoint_with_metrics(
        invalidated_plots, bytes=estimate_size_bytes(PLOT_KEY)
    )
    history, replaced = (
        selective_semi_join(df, invalidated_plots, PLOT_KEY, metrics["bytes"])
        for df in (silver, silver_changes.derived)
    )
    # The ids for just these plots are usually small enough to broadcast, which avoids a second scan of silver.
    replaced_ids, metrics = checkpoint_with_metrics(
        replaced.select(*READING_KEY).distinct(), bytes=estimate_size_bytes(READING_KEY)
    )
    unchanged = [
        silver_changes.others(existing_status),
        _exclude_readings(history, replaced_ids, metrics["bytes"]),
    ]
    return _with_deletions(
        current_status(union_by_name([*unchanged, silver_changes.added])),
        invalidated_plots,
    )


def _drop_deleted_rows(changes: DataFrame) -> DataFrame:
    return changes.filter(~col("gone").eqNullSafe(True)).drop("gone")


def _with_deletions(recomputed: DataFrame, keys_with_deletions: DataFrame) -> DataFrame:
    """Build upsert changes that delete each key in ``keys_with_deletions`` unless it has a ``recomputed`` row."""
    return union_by_name(
        [
            recomputed.withColumn("gone", lit(False)),
            keys_with_deletions.distinct().withColumn("gone", lit(True)),
        ]
    )
