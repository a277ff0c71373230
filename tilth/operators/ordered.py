"""Order-dependent computations for keys with too many rows for one task.

A window function sorts all rows of a key in one task. These operators instead range-partition the table by
key and sort order into partitions of similar size, so a hot key spans many of them. Each partition is windowed
independently, and one summary row per key and partition carries state across the boundaries.

``order_by`` must distinguish the rows of a key, since tied rows cannot be split across partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tilth.operators.joins import lookup_join
from tilth.session import get_shuffle_partitions
from tilth.sources.scratch import checkpoint

_PARTITION_ID = "_slice"


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, WindowSpec]:
    """Return the rows tagged with their range partition ID, and a window over each key within a partition.

    Range boundaries are resampled each time the query is planned, so checkpoint any result that is read twice.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        _PARTITION_ID, spark_partition_id()
    )
    # Keep one range per task. The window's hash partitioning would assign several ranges to the same task.
    return partitioned.repartitionById(
        num_partitions, _PARTITION_ID
    ), Window.partitionBy(_PARTITION_ID, *keys).orderBy(*order_by)


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _null_safe_add(a: str, b: str) -> Column:
    return coalesce(a, lit(0)) + coalesce(b, lit(0))


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
    keep: Column | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each key, sorted by ``order_by``.

    Each column in ``sums`` produces ``<name>_before`` (0 on the first row) and the per-key total
    ``<name>_total``. Each column in ``maxima`` produces ``<name>_before`` (null on the first row).
    All rows are aggregated, but only those matching the ``keep`` predicate are stored and returned.
    """
    keep = lit(True) if keep is None else keep
    # The aggregate function for each column, and the function that merges two partial aggregates.
    agg_fns = {name: F.sum for name in sums} | {name: F.max for name in maxima}
    merge_fns = {name: _null_safe_add for name in sums} | {
        name: greatest for name in maxima
    }

    def build_window_aggs(
        window: WindowSpec, running_suffix: str, total_suffix: str
    ) -> dict[str, Column]:
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        totals = {
            f"{name}_{total_suffix}": F.sum(name).over(full_window) for name in sums
        }
        return {
            f"{name}_{running_suffix}": agg(name).over(_preceding_rows_window(window))
            for name, agg in agg_fns.items()
        } | totals

    partitioned, partition_window = _range_partition(df, keys, order_by)
    local_aggs = build_window_aggs(partition_window, "before", "total")
    is_last_row = lead(lit(True)).over(partition_window).isNull()
    windowed = checkpoint(
        partitioned.withColumns({**local_aggs, "_closes": is_last_row}).filter(
            keep | col("_closes")
        )
    )

    summaries = windowed.filter("_closes").select(
        *keys,
        _PARTITION_ID,
        *(
            merge(f"{name}_before", name).alias(name)
            for name, merge in merge_fns.items()
        ),
    )
    key_window = Window.partitionBy(*keys)
    carry_aggs = build_window_aggs(
        key_window.orderBy(_PARTITION_ID), "carried", "overall"
    )
    carry_state = summaries.withColumns(
        {**carry_aggs, "_slices": count("*").over(key_window)}
    ).filter(col("_slices") > 1)

    # Only a partition's first and last keys can span partitions, so the broadcast has at most two rows per partition.
    joined = lookup_join(
        windowed.filter(keep),
        broadcast(carry_state.select(*keys, _PARTITION_ID, *carry_aggs)),
        [*keys, _PARTITION_ID],
    )
    running_cols = {
        f"{name}_before": merge(f"{name}_before", f"{name}_carried")
        for name, merge in merge_fns.items()
    }
    total_cols = {
        f"{name}_total": coalesce(f"{name}_overall", f"{name}_total") for name in sums
    }
    return joined.withColumns(running_cols | total_cols).select(
        *df.columns, *local_aggs
    )


def aggregate_as_of(
    queries: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    *,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """For each query row, add the sums and maxima of its key's events up to and including its ``time_col``.

    The inputs are unioned into one timeline, so the cost grows with the sum of their sizes rather than the product.
    """
    agg_cols = [*sums, *maxima]
    timeline = queries.withColumn("_is_probe", lit(True)).unionByName(
        events.select(*keys, time_col, *agg_cols, lit(False).alias("_is_probe")),
        allowMissingColumns=True,
    )
    # Salt with a row hash to avoid skew when many rows share a timestamp, e.g. from a stuck clock.
    timeline = timeline.withColumn("_spread", F.hash(*timeline.columns))
    aggregated = add_running_aggregates(
        timeline,
        keys,
        [time_col, "_is_probe", "_spread"],
        sums=sums,
        maxima=maxima,
        keep=col("_is_probe"),
    )
    return aggregated.select(
        *queries.columns, *(col(f"{name}_before").alias(name) for name in agg_cols)
    )


def find_constant_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
    min_length: int,
) -> DataFrame:
    """Find runs of at least ``min_length`` consecutive rows per key with identical ``value_cols``.

    Returns the keys, the values, ``length``, and ``first`` and ``last`` as structs of the ``order_by`` columns.
    """
    # Only runs at a partition boundary can continue in another partition. Put them in one group per key for merging.
    runs = _find_partition_runs(df, keys, order_by, value_cols, min_length)
    runs = runs.withColumn(
        _PARTITION_ID, when(~(col("_opens") | col("_closes")), col(_PARTITION_ID))
    )
    run_window = Window.partitionBy(*keys, _PARTITION_ID).orderBy("first")
    value = struct(*value_cols)
    flagged = runs.withColumn(
        "_continues", col("_opens") & value.eqNullSafe(lag(value).over(run_window))
    )
    return (
        flagged.withColumn("_run", count_if(~col("_continues")).over(run_window))
        .groupBy(*keys, _PARTITION_ID, "_run", *value_cols)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("length").alias("length"),
        )
        .filter(col("length") >= min_length)
        .drop(_PARTITION_ID, "_run")
    )


def _find_partition_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
    min_length: int,
) -> DataFrame:
    """Find the runs in each partition that reach ``min_length`` or are the first or last for their key in it."""
    partitioned, partition_window = _range_partition(df, keys, order_by)
    value = struct(*value_cols)
    flagged = partitioned.withColumns(
        {
            "_number": row_number().over(partition_window).cast("bigint"),
            "_starts": ~value.eqNullSafe(lag(value).over(partition_window)),
            "_next": lead(value).over(partition_window),
        }
    )
    is_run_start = col("_starts")
    is_run_end = ~value.eqNullSafe(col("_next"))
    is_first_row = col("_number") == 1
    is_last_row = col("_next").isNull()

    # A run is defined by its first and last row. Most runs are a single row, so filter those out early.
    is_droppable = (
        is_run_start & is_run_end & ~is_first_row & ~is_last_row & lit(min_length > 1)
    )
    boundaries = flagged.filter((is_run_start | is_run_end) & ~is_droppable)
    current_row = struct(
        struct(*order_by).alias("position"), "_number", is_last_row.alias("_closes")
    )
    runs = (
        boundaries.withColumn(
            "_end",
            when(is_run_end, current_row).otherwise(
                lead(current_row).over(partition_window)
            ),
        )
        .filter(is_run_start)
        .select(
            *keys,
            _PARTITION_ID,
            *value_cols,
            struct(*order_by).alias("first"),
            col("_end.position").alias("last"),
            (col("_end._number") - col("_number") + 1).alias("length"),
            is_first_row.alias("_opens"),
            "_end._closes",
        )
    )
    return runs.filter(col("_opens") | col("_closes") | (col("length") >= min_length))
