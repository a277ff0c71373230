"""Two-way effects model: each value is a per-unit offset plus a per-period level."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from tilth.operators.joins import broadcast_if_small, lookup_join
from tilth.session import get_shuffle_partitions
from tilth.sources.scratch import checkpoint_with_metrics

MIN_ROWS_PER_TASK = 100_000


def fit_unit_offsets(
    observations: DataFrame,
    unit_keys: Sequence[str],
    period_keys: Sequence[str],
    *,
    penalty: float,
    tolerance: float,
    max_steps: int = 200,
) -> DataFrame:
    """Fit a ridge regression to ``value`` and return each unit's ``offset`` and number of ``observations``.

    Each unit must have non-null keys and at most one observation per period. The fit minimises the squared
    errors plus ``penalty`` times the squared offsets. Eliminating the period levels leaves a linear system in the
    offsets, solved by preconditioned conjugate gradients. All vectors are DataFrames; only their dot products
    are collected to the driver.

    The matrix rows sum to ``penalty`` and the off-diagonal entries are non-positive, so each offset's error
    is bounded by the maximum absolute residual divided by ``penalty``. Iteration stops once this bound is
    within ``tolerance``.
    """
    unit_keys = list(unit_keys)
    checkpointed, metrics = checkpoint_with_metrics(
        observations.select(*unit_keys, *period_keys, "value"), rows=count("*")
    )
    # Cache the observations partitioned by unit, so each iteration shuffles only one row per unit.
    num_partitions = min(
        metrics["rows"] // MIN_ROWS_PER_TASK + 1,
        get_shuffle_partitions(checkpointed.sparkSession),
    )
    by_unit = (
        checkpointed.repartition(num_partitions, *unit_keys)
        .sortWithinPartitions(*unit_keys)
        .persist()
    )
    try:
        return _solve_conjugate_gradient(
            by_unit, unit_keys, period_keys, penalty, tolerance, max_steps
        )
    finally:
        by_unit.unpersist()


def _solve_conjugate_gradient(
    observations: DataFrame,
    unit_keys: list[str],
    period_keys: Sequence[str],
    penalty: float,
    tolerance: float,
    max_steps: int,
) -> DataFrame:
    design = observations.drop("value")
    offset, residual, direction, matvec = (
        col(name) for name in ("offset", "residual", "direction", "image")
    )
    diagonal = col("observations") + penalty

    def preconditioned_dot(a: Column, b: Column) -> Column:
        return F.sum(a * b / diagonal)

    def compute_period_means(df: DataFrame) -> DataFrame:
        return broadcast_if_small(
            df.groupBy(*period_keys).agg(avg("value").alias("level"))
        )

    state = (
        lookup_join(observations, compute_period_means(observations), period_keys)
        .groupBy(*unit_keys)
        .agg(
            count("*").alias("observations"),
            F.sum(col("value") - col("level")).alias("residual"),
        )
        .withColumns({"offset": lit(0.0), "direction": residual / diagonal})
    )
    for _ in range(max_steps):
        state, metrics = checkpoint_with_metrics(
            state,
            worst=F.max(F.abs(residual)),
            energy=preconditioned_dot(residual, residual),
        )
        if (metrics["worst"] or 0.0) <= tolerance * penalty:
            return state.select(*unit_keys, "observations", "offset")

        period_means = compute_period_means(
            design.join(state.select(*unit_keys, direction.alias("value")), unit_keys)
        )
        absorbed = (
            lookup_join(design, period_means, period_keys)
            .groupBy(*unit_keys)
            .agg(F.sum("level").alias("absorbed"))
        )
        state, dot_products = checkpoint_with_metrics(
            state.join(absorbed, unit_keys)
            .withColumn("image", direction * diagonal - col("absorbed"))
            .drop("absorbed"),
            curvature=F.sum(direction * matvec),
            overlap=preconditioned_dot(residual, matvec),
            stretch=preconditioned_dot(matvec, matvec),
        )
        step_size = metrics["energy"] / dot_products["curvature"]
        next_sq_norm = (
            metrics["energy"]
            - 2 * step_size * dot_products["overlap"]
            + step_size * step_size * dot_products["stretch"]
        )
        state = state.withColumns(
            {
                "offset": offset + direction * step_size,
                "residual": residual - matvec * step_size,
            }
        )
        state = state.withColumn(
            "direction",
            residual / diagonal + direction * (next_sq_norm / metrics["energy"]),
        )
    raise ArithmeticError(f"the offsets did not settle in {max_steps} steps")
