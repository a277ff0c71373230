"""k-means clustering that is deterministic regardless of input partitioning.

MLlib samples its initial centroids per partition, so its clusters change when files are split differently. This module
uses greedy k-means++ initialization with hash-based sampling across all rows, followed by Lloyd's algorithm.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    log,
    min_by,
    pmod,
    struct,
    xxhash64,
)

CANDIDATES_PER_CENTROID = 6


def fit_centroids(
    df: DataFrame,
    ids: Sequence[str],
    k: int,
    *,
    unsettled: float = 0.01,
    max_passes: int = 100,
) -> np.ndarray:
    """Fit centroids to the ``vector`` column for use with ``find_nearest_centroid``. ``df`` should be materialized.

    Returns fewer than ``k`` centroids only if there are fewer than ``k`` distinct vectors. Converges when the fraction
    of rows closer to another cluster's mean than to their own is at most ``unsettled``. Raises ``RuntimeError`` if it
    does not converge within ``max_passes`` iterations.
    """
    first_centroid = df.agg(min_by("vector", struct(xxhash64(*ids), *ids))).first()[0]
    if first_centroid is None:
        return np.zeros((1, 1))
    centroids, prev_centroids = (
        _seed_centroids(df, ids, np.array([first_centroid]), k),
        None,
    )
    mean_vector = array(*(avg(col("vector")[dim]) for dim in range(centroids.shape[1])))
    for _ in range(max_passes):
        is_reassigned = (
            lit(True)
            if prev_centroids is None
            else col("_cluster") != find_nearest_centroid(prev_centroids)
        )
        by_cluster = df.withColumn(
            "_cluster", find_nearest_centroid(centroids)
        ).groupBy("_cluster")
        _, means, sizes, reassigned_counts = zip(
            *sorted(
                by_cluster.agg(
                    mean_vector, count("*"), count_if(is_reassigned)
                ).collect()
            )
        )
        if prev_centroids is not None and sum(reassigned_counts) <= unsettled * sum(
            sizes
        ):
            return prev_centroids
        if len(means) == len(centroids):
            centroids, prev_centroids = np.array(means), centroids
        else:
            centroids, prev_centroids = (
                _seed_centroids(df, ids, np.array(means), len(centroids)),
                None,
            )
    raise RuntimeError(f"the clusters were still moving after {max_passes} passes")


def find_nearest_centroid(centroids: np.ndarray) -> Column:
    """Return the index of the centroid nearest to each row's ``vector``."""
    distance_exprs = map(_squared_distance, centroids)
    candidate_exprs = (
        f"struct({distance} AS cost, {index} AS number)"
        for index, distance in enumerate(distance_exprs)
    )
    return expr(f"array_min(array({', '.join(candidate_exprs)})).number")


def _seed_centroids(
    df: DataFrame, ids: Sequence[str], centroids: np.ndarray, k: int
) -> np.ndarray:
    """Add centroids with greedy k-means++: sample candidates weighted by squared distance and keep the lowest-cost one."""
    while len(centroids) < k:
        min_sq_distance = expr(
            f"array_min(array({', '.join(map(_squared_distance, centroids))}))"
        )
        eligible_df = df.withColumn("_cost", min_sq_distance).filter(col("_cost") > 0)
        # Weighted sampling: with exponential keys of rate _cost, a row's chance of having the smallest is proportional to _cost.
        hashes = (
            pmod(xxhash64(lit([len(centroids), trial]), *ids), 1 << 52)
            for trial in range(CANDIDATES_PER_CENTROID)
        )
        sampling_keys = (
            -log((row_hash + 1) / (1 << 52)) / col("_cost") for row_hash in hashes
        )
        candidates = eligible_df.agg(
            *(min_by("vector", struct(key, *ids)) for key in sampling_keys)
        ).first()
        if candidates[0] is None:
            break
        total_costs = eligible_df.agg(
            *(
                expr(f"float(sum(least(_cost, {_squared_distance(candidate)})))")
                for candidate in candidates
            )
        ).first()
        centroids = np.vstack(
            [centroids, candidates[int(np.argmin(tuple(total_costs)))]]
        )
    return centroids


def _squared_distance(centre: Sequence[float]) -> str:
    differences = (
        f"(vector[{dim}] - ({float(value)!r}D))" for dim, value in enumerate(centre)
    )
    return " + ".join(f"{difference} * {difference}" for difference in differences)
