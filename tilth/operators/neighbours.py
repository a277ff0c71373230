"""Approximate nearest neighbour join between two large tables, using shifted Z-order curves.

Nearby points are usually close on a Z-order curve, and those that one curve separates are close on
another (Zhang, Li and Jestes, 2012). Each query is compared with a fixed number of adjacent candidates
on every curve, so the cost is linear in the size of both tables, regardless of point density.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    lit,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from tilth.operators.joins import lookup_join
from tilth.operators.ordered import add_running_aggregates
from tilth.operators.ranking import get_top_n_per_key
from tilth.sources.scratch import checkpoint

NUM_CURVES = 6
BLOCK_SIZE = 512
# Z-scores are quantised in steps of 1/512, so 16 bits cover ±64.
STEPS_PER_UNIT = 512


def find_nearest_neighbours(
    queries: DataFrame,
    query_keys: Sequence[str],
    candidates: DataFrame,
    candidate_id: str,
    k: int,
    *,
    curves: int = NUM_CURVES,
    block: int = BLOCK_SIZE,
) -> DataFrame:
    """Return the approximate ``k`` nearest candidates per query, with their exact ``distance`` and rank (``place``).

    Both inputs need a ``vector`` column of z-scores. More ``curves`` or a larger ``block`` improve recall.
    The search is exact when there are at most ``block`` candidates.
    """
    if k > block // 2:
        raise ValueError(
            f"blocks of {block} candidates are too small to find {k} neighbours"
        )
    points = queries.select(struct(*query_keys).alias("query"), "vector").unionByName(
        candidates.select(col(candidate_id).alias("candidate"), "vector"),
        allowMissingColumns=True,
    )
    encoded = checkpoint(
        points.hint("rebalance").withColumn("places", _z_order_values("vector", curves))
    )
    curve_points = encoded.select(
        *points.columns, posexplode("places").alias("curve", "z")
    ).withColumns(
        {
            "spread": F.hash("query", "candidate"),
            "queries": col("candidate").isNull().cast("int"),
            "candidates": col("candidate").isNotNull().cast("int"),
        }
    )
    ranked = add_running_aggregates(
        curve_points, ["curve"], ["z", "spread"], sums=["queries", "candidates"]
    )

    candidate_blocks = (
        ranked.filter(col("candidates") == 1)
        .groupBy("curve", floor(col("candidates_before") / block).alias("block"))
        .agg(sort_array(collect_list(struct("candidate", "vector"))).alias("offered"))
    )
    # Assign each query to its two nearest candidate blocks, grouping queries into blocks of the same maximum size.
    first_block = greatest(floor(col("candidates_before") / block - 0.5), lit(0))
    query_blocks = (
        ranked.filter(col("queries") == 1)
        .withColumn("block", explode(array(first_block, first_block + 1)))
        .groupBy("curve", "block", floor(col("queries_before") / block))
        .agg(collect_list(struct("query", "vector")).alias("asking"))
    )
    block_pairs = lookup_join(
        query_blocks, candidate_blocks, ["curve", "block"], "inner"
    ).select("asking", "offered")
    schema = StructType([points.schema["query"], points.schema["candidate"]]).add(
        "distance", "double"
    )
    neighbours = (
        block_pairs.mapInArrow(_make_top_k_mapper(k), schema)
        .repartition("query")
        .distinct()
    )
    return get_top_n_per_key(
        neighbours, ["query"], ["distance", "candidate"], k
    ).select("query.*", "place", col("candidate").alias(candidate_id), "distance")


def _z_order_values(vector_col: str, curves: int) -> Column:
    """Compute one Z-order value per curve by applying the curve's shift and interleaving the coordinate bits."""

    @arrow_udf("array<binary>")
    def encode_z_order(vectors: pa.Array) -> pa.Array:
        scores = vectors.flatten().to_numpy().reshape(len(vectors), 1, -1)
        shifts = np.random.default_rng(0).uniform(-8, 8, (curves, scores.shape[2]))
        quantised = np.clip(
            (scores + shifts) * STEPS_PER_UNIT + 2**15, 0, 2**16 - 1
        ).astype(">u2")
        bits = np.unpackbits(quantised[..., None].view(np.uint8), axis=3)
        keys = np.packbits(
            bits.swapaxes(2, 3).reshape(len(vectors) * curves, -1), axis=1
        )
        z_values = pa.Array.from_buffers(
            pa.binary(keys.shape[1]), len(keys), [None, pa.py_buffer(keys)]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * curves, z_values.cast(pa.binary())
        )

    return encode_z_order(vector_col)


def _make_top_k_mapper(k: int):
    """Build a ``mapInArrow`` function that finds each query's ``k`` nearest candidates within a pair of blocks."""

    def unpack_block(block: pa.ListScalar) -> tuple[pa.Array, np.ndarray]:
        ids, vectors = block.values.flatten()
        return ids, vectors.flatten().to_numpy().reshape(len(ids), -1)

    def find_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_block, candidate_block in zip(*batch.columns, strict=True):
                (query_ids, query_vecs), (candidate_ids, candidate_vecs) = unpack_block(
                    query_block
                ), unpack_block(candidate_block)
                # Rank by |c|² / 2 - q·c, since the query's norm is the same for every candidate.
                costs = (candidate_vecs * candidate_vecs).sum(
                    axis=1
                ) / 2 - query_vecs @ candidate_vecs.T
                num_neighbours = min(k, len(candidate_ids))
                cols = np.argpartition(costs, num_neighbours - 1, axis=1)[
                    :, :num_neighbours
                ].ravel()
                rows = np.arange(len(query_ids)).repeat(num_neighbours)
                yield pa.record_batch(
                    [
                        query_ids.take(rows),
                        candidate_ids.take(cols),
                        np.linalg.norm(query_vecs[rows] - candidate_vecs[cols], axis=1),
                    ],
                    names=["query", "candidate", "distance"],
                )

    return find_top_k
