"""Null-safe, skew-tolerant many-to-one joins.

The join keys are packed into one struct, which is dropped after the join. This makes the comparison null-safe
and gives the join a dedicated exchange on both sides, with no downstream step relying on its partitioning.
Adaptive query execution (AQE) only splits skewed partitions for joins of that shape; joining directly to an
aggregate on the same keys leaves the hot key in one task.

Spark only discovers that a computed table is small after it has also shuffled the large side. Passing the
table through ``broadcast_if_small`` measures it up front and avoids that shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from tilth.session import get_broadcast_threshold
from tilth.sources.scratch import checkpoint_with_metrics

_KEY = "_join_key"
# Maximum number of (word index, bitmask) rows in a Bloom filter, regardless of the number of keys.
BLOOM_FILTER_WORDS = 1 << 20


def pack_keys(keys: Sequence[str]) -> Column:
    """Pack the key columns into a single non-null struct."""
    return struct(*keys)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    provided: Column | None = None
) -> DataFrame:
    """Add the non-key columns of ``lookup`` with a null-safe join. ``provided`` is an optional extra join condition."""
    join_key = pack_keys(keys)
    keys_match = join_key == col(_KEY)
    right = lookup.withColumn(_KEY, join_key).drop(*keys)
    return df.join(
        right, keys_match if provided is None else keys_match & provided, how
    ).drop(_KEY)


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys occur in ``other``."""
    return lookup_join(df, other.select(*keys).distinct(), keys, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys do not occur in ``other``."""
    return lookup_join(df, other.select(*keys).distinct(), keys, "left_anti")


def selective_semi_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], key_bytes: int | None = None
) -> DataFrame:
    """Select a small fraction of a large table like ``semi_join``, without shuffling the remaining rows.

    If the keys are too large to broadcast, a Bloom filter prefilters the rows before the join. The keys are first
    checkpointed and measured, unless the caller has already done so for distinct keys and passes ``key_bytes``.
    """
    other = _align_key_types(other, df, keys)
    if key_bytes is None:
        other, metrics = checkpoint_with_metrics(
            other.distinct(), bytes=estimate_size_bytes(keys)
        )
        key_bytes = metrics["bytes"]
    if key_bytes <= get_broadcast_threshold(df.sparkSession):
        return lookup_join(df, broadcast(other), keys, "left_semi")
    return lookup_join(
        _apply_bloom_filter(df, other, keys, "left_semi"), other, keys, "left_semi"
    )


def selective_anti_join(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    *,
    provided: Column | None = None
) -> DataFrame:
    """Remove a small fraction of a large table with an anti-join, without shuffling the remaining rows.

    Scans ``df`` twice: rows ruled out by a Bloom filter bypass the join, and only possible matches are joined.
    """
    filter_keys = _align_key_types(other, df, keys)
    unmatched, possible_matches = (
        _apply_bloom_filter(df, filter_keys, keys, how)
        for how in ("left_anti", "left_semi")
    )
    return unmatched.union(
        lookup_join(possible_matches, other, keys, "left_anti", provided=provided)
    )


def split_by_bloom_filter(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose keys are definitely not in ``other`` and possible matches.

    Rows with the same keys go to the same output. The broadcast Bloom filter has a bounded size.
    """
    filter_keys = _align_key_types(other, df, keys)
    return _apply_bloom_filter(df, filter_keys, keys, "left_anti"), _apply_bloom_filter(
        df, filter_keys, keys, "left_semi"
    )


def _align_key_types(
    df: DataFrame, reference: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Select the key columns cast to their types in ``reference``, because hashes depend on the data type."""
    return df.select(
        *(col(name).cast(reference.schema[name].dataType) for name in keys)
    )


def _apply_bloom_filter(
    df: DataFrame, filter_keys: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Return the rows whose keys may be in ``filter_keys`` (semi-join) or definitely are not (anti-join)."""
    key_hash = xxhash64(*keys)
    one = lit(1).cast("bigint")
    word_index = pmod(key_hash, BLOOM_FILTER_WORDS)
    bit_a, bit_b = (
        call_function("shiftleft", one, (shiftright(key_hash, shift) % 64).cast("int"))
        for shift in (32, 40)
    )
    mask = bit_a.bitwiseOR(bit_b)
    bloom_filter = broadcast(
        filter_keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    return df.join(
        bloom_filter,
        (word_index == col("_word")) & (mask.bitwiseAND(col("_bits")) == mask),
        how,
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and add a broadcast hint if its measured size is within the session's threshold.

    Larger tables get no hint and fall back to a shuffle join in which skewed partitions are split.
    """
    checkpointed, metrics = checkpoint_with_metrics(
        df, bytes=estimate_size_bytes(df.columns)
    )
    return (
        broadcast(checkpointed)
        if metrics["bytes"] <= get_broadcast_threshold(df.sparkSession)
        else checkpointed
    )


def estimate_size_bytes(columns: Sequence[str]) -> Column:
    """Return an aggregate that estimates the in-memory size of the columns when broadcast."""
    # A row's JSON length, including field names, approximates its in-memory size regardless of data types.
    return coalesce(
        F.sum(octet_length(to_json(struct(*columns), {"ignoreNullFields": "false"}))),
        lit(0),
    )
