"""Exact deduplication that handles skew when one text dominates the corpus. Runs entirely in the JVM.

Duplicates are aggregated in three stages, each grouping by both the digest and the full content:

1. Partial aggregation reduces each task's duplicates to one row before the shuffle.
2. Partial results are merged by digest and salt. Hot digests are spread over many salt buckets; others use one.
3. The per-salt results of each hot digest are merged. Unsalted texts are already final and skip this shuffle.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    length,
    lit,
    lower,
    max_by,
    octet_length,
    sha2,
    spark_partition_id,
    struct,
    translate,
    when,
)

from tilth.operators.joins import lookup_join
from tilth.sources.scratch import checkpoint_with_metrics

NUM_SALT_BUCKETS = 64
# A digest is a hot key if it covers more than 1 / HOT_KEY_DIVISOR of all rows, so fewer than this many are broadcast.
HOT_KEY_DIVISOR = 50_000

TextFunction = Callable[[Column], Column]


def fold_ascii_case(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    # For pure ASCII text, `lower` is equivalent to `translate` and many times faster.
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def sha256(content: Column) -> Column:
    return sha2(content, 256)


def find_copies(
    docs: DataFrame,
    normalise: TextFunction = fold_ascii_case,
    digest: TextFunction = sha256,
    salts: int = NUM_SALT_BUCKETS,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the content ``digest`` for every input row.

    Among texts that are equal after normalisation, the one with the largest id is kept. Null text is treated as
    empty, and null ids rank lowest. Duplicate rows are all counted and returned with the same result. Texts are
    compared in full regardless of length. Other columns are ignored whatever their names, and empty input yields
    no rows.
    """
    hashed_docs = _with_content_digest(docs, normalise, digest)
    doc_digests, hot_keys, digest_count = _count_digests(hashed_docs)
    groups = _aggregate_duplicates(hashed_docs, hot_keys, salts)
    group_summaries, metrics = checkpoint_with_metrics(
        groups.drop("content"), groups=count("*")
    )
    if metrics["groups"] == digest_count:
        # There are no hash collisions, so join on the digest alone to avoid shuffling the content.
        joined = lookup_join(doc_digests, group_summaries, ["digest"])
    else:
        joined = lookup_join(hashed_docs, groups, ["digest", "content"])
    is_kept = col("doc_id").eqNullSafe(col("keep_id"))
    return joined.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def drop_copies(
    docs: DataFrame,
    normalise: TextFunction = fold_ascii_case,
    digest: TextFunction = sha256,
    salts: int = NUM_SALT_BUCKETS,
) -> DataFrame:
    """Return the rows that ``find_copies`` keeps, with all their columns. Ties on the largest id keep only one row."""
    hashed_docs = _with_content_digest(docs, normalise, digest)
    _, hot_keys, _ = _count_digests(hashed_docs)
    max_id_row = max_by("row", struct("row.doc_id")).alias("row")
    return _aggregate_duplicates(hashed_docs, hot_keys, salts, max_id_row).select(
        "row.*"
    )


def _with_content_digest(
    docs: DataFrame, normalise: TextFunction, digest: TextFunction
) -> DataFrame:
    content = normalise(coalesce("text", lit("")))
    normalised_docs = docs.select(
        "doc_id", content.alias("content"), struct("*").alias("row")
    )
    return normalised_docs.withColumn("digest", digest(col("content")))


def _count_digests(hashed_docs: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Return each row's id and digest, the hot digests, and the distinct digest count."""
    doc_digests, row_metrics = checkpoint_with_metrics(
        hashed_docs.select("doc_id", "digest"), rows=count("*")
    )
    counts, digest_metrics = checkpoint_with_metrics(
        doc_digests.groupBy("digest").count(), digests=count("*")
    )
    hot_keys = counts.filter(
        col("count") > max(1, row_metrics["rows"] // HOT_KEY_DIVISOR)
    )
    return (
        doc_digests,
        hot_keys.select("digest", lit(True).alias("frequent")),
        digest_metrics["digests"],
    )


def _aggregate_duplicates(
    hashed_docs: DataFrame, hot_keys: DataFrame, salts: int, *extra_aggregates: Column
) -> DataFrame:
    """Return one row per distinct content, with ``keep_id``, ``group_size`` and any ``extra_aggregates``."""
    salted = hashed_docs.join(broadcast(hot_keys), "digest", "left").withColumns(
        {
            # Salt by partition id so that each task's duplicates still reduce to one row before the shuffle.
            "salt": when(col("frequent"), spark_partition_id() % salts),
            "keep_id": col("doc_id"),
            "group_size": lit(1),
        }
    )
    aggregates = (
        F.max("keep_id").alias("keep_id"),
        F.sum("group_size").alias("group_size"),
        *extra_aggregates,
    )
    per_salt = salted.groupBy("digest", "salt", "content").agg(
        *aggregates, (count("salt") > 0).alias("spread")
    )
    hot_groups = per_salt.filter("spread").groupBy("digest", "content").agg(*aggregates)
    return (
        per_salt.filter(~col("spread")).drop("salt", "spread").unionByName(hot_groups)
    )
