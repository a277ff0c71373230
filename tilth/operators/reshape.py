"""Operators that union, explode and unpivot DataFrames."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, explode, least, lit, sequence

COPIES_PER_CHUNK = 10_000


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate it only once. Use for expensive expressions such as parsers.

    Catalyst inlines a projected expression into every filter that it pushes down, but does not inline the output
    of a generator.
    """
    return df.withColumn(name, explode(array(expr)))


def unpivot_measures(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Unpivot to one row of ``keys``, ``measure`` and ``value`` for each non-null measure."""
    as_doubles = df.select(*keys, *(col(name).cast("double") for name in measures))
    return as_doubles.unpivot(list(keys), list(measures), "measure", "value").filter(
        col("value").isNotNull()
    )


def number_duplicates(
    df: DataFrame, index_col: str, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Assign each copy of a row a zero-based index, independent of input order.

    A window function would sort all copies of a row in one task. Instead, duplicates are counted and then
    exploded in chunks that are distributed across the cluster.
    """
    return explode_counts(count_duplicates(df, index_col), index_col, chunk)


def count_duplicates(df: DataFrame, count_col: str) -> DataFrame:
    """Return each distinct row with its number of occurrences in ``count_col``."""
    return df.groupBy(*df.columns).agg(count("*").alias(count_col))


def explode_counts(
    df: DataFrame, count_col: str, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row ``count_col`` times, replacing the count with each copy's zero-based index."""
    other_cols = [column for column in df.columns if column != count_col]
    last_index = col(count_col) - 1
    chunks = df.withColumn("_first", explode(sequence(lit(0), last_index, lit(chunk))))
    indices = sequence("_first", least(col("_first") + (chunk - 1), last_index))
    return chunks.repartition(*other_cols, "_first").select(
        *other_cols, explode(indices).alias(count_col)
    )
