"""Helpers for building small synthetic corpora."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

SYLLABLES = "ba do fi gu ka le mo nu pa re si tu vé wo ña zu".split()
# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = "text_hash key row digest content salt count node label score keep_id kept findings leak number a.b".split()


def prose(seed: int, words: int, syllables: Sequence[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )
    return " ".join(
        word + rng.choices(["", ",", "."], [12, 1, 1])[0] for word in random_words
    )


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text) rows, with extra columns to expose name collisions."""
    return with_conflicting_columns(
        create_df(spark, rows, "doc_id bigint, text string").repartition(3)
    )


def collect_sorted(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
