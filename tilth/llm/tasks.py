"""Helpers for running Python functions in Spark tasks. Arrow batches are converted in small slices to bound memory.

Integer arrays are passed as NumPy arrays, structs as dictionaries, and everything else as plain Python values.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

ROWS_PER_BATCH = 256


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows in order, as tuples, through ``func``, which yields rows matching ``schema``."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = iter(
            func(
                row
                for batch in _slice_batches(batches)
                for row in zip(*map(_to_python_values, batch.columns))
            )
        )
        while output_rows := list(islice(results, ROWS_PER_BATCH)):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(zip(*output_rows), arrow_schema, strict=True)
            ]
            yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def map_values(
    column: Column, func: Callable[[Iterator[Any]], Iterable[Any]], return_type: str
) -> Column:
    """Stream a column through ``func``, which must yield one result of ``return_type`` per input value."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        results = iter(
            func(
                value
                for batch in _slice_batches(batches)
                for value in _to_python_values(batch)
            )
        )
        while output_values := list(islice(results, ROWS_PER_BATCH)):
            yield pa.array(output_values, arrow_type)

    return arrow_udf(process_batches, spark_type)(column)


def _slice_batches(batches: Iterable) -> Iterator:
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_BATCH):
            yield batch.slice(start, ROWS_PER_BATCH)


def _to_python_values(cells: pa.Array) -> Sequence:
    if pa.types.is_list(cells.type) and pa.types.is_integer(cells.type.value_type):
        return cells.to_numpy(zero_copy_only=False)
    return cells.to_pylist()
