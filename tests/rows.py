"""Helpers for building small input tables. All test data is synthetic."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tilth.sources.inputs import SCHEMAS, input_path

NAN, INF = float("nan"), float("inf")
NOON = datetime(2025, 7, 1, 12)
CSV_HEADER = "N,P,K,temperature,humidity,ph,rainfall,label"

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def reading(reading_id: int, **values) -> dict:
    """Build a valid reading. Timestamps are derived from ``reading_id`` unless overridden."""
    ts = NOON + timedelta(minutes=reading_id)
    measures = {
        "n": 80,
        "p": 40,
        "k": 40,
        "temperature": 25.0,
        "humidity": 70.0,
        "ph": 6.5,
        "rainfall": 100.0,
    }
    location = {
        "multiplier_id": 1,
        "farm_id": "FARM_1",
        "region": "North",
        "lat": 20.1,
        "lon": 78.1,
    }
    return {
        "reading_id": reading_id,
        **measures,
        "label": "rice",
        **location,
        "ts": ts,
        "received_at": ts,
        **values,
    }


def make_reply(
    reply_id: int, body: str | None = '{"main":{"temp":21.5,"humidity":60}}', **values
) -> dict:
    defaults = {
        "requested_at": NOON,
        "lat": 20.1,
        "lon": 78.1,
        "has_key": True,
        "http_status": 200,
    }
    return {"reply_id": reply_id, **defaults, "body": body, **values}


def create_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from dicts or tuples. ``schema`` is an input table name or a flat DDL schema string."""
    fields = [field.split() for field in SCHEMAS.get(schema, schema).split(",")]
    arrow_schema = pa.schema(
        [(name, ARROW_TYPES[data_type]) for name, data_type in fields]
    )
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def append_input_file(data_dir: Path | str, table_name: str, rows: list) -> None:
    """Atomically add a Parquet file to an input table."""
    table_dir = Path(input_path(str(data_dir), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(create_arrow_table(table_name, rows), table_dir / "_landing")
    (table_dir / "_landing").rename(part_path)


def write_inputs(data_dir: Path, **tables: list) -> str:
    """Write all input tables to ``data_dir``. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        append_input_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)
