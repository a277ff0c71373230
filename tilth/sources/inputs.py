"""Input table readers. Each table is a file or directory named ``<name>.parquet`` in the data directory.

Explicit schemas avoid a schema inference job and let streaming queries read the same directories.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

# Approximate input size of each micro-batch when a stream processes a backlog.
BYTES_PER_BATCH = 16 << 30

_MEASURES_SCHEMA = "n int, p int, k int, temperature double, humidity double, ph double, rainfall double"

SCHEMAS = {
    "farm_readings": (
        f"reading_id bigint, {_MEASURES_SCHEMA}, label string, multiplier_id bigint, farm_id string, ts timestamp_ntz,"
        " region string, lat double, lon double, received_at timestamp_ntz"
    ),
    "reading_fixes": (
        "fix_id bigint, reading_id bigint, fixed_at timestamp_ntz, fix_kind string, n int, p int, k int, ph double"
    ),
    "sample_lines": "line_id bigint, file_name string, line_no int, line_text string",
    "crop_samples": f"sample_id bigint, {_MEASURES_SCHEMA}, label string",
    "crop_ranges": (
        "label string, n_min int, p_min int, k_min int, temp_min double, temp_max double, humidity_min double,"
        " humidity_max double, ph_min double, ph_max double, rainfall_min double, rainfall_max double"
    ),
    "farms": "farm_id string, region string, lat double, lon double, updated_on date",
    "farm_forms": (
        "form_id bigint, farm_id string, region string, form_date string, lat string, lon string, remark string"
    ),
    "weather_replies": (
        "reply_id bigint, requested_at timestamp_ntz, lat double, lon double, has_key boolean, http_status int,"
        " body string"
    ),
    "view_requests": (
        "request_id bigint, requested_at timestamp_ntz, selected_date date, selected_crop string, reply_id bigint"
    ),
    "advice_requests": "request_id bigint, farm_id string, requested_at timestamp_ntz, reply_id bigint",
}


def input_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        input_path(data_dir, table_name)
    )


def build_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a stream reader that limits micro-batches by file count if given, otherwise by bytes."""
    if files_per_batch:
        return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.option("maxBytesPerTrigger", BYTES_PER_BATCH)


def load_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the table's files as a stream, oldest first, including files that arrive later."""
    reader = build_stream_reader(spark, files_per_batch).schema(SCHEMAS[table_name])
    # The file source requires a directory unless the path is a glob, so wrap the name in braces.
    return reader.parquet(input_path(data_dir, f"{{{table_name}}}"))
