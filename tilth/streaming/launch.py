"""Launch a stream by name, reading files from a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tilth.sources.inputs import load, load_stream
from tilth.sources.sample_files import stream_sample_files
from tilth.streaming import hourly, layers, watch
from tilth.streaming.runner import StreamHome

# Maps each stream name to its start function and input names.
STREAMS = {
    "samples": (layers.start_sample_ingest, "sample_files"),
    "silver": (layers.start_silver, "farm_readings"),
    "daily": (layers.start_daily_stats, "farm_readings"),
    "status": (layers.start_current_status, "farm_readings"),
    "regions": (hourly.start_region_figures, "farm_readings"),
    "probe-weather": (hourly.start_probe_weather, "farm_readings", "weather_replies"),
    "weather-failures": (hourly.start_weather_failures, "weather_replies"),
    "ph-alerts": (watch.start_ph_alerts, "farm_readings", "crop_ranges"),
    "sessions": (watch.start_farm_sessions, "farm_readings"),
}


def launch_stream(
    spark: SparkSession,
    name: str,
    source_dir: str,
    home: StreamHome,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the named stream. ``source_dir`` contains the input tables or, for ``samples``, the CSV files."""

    def load_input(table_name: str) -> DataFrame:
        if table_name == "sample_files":
            return stream_sample_files(spark, source_dir, files_per_batch)
        if table_name == "crop_ranges":
            return load(spark, source_dir, table_name)
        return load_stream(spark, source_dir, table_name, files_per_batch)

    start_fn, *input_names = STREAMS[name]
    return start_fn(*map(load_input, input_names), home)
