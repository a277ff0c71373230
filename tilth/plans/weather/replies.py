"""Parse successful and failed weather service replies into a common schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, nullif, when

from tilth.columns import CELL_KEY
from tilth.functions.clock import truncate_to_day
from tilth.functions.geo import grid_cell_columns, is_valid_coordinate
from tilth.functions.numbers import finite_or_null
from tilth.functions.strict_json import (
    as_number,
    as_string,
    is_json_object,
    extract_number_text,
    extract_variant,
)
from tilth.functions.text import NOT_AVAILABLE
from tilth.operators.joins import broadcast_if_small, lookup_join, selective_semi_join
from tilth.operators.ranking import get_latest_per_key
from tilth.operators.reshape import with_column_evaluated_once
from tilth.sources.inputs import load
from tilth.sources.scratch import checkpoint, scratch_path
from tilth.sources.table import Table

# Call status values.
OK = "ok"
KEY_MISSING = "Key Missing"
API_ERROR = "API Error"
CONNECTION_ERROR = "Connection Error"

# JSON path of each field in the reply body.
FIELD_JSON_PATHS = {
    "temp": "$.main.temp",
    "humidity": "$.main.humidity",
    "description": "$.weather[0].description",
}
NUMERIC_FIELDS = ("temp", "humidity")
WEATHER_COLUMNS = tuple(FIELD_JSON_PATHS)
WEATHER_COLUMNS_WITH_TEXT = (*WEATHER_COLUMNS, "temp_text", "humidity_text")
REPLY_ORDER = ("requested_at", "reply_id")


def parse_replies(replies: DataFrame) -> DataFrame:
    """Replace ``body`` with the call's ``status`` and the parsed ``temp``, ``humidity`` and ``description``.

    A weather field is null if the call failed, or if the field is missing or has the wrong JSON type.
    ``temp_text`` and ``humidity_text`` preserve the service's original number formatting.
    """
    is_http_ok = col("http_status") == 200
    validated = with_column_evaluated_once(
        replies, "is_sound", is_json_object(when(is_http_ok, col("body")))
    )
    status = (
        when(col("is_sound"), OK)
        .when(~is_http_ok, API_ERROR)
        .when(col("http_status").isNull() & ~col("has_key"), KEY_MISSING)
        .otherwise(CONNECTION_ERROR)
    )
    variants = {
        name: when(col("is_sound"), extract_variant("body", path))
        for name, path in FIELD_JSON_PATHS.items()
    }
    # Each step references the previous one several times, so use separate projections to evaluate it only once.
    return (
        validated.withColumns({"status": status, **variants})
        .withColumns(
            {"description": as_string("description")}
            | {name: as_number(name) for name in NUMERIC_FIELDS}
        )
        .withColumns({name: finite_or_null(name) for name in NUMERIC_FIELDS})
        .withColumns(
            {
                f"{name}_text": extract_number_text(
                    "body", FIELD_JSON_PATHS[name], name
                )
                for name in NUMERIC_FIELDS
            }
        )
        .drop("is_sound", "body")
    )


def extract_reply_values(replies: DataFrame, *columns: str) -> DataFrame:
    """Return ``reply_id`` and the given parsed columns, deduplicated. Parsing first avoids shuffling the bodies."""
    return parse_replies(replies).select("reply_id", *columns).distinct()


def with_replies(
    df: DataFrame, requests: DataFrame, replies: DataFrame, *columns: str
) -> DataFrame:
    """Join the parsed columns on ``reply_id``. Only HTTP 200 replies referenced by ``requests`` are parsed."""
    referenced_replies = selective_semi_join(
        replies.filter(col("http_status") == 200), requests, ["reply_id"]
    )
    reply_values = extract_reply_values(referenced_replies, *columns).withColumn(
        "_spread", lit(0).cast("bigint")
    )
    # Null join keys never match, so salt them to avoid skew.
    salted = df.withColumn(
        "_spread", when(col("reply_id").isNull(), col("request_id")).otherwise(0)
    )
    return lookup_join(salted, reply_values, ["reply_id", "_spread"]).drop("_spread")


def filter_temperature_replies(replies: DataFrame) -> DataFrame:
    """Parse the replies and keep those with a temperature."""
    parsed = parse_replies(replies.filter(col("http_status") == 200))
    return with_column_evaluated_once(parsed, "temp", col("temp")).filter(
        col("temp").isNotNull()
    )


def assign_weather_cells(df: DataFrame) -> DataFrame:
    """Keep rows with valid coordinates and add their weather grid cell."""
    return df.filter(is_valid_coordinate()).withColumns(grid_cell_columns())


def with_logged_weather(places: DataFrame, replies: DataFrame) -> DataFrame:
    """Join the latest reply with a temperature for each row's grid cell. Replies for other cells are not parsed."""
    places_with_cells = checkpoint(
        places.withColumns(
            {
                name: when(is_valid_coordinate(), cell)
                for name, cell in grid_cell_columns().items()
            }
        )
    )
    observations = filter_temperature_replies(
        selective_semi_join(assign_weather_cells(replies), places_with_cells, CELL_KEY)
    ).select(*CELL_KEY, *REPLY_ORDER, *WEATHER_COLUMNS_WITH_TEXT)
    return lookup_join(
        places_with_cells,
        broadcast_if_small(get_latest_per_key(observations, CELL_KEY, REPLY_ORDER)),
        CELL_KEY,
    ).drop(*CELL_KEY, *REPLY_ORDER)


def weather_or_defaults() -> dict[str, Column]:
    """Return expressions that replace nulls in the weather columns with display defaults."""
    defaults = {"temp": 0.0, "humidity": 0.0, "description": NOT_AVAILABLE}
    return {name: coalesce(name, lit(default)) for name, default in defaults.items()}


def aggregate_daily_observations(replies: DataFrame) -> DataFrame:
    """Return the reply count and latest successful reply per cell and day, falling back to the latest failure."""
    parsed = extract_reply_values(
        assign_weather_cells(replies),
        *CELL_KEY,
        "requested_at",
        "status",
        *WEATHER_COLUMNS,
    )
    dated_replies = parsed.withColumn("obs_date", truncate_to_day("requested_at"))
    observations = get_latest_per_key(
        dated_replies,
        [*CELL_KEY, "obs_date"],
        [col("status") == OK, *REPLY_ORDER],
        replies=count("*"),
    )
    return observations.select(
        *CELL_KEY, "obs_date", "replies", "reply_id", "status", *WEATHER_COLUMNS
    )


def weather_reply_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each logged reply into one typed row. Failed calls use their status as the description."""
    parsed = extract_reply_values(
        load(spark, data_dir, "weather_replies"), "status", *WEATHER_COLUMNS
    )
    return parsed.withColumn(
        "description", coalesce(nullif("status", lit(OK)), "description")
    )


def weather_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return one weather observation per grid cell and day."""
    table = Table(spark, scratch_path(spark, "weather"))
    table.overwrite(
        aggregate_daily_observations(load(spark, data_dir, "weather_replies"))
    )
    return table.read()
