"""Validation and cleaning rules for readings, shared by batch and streaming jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnan, when

from tilth.columns import NUTRIENT_COLUMNS
from tilth.functions.clock import truncate_to_day
from tilth.functions.numbers import finite_or_null, is_finite
from tilth.functions.text import normalise_crop_name

VALID_PH_RANGE = (0.0, 14.0)

# Measurement ranges of a working probe. Faulty probes send error values such as -40, 85, -1 or 999.
PLAUSIBLE_RANGES = {
    "temperature": (-30, 60),
    "humidity": (1, 100),
    "rainfall": (0, 900),
} | dict.fromkeys(NUTRIENT_COLUMNS, (0, 900))

# Column names that older bronze tables use.
LEGACY_COLUMN_NAMES = {"N": "n", "P": "p", "K": "k", "timestamp": "ts"}


def is_valid_reading() -> Column:
    """Check that all three nutrients are non-null and the pH is in range. Supports full predicate pushdown."""
    is_valid = col("ph").between(*VALID_PH_RANGE)
    for name in ("ph", *NUTRIENT_COLUMNS):
        is_valid &= col(name).isNotNull()
    return is_valid


def rejection_reason() -> Column:
    """Return the first validation failure for a reading, or null if it is valid."""
    reason = when(col("ph").isNull() | isnan("ph"), "missing_ph")
    for name in NUTRIENT_COLUMNS:
        reason = reason.when(col(name).isNull(), f"missing_{name}")
    return reason.when(~col("ph").between(*VALID_PH_RANGE), "ph_out_of_range")


def null_if_implausible(measure: str) -> Column:
    """Null out values outside the plausible range. For stricter jobs, as standard cleaning keeps these values."""
    return when(col(measure).between(*PLAUSIBLE_RANGES[measure]), col(measure))


def normalise_readings(readings: DataFrame) -> DataFrame:
    """Null out non-finite numbers, normalise the crop name and derive ``date`` from ``ts`` if present."""
    dtypes = dict(readings.dtypes)
    columns = {
        name: finite_or_null(name)
        for name, data_type in dtypes.items()
        if data_type == "double"
    }
    columns["label"] = normalise_crop_name("label")
    if "ts" in dtypes:
        columns["date"] = truncate_to_day("ts")
    return readings.withColumns(columns)


def clean_readings(readings: DataFrame, *required_cols: str) -> DataFrame:
    """Drop invalid readings and normalise the rest. ``required_cols`` lists extra columns that must have a value."""
    readings = readings.withColumnsRenamed(LEGACY_COLUMN_NAMES)
    dtypes = dict(readings.dtypes)
    is_valid = is_valid_reading()
    for name in required_cols:
        is_valid &= (
            is_finite(name) if dtypes[name] == "double" else col(name).isNotNull()
        )
    return normalise_readings(readings.filter(is_valid))


def get_rejected_readings(readings: DataFrame) -> DataFrame:
    """Return exactly the rows that ``clean_readings`` drops, with their original values and a ``reason`` column."""
    return (
        readings.withColumnsRenamed(LEGACY_COLUMN_NAMES)
        .filter(~is_valid_reading())
        .withColumn("reason", rejection_reason())
    )
