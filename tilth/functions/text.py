"""Crop name normalisation, strict parsing of manually entered values, and text templates."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract,
    trim,
    when,
)

from tilth.functions import ColumnOrName, as_column

NOT_AVAILABLE = "N/A"

# Spark's casts also accept "NaN", "1e3", "7d" and "2025-6", which are errors in manually entered data.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
LEADING_DATE_PATTERN = r"\A(?!0000)([0-9]{4}-[0-9]{2}-[0-9]{2})(\z|[ T])"


def normalise_crop_name(label: ColumnOrName) -> Column:
    """Lowercase a label and trim surrounding spaces. Other whitespace and accents are preserved."""
    return trim(lower(label))


def null_if_empty(text: ColumnOrName) -> Column:
    return nullif(as_column(text), lit(""))


def is_not_blank(text: ColumnOrName) -> Column:
    """Check that the text contains a character other than a space. Never returns null."""
    return coalesce(trim(text) != "", lit(False))


def parse_number(text: ColumnOrName, data_type: str = "double") -> Column:
    """Parse plain decimal notation as ``int``, ``bigint`` or ``double``. Return null on invalid input or overflow."""
    trimmed = trim(text)
    return when(
        trimmed.rlike(DECIMAL_PATTERN if data_type == "double" else INTEGER_PATTERN),
        trimmed.try_cast(data_type),
    )


def parse_date(text: ColumnOrName) -> Column:
    """Parse a YYYY-MM-DD date, ignoring any trailing time. Return null on invalid input."""
    return regexp_extract(trim(text), LEADING_DATE_PATTERN, 1).try_cast("date")


def render(template: str, **values: Column) -> Column:
    """Fill each ``{name}`` placeholder from ``values``, falling back to the column of that name. Nulls render as N/A."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if name:
            parts.append(
                coalesce(
                    as_column(values.get(name, name)).cast("string"), lit(NOT_AVAILABLE)
                )
            )
    return concat(*parts)
