"""Date and time arithmetic on ``timestamp_ntz`` columns.

``date_trunc`` and ``unix_timestamp`` convert these values through the session time zone, which shifts
them around daylight saving transitions. These helpers avoid that conversion.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import date_sub, hour, lit, make_dt_interval, weekday

from tilth.functions import ColumnOrName, as_column


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return the datetime as a ``timestamp_ntz`` literal."""
    return lit(value.isoformat(" ")).cast("timestamp_ntz")


def truncate_to_day(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def truncate_to_week(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before the timestamp's date."""
    day = truncate_to_day(timestamp)
    return date_sub(day, weekday(day))


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate the timestamp to the start of the hour."""
    return truncate_to_day(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(20, 6)")
