"""Default dates for the 2025 season.

Reports take "today" as an argument instead of reading the system clock, so reruns are deterministic.
"""

from datetime import date, datetime, timezone

# Start and end dates of the growing season, inclusive.
SEASON = (date(2025, 6, 2), date(2025, 7, 20))
TODAY = date(2025, 7, 15)
PLANNING_DAY = date(2025, 7, 10)

# Lookback window for a plot's recent history, in calendar days.
HISTORY_DAYS = 20


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, matching table timestamps. Used only by the CLI."""
    return datetime.now(timezone.utc).replace(tzinfo=None)
