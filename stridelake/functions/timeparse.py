"""Date and time expressions over wall-time timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO date-time with optional fraction and optional trailing Z.
ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z?$"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def iso_wall_time(x) -> Column:
    """Parse 'YYYY-MM-DDTHH:MM:SS[.fff][Z]' as a wall-time timestamp; anything else is null.

    Impossible dates such as month 13 are null as well.
    """
    c = _c(x)
    return F.when(c.rlike(ISO_PATTERN),
                  F.regexp_replace(c, "Z$", "").try_cast("timestamp_ntz"))


def monday_of(ts) -> Column:
    """The Monday on or before the timestamp's calendar date."""
    return F.trunc(F.to_date(_c(ts)), "week")


def run_time(start_local="start_date_local", start_utc="start_date") -> Column:
    """A run's time: its local start, else its UTC start."""
    return F.coalesce(_c(start_local), _c(start_utc))
