"""Date expressions that are independent of the session time zone."""

from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return ``value`` as a timestamp literal without a time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def end_of_day(day: date) -> datetime:
    """Return 23:59:59 on ``day``, the logical timestamp of its nightly run."""
    return datetime.combine(day, time(23, 59, 59))


def month_year(date_col: Column | str) -> Column:
    """Format ``date_col`` as ``yyyyMM``."""
    return F.date_format(date_col, "yyyyMM")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential calendar month index for month arithmetic."""
    return F.year(date_col) * 12 + F.month(date_col)
