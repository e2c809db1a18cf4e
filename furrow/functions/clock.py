"""UTC time arithmetic in integer microseconds.

These functions are independent of the session time zone, so hours and dates are
consistent across clusters.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def _floor_micros_sql(time_col: str, period_micros: int) -> str:
    return f"(unix_micros({time_col}) - pmod(unix_micros({time_col}), {period_micros}))"


def period_index(time_col: str, period_micros: int) -> Column:
    """Return the index of the period containing ``time_col``, counted from the Unix epoch."""
    return F.expr(f"{_floor_micros_sql(time_col, period_micros)} div {period_micros}")


def period_start(time_col: str, period_micros: int) -> Column:
    """Truncate ``time_col`` to the start of its epoch-aligned period."""
    return F.expr(f"timestamp_micros({_floor_micros_sql(time_col, period_micros)})")


def utc_date(time_col: str) -> Column:
    return F.date_from_unix_date(period_index(time_col, DAY).cast("int"))


def hour_of_day(time_col: str) -> Column:
    return F.pmod(period_index(time_col, HOUR), F.lit(24))


def utc_midnight(date: str) -> Column:
    """Return the timestamp for 00:00 UTC on an ISO date."""
    return F.lit(f"{date} 00:00:00Z").cast("timestamp")


def add_micros(timestamp: Column | str, micros: Column | int) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)
