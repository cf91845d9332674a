"""Business days: calendar dates of instants in an explicit zone.

``to_date(from_utc_timestamp(ts, tz))`` still moves with the session zone.
Converting the session's wall clock to the target zone with
``convert_timezone(current_timezone(), tz, ...)`` does not, so the day of an
instant is the same under every session setting.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def business_date(ts: Column, tz: str) -> Column:
    """The calendar date of instant ``ts`` in zone ``tz``."""
    local = F.convert_timezone(F.current_timezone(), F.lit(tz), ts.cast("timestamp_ntz"))
    return local.cast("date")


def assign_business_day(df: DataFrame, ts_col: str = "created_at", tz: str = "UTC",
                        out: str = "business_date") -> DataFrame:
    """Adds ``out``, the local calendar date of ``ts_col`` in ``tz``."""
    return df.withColumn(out, business_date(F.col(ts_col), tz))


def day_bounds(day: dt.date | str, tz: str) -> tuple[dt.datetime, dt.datetime]:
    """UTC instants of local midnight on ``day`` and on the next day.

    Daylight-saving days come out 23 or 25 hours long.
    """
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    zone = ZoneInfo(tz)
    start = dt.datetime(day.year, day.month, day.day, tzinfo=zone)
    nxt = day + dt.timedelta(days=1)
    end = dt.datetime(nxt.year, nxt.month, nxt.day, tzinfo=zone)
    return start.astimezone(dt.timezone.utc), end.astimezone(dt.timezone.utc)


def instant_range(ts: Column, start: dt.datetime, end: dt.datetime) -> Column:
    """``start <= ts < end`` as literal comparisons, which reach the Parquet scan."""
    return (ts >= F.lit(start)) & (ts < F.lit(end))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double, exact to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
