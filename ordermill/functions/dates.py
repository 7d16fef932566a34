"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_format,
    day,
    hour,
    lit,
    make_timestamp_ntz,
    to_date,
    trunc,
)


def month_start(date: Column | str) -> Column:
    return trunc(date, "month")


def month_label(date: Column | str) -> Column:
    """Format a date as yyyy-MM. Formatting is slow, so group large tables by `month_start` and format afterwards."""
    return date_format(date, "yyyy-MM")


def parse_month_label(label: Column | str) -> Column:
    """Parse a yyyy-MM string into the first day of that month."""
    return to_date(label, "yyyy-MM")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def hour_start(ts: Column | str) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour. `date_trunc` would be affected by DST gaps in the session time zone."""
    return make_timestamp_ntz(
        F.year(ts), F.month(ts), day(ts), hour(ts), lit(0), lit(0)
    )


def subtract_months(date: dt.date, months: int) -> dt.date:
    """Subtract whole months. Days past the end of the target month roll over: 31 February becomes early March."""
    year, month = divmod(date.year * 12 + date.month - 1 - months, 12)
    return dt.date(year, month + 1, 1) + dt.timedelta(days=date.day - 1)


def today() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()
