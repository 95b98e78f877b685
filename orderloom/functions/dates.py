"""Date arithmetic on timezone-naive timestamps. Results are independent of the session time zone."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_datetime(moment: date) -> datetime:
    """Convert a date to a datetime at midnight. Datetimes are returned unchanged."""
    return moment if isinstance(moment, datetime) else datetime.combine(moment, time())


def timestamp_ntz_literal(moment: date) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would interpret a datetime in the local time zone."""
    return F.lit(as_datetime(moment).isoformat(" ")).cast("timestamp_ntz")


def day_of(column: str) -> Column:
    return F.col(column).cast("date")


def month_of(column: str) -> Column:
    """Truncate to the first day of the month. ``date_trunc`` would convert through the session time zone."""
    return F.trunc(day_of(column), "month")


def seconds(count: Column | int) -> Column:
    """Return an interval of ``count`` seconds, to add to a timestamp or compare with a timestamp difference."""
    return F.lit(count) * F.expr("INTERVAL 1 SECOND")


def explode_date_range(first_day: date, last_day: date) -> Column:
    """Explode each row into one row per day from ``first_day`` to ``last_day``, inclusive."""
    return F.explode(
        F.sequence(F.lit(first_day), F.lit(last_day), F.expr("INTERVAL 1 DAY"))
    )


def month_start(moment: date) -> date:
    return date(moment.year, moment.month, 1)


def months_overlapping(start: date, end: date) -> list[date]:
    """Return the first day of each month that overlaps the half-open range ``[start, end)``."""
    months = []
    month = month_start(start)
    while max(as_datetime(month), as_datetime(start)) < as_datetime(end):
        months.append(month)
        if month == month_start(date.max):
            break
        month = month_start(month + timedelta(days=31))
    return months


def first_day_of_last_years(today: date, years: int) -> date:
    """Return the start date of a lookback window of ``years`` years ending on ``today``, inclusive."""
    tomorrow = today + timedelta(days=1)
    return date(tomorrow.year - years, tomorrow.month, 1) + timedelta(
        days=tomorrow.day - 1
    )
