"""Calendar expressions for date and TIMESTAMP_NTZ columns, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    datediff,
    dayofmonth,
    expr,
    hour,
    month,
    weekday,
    weekofyear,
    year,
)

from cardscope.functions.arithmetic import floor_divide

DAYS_PER_WEEK = 7
DAYS_PER_MONTH = 30

# Value ranges for a subset of the fields returned by `calendar_parts`.
CALENDAR_RANGES = {
    "month": range(1, 13),
    "hour": range(24),
    "weekofyear": range(1, 54),
    "dayofweek": range(7),
}


def first_of_month(year_month: str) -> Column:
    """Parse a ``yyyy-MM`` string column as the first day of that month."""
    return col(year_month).try_cast("date")


def year_month_key(timestamp: Column) -> Column:
    """Encode the year and month as a sortable ``yyyyMM`` integer."""
    return year(timestamp) * 100 + month(timestamp)


def is_weekend(timestamp: Column) -> Column:
    """Return 1 for Saturday and Sunday, and 0 for other days."""
    return (weekday(timestamp) >= 5).cast("int")


def calendar_parts(timestamp: Column) -> dict[str, Column]:
    """Extract the calendar fields of a timestamp, using ISO weeks and Monday as day 0."""
    return {
        "year": year(timestamp),
        "month": month(timestamp),
        "day": dayofmonth(timestamp),
        "hour": hour(timestamp),
        "weekofyear": weekofyear(timestamp),
        "dayofweek": weekday(timestamp),
        "weekend": is_weekend(timestamp),
    }


def epoch_seconds(timestamp: Column) -> Column:
    """Return whole seconds since the Unix epoch, treating the timestamp as UTC."""
    return (timestamp - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast("bigint")


def elapsed_days(start_time: Column, end_date: Column) -> Column:
    """Count the 24-hour periods from ``start_time`` to 00:00 on ``end_date``, rounded down."""
    start_date = start_time.cast("date")
    return datediff(end_date, start_date) - (
        start_time > start_date.cast("timestamp_ntz")
    ).cast("int")


def duration_columns(name_template: str, days: Column) -> dict[str, Column]:
    """Return a duration in days, weeks and 30-day months, keyed by ``name_template`` formatted with the unit."""
    return {
        name_template.format("day"): days,
        name_template.format("week"): floor_divide(days, DAYS_PER_WEEK),
        name_template.format("month"): floor_divide(days, DAYS_PER_MONTH),
    }
