"""Date and timestamp arithmetic and formatting."""

from pyspark.sql import Column
from pyspark.sql.functions import date_add, expr, floor, least, lit, pmod, unix_date


def format_timestamp(column: str) -> Column:
    """Format a ``timestamp_ntz`` column as ``yyyy-MM-dd HH:mm:ss.SSS``.

    Avoids ``date_format``, which uses the session time zone and shifts times in a daylight saving gap.
    """
    cast_expr = f"cast(`{column}` AS string)"
    return expr(
        f"concat(left({cast_expr}, 19), '.', rpad(substring({cast_expr}, 21, 3), 3, '0'))"
    )


def epoch_seconds(column: str) -> Column:
    """Convert a ``timestamp_ntz`` column to whole seconds since the Unix epoch."""
    return expr(f"cast(`{column}` - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS bigint)")


def ceil_to_date(column: str) -> Column:
    """Round a ``timestamp_ntz`` column up to a date. Exact midnight stays on the same date."""
    return expr(f"date_add(cast(`{column}` - INTERVAL 1 MICROSECOND AS date), 1)")


def weekdays_between(start_date: Column, end_date: Column) -> Column:
    """Count the weekdays (Monday to Friday) between two dates, excluding both endpoints."""
    return _weekdays_before(end_date) - _weekdays_before(date_add(start_date, 1))


def _weekdays_before(day: Column) -> Column:
    # The Unix epoch, 1970-01-01, is a Thursday, so add 3 to count from a Monday.
    days_since_monday = unix_date(day) + 3
    return floor(days_since_monday / 7) * 5 + least(
        pmod(days_since_monday, lit(7)), lit(5)
    )
