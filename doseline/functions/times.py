"""Date and time helpers. Lake timestamps have no time zone; load, receipt, build and log times are UTC."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    dayofmonth,
    floor,
    lit,
    month,
    replace,
    rpad,
    split_part,
    substring_index,
    trunc,
    when,
    year,
)


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def time_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``lit`` alone would shift the value by the system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def format_iso_seconds(timestamp: Column, separator: str = "T") -> Column:
    """Format a timestamp as an ISO string truncated to whole seconds.

    Avoids ``date_format``, which converts through the session time zone and shifts times during DST transitions.
    """
    return replace(
        substring_index(timestamp.cast("string"), ".", 1), lit(" "), lit(separator)
    )


def iso_text(timestamp: Column, separator: str = "T") -> Column:
    """Format a timestamp as an ISO string with six fractional digits, omitted if all are zero."""
    decimals = split_part(timestamp.cast("string"), lit("."), lit(2))
    fraction = when(decimals != "", concat(lit("."), rpad(decimals, 6, "0"))).otherwise(
        ""
    )
    return concat(format_iso_seconds(timestamp, separator), fraction)


def compact_text(date_or_time: Column) -> Column:
    """Format a date as ``yyyyMMdd``, or a timestamp as ``yyyyMMddTHHmmss``."""
    return replace(replace(format_iso_seconds(date_or_time), lit("-")), lit(":"))


def day_of(column_name: str) -> Column:
    return col(column_name).cast("date")


def month_of(column_name: str) -> Column:
    """Truncate a date or timestamp column to the first day of the month."""
    return trunc(day_of(column_name), "month")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the floored seconds from ``start`` to ``end``. ``timestamp_diff`` would apply session DST shifts."""
    return floor((end - start).cast("decimal(18, 6)")).cast("bigint")


def completed_years(birth_date: Column | str, as_of_date: Column | str) -> Column:
    """Return the age in whole years on ``as_of_date``. In non-leap years, a 29 February birthday falls on 1 March."""

    def to_yyyymmdd(date_col: Column | str) -> Column:
        return year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)

    return floor((to_yyyymmdd(as_of_date) - to_yyyymmdd(birth_date)) / 10_000).cast(
        "int"
    )
