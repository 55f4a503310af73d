"""Parse strings into typed values. Invalid input returns null, and results are independent of the session time zone.

Spark's casts are more lenient than the feed format (``2024-1-1``, ``0.5d``), so each is guarded by a regex. This also
filters out most invalid input before the cast, where every failure incurs the cost of an exception.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, substring, upper, when

from doseline.functions.text import matches

_YEAR = r"(?!0000)\d{4}"
_COMPACT_DATE = rf"{_YEAR}(?:0[1-9]|1[0-2])[0-3]\d"
_COMPACT_TIME = rf"{_COMPACT_DATE}T[0-2]\d[0-5]\d[0-5]\d(?s:.*)"
_ISO_TIME = rf"{_YEAR}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{{1,6}})?"
_INTEGER = r"\s*+[+-]?\d++\s*+"
_DECIMAL = r"\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+"


def _to_iso_date_string(text: Column | str) -> Column:
    return concat_ws(
        "-", substring(text, 1, 4), substring(text, 5, 2), substring(text, 7, 2)
    )


def compact_date(text: Column | str) -> Column:
    """Parse a date in strict ``yyyyMMdd`` format."""
    return when(matches(text, _COMPACT_DATE), _to_iso_date_string(text)).try_cast(
        "date"
    )


def compact_time(text: Column | str) -> Column:
    """Parse ``yyyyMMddTHHmmss``, ignoring trailing text, or a date-only ``yyyyMMdd`` as midnight.

    Time zone offsets appended by senders are discarded, so the result is the clinic's local wall-clock time.
    """
    time_part = concat_ws(
        ":", substring(text, 10, 2), substring(text, 12, 2), substring(text, 14, 2)
    )
    return (
        when(
            matches(text, _COMPACT_TIME),
            concat_ws(" ", _to_iso_date_string(text), time_part),
        )
        .when(matches(text, _COMPACT_DATE), _to_iso_date_string(text))
        .try_cast("timestamp_ntz")
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse a ``yyyy-MM-ddTHH:mm:ss`` timestamp with up to six fractional digits."""
    return when(matches(text, _ISO_TIME), text).try_cast("timestamp_ntz")


def integer(text: Column) -> Column:
    """Parse a 32-bit integer with an optional sign. Surrounding whitespace is allowed."""
    return when(matches(text, _INTEGER), text).try_cast("int")


def decimal_number(text: Column) -> Column:
    """Parse a double with an optional sign, decimal point and exponent. Surrounding whitespace is allowed."""
    return when(matches(text, _DECIMAL), text).try_cast("double")


def true_flag(text: Column | str) -> Column:
    """Return true for ``TRUE`` (case-insensitive) and false for any other string."""
    return upper(text) == "TRUE"


PARSERS = {
    "date": compact_date,
    "timestamp_ntz": compact_time,
    "int": integer,
    "double": decimal_number,
    "boolean": true_flag,
}
