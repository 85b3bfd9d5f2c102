"""Date and time expressions. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    expr,
    lit,
    make_interval,
    unix_micros,
)

DAY = timedelta(days=1)

# Count periods from before year 0, because integer division truncates negative values toward zero.
_ORIGIN_TO_EPOCH = timedelta(days=1_000_000)

_DATE_PATTERN = r"\d\d\d\d-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def parse_timestamp_sql(column: str) -> str:
    """Return the SQL expression for :func:`parse_timestamp`, for use in SQL functions.

    A plain cast would accept '2025' and '10:30', reject an offset directly after the minutes, and interpret values
    without an offset in the session time zone. The session time zone check is constant-folded during planning.
    """
    text = f"CAST({column} AS STRING)"
    utc_text = f"concat(trim({text}), substr('yyyy-mm-ddT00:00:00', length(trim({text})) + 1), 'Z')"
    # Fast path that skips the regex for nearly all input. Of these strings, a cast accepts only yyyy-mm-ddThh:mm:ss.
    is_standard_format = f"""octet_length({text}) = 19 AND substr({text}, 5, 1) = '-' AND substr({text}, 11, 1) = 'T'
        AND substr({text}, 17, 1) = ':' AND contains('0123456789', substr({text}, 19))"""
    return rf"""CASE
        WHEN {is_standard_format} OR {text} RLIKE r'^ *{_DATE_PATTERN}(?:{_TIME_PATTERN})? *\z'
            THEN try_cast(if(current_timezone() IN ('UTC', 'Etc/UTC', 'GMT'), {text}, {utc_text}) AS TIMESTAMP)
        WHEN {text} RLIKE r'^ *{_DATE_PATTERN}{_TIME_PATTERN}{_TIMEZONE_PATTERN} *\z'
            THEN try_cast(regexp_replace({text}, r'([T ]\d\d:\d\d)([Z+-])', '$1:00$2') AS TIMESTAMP)
    END"""


def parse_timestamp(column: str) -> Column:
    """Parse a column of ISO dates or datetimes (``T`` or space separator, UTC unless an offset is given).

    Any other input, including invalid dates, returns null instead of raising an error.
    """
    return expr(parse_timestamp_sql(f"`{column}`"))


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for ``withWatermark``."""
    return f"{to_micros(duration)} microseconds"


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def interval_between(start: Column | str, end: Column | str) -> Column:
    """Return the time elapsed from ``start`` to ``end`` as a day-time interval."""
    return expr("INTERVAL '0 00:00:00.000001' DAY TO SECOND") * micros_between(
        start, end
    )


def shift_timestamp(timestamp: Column, duration: timedelta) -> Column:
    """Shift ``timestamp`` by exactly ``duration``, even across daylight saving time transitions."""
    hours, remainder = divmod(duration, timedelta(hours=1))
    return timestamp + make_interval(
        hours=lit(hours), secs=lit(remainder.total_seconds())
    )


def period_number(timestamp: Column | str, length: timedelta) -> Column:
    """Return the index of the fixed-length period containing ``timestamp``. Daily periods start at UTC midnight."""
    return call_function(
        "div",
        unix_micros(timestamp) + to_micros(_ORIGIN_TO_EPOCH),
        lit(to_micros(length)),
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        (period_number(timestamp, DAY) - _ORIGIN_TO_EPOCH.days).cast("int")
    )
