"""UTC time arithmetic on epoch microseconds, so the session's time zone never affects a result."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    lit,
    lpad,
    overlay,
    pmod,
    replace,
    substring_index,
    timestamp_add,
    timestamp_micros,
    trunc,
    unix_micros,
    weekday,
    when,
)

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def to_micros(span: timedelta) -> int:
    """Convert a duration to microseconds."""
    return span // timedelta(microseconds=1)


def interval_text(span: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{to_micros(span)} microseconds"


def time_slot_index(ts: Column | str, width: timedelta) -> Column:
    """Return the index of the epoch-aligned slot containing a timestamp; negative before 1970."""
    micros = unix_micros(ts)
    return call_function(
        "div", micros - pmod(micros, lit(to_micros(width))), lit(to_micros(width))
    )


def floor_time(ts: Column | str, width: timedelta) -> Column:
    """Round a timestamp down to the start of its epoch-aligned slot."""
    micros = unix_micros(ts)
    return timestamp_micros(micros - pmod(micros, lit(to_micros(width))))


def shift_time(ts: Column | str, span: timedelta, periods: Column | int = 1) -> Column:
    """Shift a timestamp by ``span * periods``."""
    return timestamp_micros(
        unix_micros(ts) + lit(to_micros(span)).cast("bigint") * periods
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return micros_between(start, end) / to_micros(SECOND)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_slot_index(ts, DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return pmod(time_slot_index(ts, HOUR), lit(24)).cast("int")


def utc_weekday(ts: Column | str) -> Column:
    """Return the UTC day of the week, 1 for Monday to 7 for Sunday."""
    return weekday(utc_date(ts)) + 1


def utc_monday(ts: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return trunc(utc_date(ts), "week")


def _format_second(ts: Column | str) -> Column:
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", time_slot_index(ts, SECOND), epoch).cast("string")


def format_minute(ts: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM`` in UTC."""
    return substring_index(_format_second(ts), ":", 2)


def format_iso_time(ts: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SS.ffffff`` in UTC, omitting a zero fraction."""
    fraction = pmod(unix_micros(ts), lit(to_micros(SECOND)))
    fraction_suffix = concat(lit("."), lpad(fraction.cast("string"), 6, "0"))
    return concat(
        replace(_format_second(ts), lit(" "), lit("T")),
        when(fraction > 0, fraction_suffix).otherwise(""),
    )


_DATE_PATTERN = r"\A\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"[T ]\d\d:\d\d"
_SECONDS_PATTERN = r":\d\d(?:\.\d+)?"
_ZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO-8601 date with optional time and offset, defaulting to UTC.

    Returns null for invalid timestamps and other formats. A plain cast is not enough: it also
    accepts ``2025`` or ``10:15``, and uses the session time zone when the offset is missing.
    """
    normalized = (
        when(
            text.rlike(rf"{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}\z"),
            concat(text, lit("Z")),
        )
        .when(
            text.rlike(
                rf"{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}{_ZONE_PATTERN}\z"
            ),
            text,
        )
        .when(
            text.rlike(rf"{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}{_ZONE_PATTERN}\z"),
            overlay(text, lit(":00"), 17, 0),
        )
        .when(
            text.rlike(rf"{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}\z"),
            concat(text, lit(":00Z")),
        )
        .when(text.rlike(rf"{_DATE_PATTERN}\z"), concat(text, lit("T00:00:00Z")))
    )
    return normalized.try_cast("timestamp")
