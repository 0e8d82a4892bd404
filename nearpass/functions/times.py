"""UTC timestamp arithmetic, using epoch microseconds to stay independent of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    substring,
    substring_index,
    timestamp_micros,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Spark datetime pattern for formatting timestamps with microsecond precision.
INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_INSTANT_TEXT = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 string as a timestamp, returning null if it is invalid.

    Expects a date, ``T`` or a space, a time with up to six fractional digits, and an optional ``Z``, ``+hh:mm``
    or ``-hh:mm`` offset (UTC by default). This is stricter than a plain cast, which accepts even a year alone.
    """
    sign = substring(text, -6, 1)
    minutes = substring(text, -5, 2).try_cast("long") * 60 + substring(
        text, -2, 2
    ).try_cast("long")
    offset = (
        when(text.endswith("+00:00"), 0)
        .when(sign == "+", minutes)
        .when(sign == "-", -minutes)
        .otherwise(0)
    )
    # The cast ignores the zone offset, but runs much faster without it.
    local_ts = substring_index(text, "+", 1).try_cast("timestamp_ntz")
    micros = call_function(
        "div",
        local_ts - expr("TIMESTAMP_NTZ '1970-01-01'"),
        expr("INTERVAL '0.000001' SECOND"),
    )
    return when(text.rlike(_INSTANT_TEXT), timestamp_micros(micros - offset * MINUTE))


def as_utc(dt: datetime) -> datetime:
    """Interpret a naive datetime as UTC. Timezone-aware datetimes are returned unchanged."""
    return dt if dt.tzinfo else dt.replace(tzinfo=UTC)


def midnight(day: date) -> datetime:
    """Return the datetime at 00:00 UTC on the given date."""
    return datetime.combine(day, time(), UTC)


def floor_time(instant: Column | str, interval_micros: int) -> Column:
    """Round a timestamp down to a multiple of ``interval_micros`` since the Unix epoch."""
    epoch_micros = unix_micros(instant)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(interval_micros)))


def add_micros(instant: Column | str, micros: Column | int) -> Column:
    """Add ``micros`` microseconds to a timestamp."""
    return timestamp_micros(unix_micros(instant) + micros)


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def utc_date(instant: Column | str) -> Column:
    """Extract the UTC date from a timestamp."""
    return date_from_unix_date(
        (unix_seconds(floor_time(instant, DAY)) / 86400).cast("int")
    )


def day_start(date_col: Column | str) -> Column:
    """Convert a date column to a timestamp at 00:00 UTC."""
    return timestamp_micros(unix_date(date_col).cast("long") * DAY)
