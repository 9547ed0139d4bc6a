"""Event time helpers. All calculations use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    replace,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

from remitscope.functions import ColumnOrName, as_column

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# ISO-8601 format with a required time zone. Spark's cast validates the date, time and offset, but
# on its own it would also accept many looser formats.
_ISO_INSTANT = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)\z"
)


def parse_instant(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 timestamp, returning null for any other format or an invalid date."""
    text = as_column(text)
    return when(text.rlike(_ISO_INSTANT), text.try_cast("timestamp"))


def floor_to(value: ColumnOrName, step: int) -> Column:
    """Round the integer ``value`` down to a multiple of ``step``."""
    value = as_column(value)
    return value - pmod(value, lit(step))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = floor(unix_seconds(timestamp) / (DAY // SECOND))
    return date_from_unix_date(epoch_days.cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    epoch_hours = floor(unix_seconds(timestamp) / (HOUR // SECOND))
    return timestamp_micros(epoch_hours * HOUR)


def from_utc_clock(timestamp_ntz: ColumnOrName) -> Column:
    """Interpret a timestamp without a time zone as UTC."""
    return concat(as_column(timestamp_ntz).cast("string"), lit("Z")).cast("timestamp")


def iso_text(timestamp: ColumnOrName, zero_fraction: bool = True) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SS.ffffff+00:00``.

    If ``zero_fraction`` is false, fractional seconds are omitted when they are zero.
    """
    micros_of_day = pmod(unix_micros(timestamp), lit(DAY))

    def format_component(
        prefix: str, unit: int, parent_unit: int, width: int
    ) -> Column:
        value = floor(micros_of_day % parent_unit / unit)
        return concat(lit(prefix), lpad(value.cast("string"), width, "0"))

    fraction = format_component(".", 1, SECOND, 6)
    return concat(
        utc_date(timestamp).cast("string"),
        format_component("T", HOUR, DAY, 2),
        format_component(":", MINUTE, HOUR, 2),
        format_component(":", SECOND, MINUTE, 2),
        fraction if zero_fraction else replace(fraction, lit(".000000")),
        lit("+00:00"),
    )
