"""Instants and wall-clock time, independent of the session time zone.

Play times arrive as ISO-8601 text with ``Z`` or a numeric offset.  They are
turned into whole epoch seconds (truncated toward the past), and only then
into a zone-less wall-clock value.  Going through epoch seconds keeps every
step free of the session zone; ``date_trunc`` on such values is not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "America/Chicago"

# valid_to of an open type-2 version
OPEN_END_TEXT = "2099-12-31 00:00:00"


def open_end() -> Column:
    """The ``valid_to`` of a version that is still open."""
    return F.lit(OPEN_END_TEXT).cast("timestamp_ntz")

# ISO-8601 date-time text that names its offset; text without one is not an instant.
_INSTANT_TEXT = r"\A\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)\z"


def instant_seconds(text: Column) -> Column:
    """Whole epoch seconds of an ISO-8601 instant, or NULL when it is not one."""
    instant = F.when(text.rlike(_INSTANT_TEXT), text.try_cast("timestamp"))
    # unix_micros floored to seconds truncates toward the past for any sign.
    return F.floor(F.unix_micros(instant) / F.lit(1_000_000)).cast("long")


def utc_wall_clock(seconds: Column) -> Column:
    """Epoch seconds as a UTC wall-clock ``timestamp_ntz``."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        secs=seconds.cast("decimal(18,6)")
    )


def wall_clock(seconds: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Epoch seconds as wall-clock time in ``zone``, without a zone."""
    # An instant moved by the zone's offset, then counted from the epoch without a zone.
    # convert_timezone gives the same and looks the zone up for every row.
    moved = F.unix_micros(F.from_utc_timestamp(F.timestamp_seconds(seconds), zone))
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + moved * F.expr("INTERVAL '0.000001' SECOND")


def hour_number(wall_clock: Column) -> Column:
    """Hours since 1970 on the same wall clock: a key that splits long histories."""
    return F.unix_date(F.to_date(wall_clock)) * 24 + F.hour(wall_clock)
