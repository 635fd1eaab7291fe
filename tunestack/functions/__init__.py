"""Column expressions built only from Spark's built-in functions."""

from tunestack.functions.dates import parse_release_date
from tunestack.functions.time import (
    DEFAULT_ZONE,
    OPEN_END_TEXT,
    hour_number,
    instant_seconds,
    open_end,
    utc_wall_clock,
    wall_clock,
)

__all__ = [
    "DEFAULT_ZONE",
    "OPEN_END_TEXT",
    "hour_number",
    "instant_seconds",
    "open_end",
    "parse_release_date",
    "utc_wall_clock",
    "wall_clock",
]
