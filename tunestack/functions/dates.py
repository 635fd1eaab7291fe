"""Album release dates given as ``YYYY``, ``YYYY-MM`` or ``YYYY-MM-DD``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_RELEASE_TEXT = r"\A\d{4}(-\d{2}(-\d{2})?)?\z"


def parse_release_date(text: Column) -> Column:
    """Parse a release date, filling a missing month or day with 1.

    Year 0000 (the catalogue's "unknown"), a month outside 1-12, a day not in
    the month and every other form give NULL.
    """
    return F.when(
        text.rlike(_RELEASE_TEXT) & (F.substring(text, 1, 4) != F.lit("0000")),
        text.try_cast("date"),
    )
