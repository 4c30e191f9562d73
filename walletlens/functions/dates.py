"""Strict parsing of the text dates delivered by the source systems.

A text is a date only when it has the required layout (one or two digit day
and month, four digit year, no spaces) *and* names a real calendar day, so
``31-02-2023`` and ``2023-05-17`` are both rejected for a day-first column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of transaction dates: day-month-year.
DAY_FIRST_PATTERN = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"
# Layout of card dates: year-month-day.
ISO_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def parse_day_first(text: Column) -> Column:
    """``d-M-yyyy`` text to a date; null when the text is not such a real date."""
    return F.when(text.rlike(DAY_FIRST_PATTERN), F.try_to_date(text, "d-M-yyyy"))


def parse_iso_date(text: Column) -> Column:
    """``yyyy-M-d`` text to a date; null when the text is not such a real date."""
    return F.when(text.rlike(ISO_PATTERN), F.try_to_date(text, "yyyy-M-d"))


def is_blank(text: Column) -> Column:
    """Null, empty or only spaces: an optional date that was not given."""
    return text.isNull() | (F.trim(text) == F.lit(""))
