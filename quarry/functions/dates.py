"""Strict date parsing from dirty text.

ANSI mode makes a failed ``to_date`` throw, so parsing uses the ``try_``
forms. Spark's ``M``/``d`` fields accept one or two digits and ``yyyy`` more
than four, so the shape of the text is checked with a regular expression
first and the parser then rejects impossible days (30 February) and times
(hour 25).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order dates of the retail file, e.g. '11/24/2023 0:00'.
ORDER_DATE_PATTERN = "M/d/yyyy H:mm"
ORDER_DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$"

# ISO calendar dates of the weather file, e.g. '2019-01-21'.
ISO_DATE_PATTERN = "yyyy-MM-dd"
ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def trim_space(col: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _strict_timestamp(col: Column | str, pattern: str, shape: str) -> Column:
    text = trim_space(col)
    return F.when(text.rlike(shape), F.try_to_timestamp(text, F.lit(pattern)))


def day_from_text(col: Column | str, pattern: str = ORDER_DATE_PATTERN,
                  shape: str = ORDER_DATE_SHAPE) -> Column:
    """Calendar day of a date-time text, or null when it does not parse.

    The text is trimmed, must have the given shape and must name a real date
    and time.
    """
    return F.to_date(_strict_timestamp(col, pattern, shape))


def iso_year(col: Column | str) -> Column:
    """Integer year of a ``yyyy-MM-dd`` text naming a real day, else null."""
    return F.year(_strict_timestamp(col, ISO_DATE_PATTERN, ISO_DATE_SHAPE)).cast("int")


def iso_day(col: Column | str) -> Column:
    """Calendar day of a ``yyyy-MM-dd`` text naming a real day, else null."""
    return day_from_text(col, ISO_DATE_PATTERN, ISO_DATE_SHAPE)
