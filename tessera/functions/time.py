"""Date and time parsing that yields NULL on bad input instead of failing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions._col import ColumnOrName, as_col

# Sale times as the tills write them: millisecond precision, no zone.
SALE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
ISO_DATE_FORMAT = "yyyy-MM-dd"


def parse_timestamp(c: ColumnOrName, fmt: str = SALE_TIME_FORMAT) -> Column:
    """Parse text with an exact pattern that starts with the year; anything that does not match it in full is NULL.

    Spark's parser alone also takes shorter fractions and signed years, so the text must start with a digit and be as
    long as the pattern.
    """
    text = as_col(c)
    exact = (F.length(text) == len(fmt)) & text.between("0", ":")
    return F.when(exact, F.try_to_timestamp(text, F.lit(fmt)))


def parse_date(c: ColumnOrName, fmt: str = ISO_DATE_FORMAT) -> Column:
    """Parse a date with an exact pattern (ISO by default); junk is NULL."""
    return F.try_to_date(as_col(c), fmt)


def days_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Calendar days from ``start`` to ``end`` (dates or timestamps)."""
    return F.datediff(F.to_date(as_col(end)), F.to_date(as_col(start)))


def timestamp_literal(value: dt.datetime) -> Column:
    """A fixed instant as a timestamp literal; a naive ``value`` is taken as UTC.

    Built from text with an explicit offset, so neither the Python process's
    zone nor the session zone shifts it.
    """
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(value.strftime("%Y-%m-%dT%H:%M:%S.%f") + "Z").cast("timestamp")


def _date_lit(as_of: dt.date | dt.datetime | str) -> Column:
    if isinstance(as_of, dt.datetime):
        as_of = as_of.date()
    return F.lit(as_of).cast("date")


def age_years(birth: ColumnOrName, as_of: dt.date | dt.datetime | str) -> Column:
    """Whole years as ``floor(days / 365.25)`` from ``birth`` to ``as_of``.

    This is the age rule of the customer job, not calendar age: it can be one
    year low on a birthday. NULL birth gives NULL.
    """
    days = F.datediff(_date_lit(as_of), as_col(birth))
    return F.floor(days / F.lit(365.25)).cast("bigint")
