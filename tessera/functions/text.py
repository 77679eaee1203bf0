from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions._col import ColumnOrName, as_col


def string_length(c: ColumnOrName) -> Column:
    """Length in characters."""
    return F.length(as_col(c))


def is_blank(c: ColumnOrName) -> Column:
    """NULL, empty, or only spaces (tabs and other whitespace are not trimmed)."""
    v = as_col(c)
    return v.isNull() | (F.trim(v) == F.lit(""))
