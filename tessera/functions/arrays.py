from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions._col import ColumnOrName, as_col


def array_length(c: ColumnOrName) -> Column:
    """Number of elements; NULL for a NULL array (never -1)."""
    return F.array_size(as_col(c))


def is_non_empty_array(c: ColumnOrName) -> Column:
    """True only for an array with at least one element; NULL and ``[]`` are false."""
    return F.coalesce(F.array_size(as_col(c)) > 0, F.lit(False))


def array_item(c: ColumnOrName, index: int) -> Column:
    """Zero-based element; NULL when out of range."""
    return F.get(as_col(c), index)


def struct_fields(c: ColumnOrName, mapping: Mapping[str, str]) -> list[Column]:
    """Lift struct fields to top-level columns, ``{field: new_name}``.

    Field names may contain spaces or other characters that dotted paths
    cannot express.
    """
    s = as_col(c)
    return [s.getField(field).alias(name) for field, name in mapping.items()]
