"""Composable DataFrame operators: projection, filtering, joins, aggregation,
shares of a total and top-k.

Every operator takes a DataFrame first and returns a new, lazy DataFrame, so
they chain with ``DataFrame.transform``. None of them collects, prints or
changes session settings; the physical strategy (broadcast or sort-merge
join, partial aggregation, ``TakeOrderedAndProject``) is left to Catalyst and
adaptive execution, which check sizes at plan and run time.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import percent, timestamp_literal
from tessera.functions._col import ColumnOrName, as_col

# --------------------------------------------------------------------------
# Projection and predicates
# --------------------------------------------------------------------------


def select_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep the columns named as keys, renamed to the values, in that order."""
    return df.select([F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()])


def _snake(name: str) -> str:
    s = re.sub(r"[^0-9A-Za-z]+", "_", name.strip())
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", s)
    return s.strip("_").lower()


def normalize_names(df: DataFrame) -> DataFrame:
    """Rename every column to snake_case; two columns mapping to one name fail."""
    names = [_snake(c) for c in df.columns]
    seen: dict[str, str] = {}
    for original, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {original!r} both become {new!r}")
        seen[new] = original
    return df.toDF(*names)


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drop columns; a name that is not present is ignored."""
    return df.drop(*names)


def replace_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Put a derived value under an existing column's name, keeping its position."""
    return df.withColumn(name, value)


def exclude_keys(df: DataFrame, column: str, keys: Iterable[Any]) -> DataFrame:
    """Drop rows whose key is one of ``keys``; rows with a NULL key drop too."""
    c = F.col(column)
    return df.filter(c.isNotNull() & ~c.isin(list(keys)))


def fill_missing(df: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Replace NULL (or an absent column) with a default; arrays accept ``[]``.

    Present values, including ``''`` and ``[]``, are kept.
    """
    out = df
    for name, default in defaults.items():
        if isinstance(default, (list, tuple)):
            fill = F.array(*[F.lit(v) for v in default])
            if name in df.columns:
                fill = fill.cast(df.schema[name].dataType)
        else:
            fill = F.lit(default)
        current = F.col(name) if name in df.columns else F.lit(None)
        out = out.withColumn(name, F.coalesce(current, fill))
    return out


def keyed_hash(key: Sequence[str]) -> Column:
    """A stable 64-bit hash of key columns; NULLs in different places give different hashes."""
    return F.xxhash64(*[F.col(k) for k in key], *[F.col(k).isNull() for k in key])


def add_surrogate_id(df: DataFrame, name: str, key: Sequence[str] | None = None) -> DataFrame:
    """Add a 64-bit id.

    Without ``key`` the id is unique but depends on partitioning. With ``key``
    it is a hash of those columns (NULL included), equal for equal keys in every
    run; pair it with :func:`tessera.operators.quality.id_collisions`.
    """
    if key:
        return df.withColumn(name, keyed_hash(key))
    return df.withColumn(name, F.monotonically_increasing_id())


def add_audit_timestamp(df: DataFrame, name: str, as_of: dt.datetime) -> DataFrame:
    """Stamp every row with one load time, fixed once for the whole run."""
    return df.withColumn(name, timestamp_literal(as_of))


# --------------------------------------------------------------------------
# Joins
# --------------------------------------------------------------------------


def find_orphans(df: DataFrame, dim: DataFrame, on: str, dim_on: str | None = None) -> DataFrame:
    """Rows whose non-NULL key has no row in ``dim`` (NULL keys are not orphans)."""
    keys = dim.select(F.col(dim_on or on).alias(on)).filter(F.col(on).isNotNull())
    return df.filter(F.col(on).isNotNull()).join(keys, on, "left_anti")


def keep_matching(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Rows whose key occurs in ``keys`` (a semi-join: no duplication)."""
    return df.join(keys.select(on), on, "left_semi")


def resolve_aliases(
    requests: DataFrame, column: str, aliases: DataFrame, alias_from: str, alias_to: str, out: str
) -> DataFrame:
    """Map display names to stored names; unknown names pass through unchanged."""
    a = aliases.select(F.col(alias_from).alias("__from"), F.col(alias_to).alias("__to"))
    joined = requests.join(a, requests[column] == a["__from"], "left")
    return joined.withColumn(out, F.coalesce(F.col("__to"), F.col(column))).drop("__from", "__to")


# --------------------------------------------------------------------------
# Aggregation
# --------------------------------------------------------------------------


def count_by(df: DataFrame, *keys: ColumnOrName, name: str = "count") -> DataFrame:
    """Rows per group; NULL is a group and empty input gives no rows."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def conditional_counts(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Count several predicates in one scan; a NULL predicate counts as false.

    Returns one row with one bigint column per condition (0 on empty input).
    """
    return df.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in conditions.items()])


def share_of_total(df: DataFrame, value: str, name: str, digits: int = 2, total: Column | None = None) -> DataFrame:
    """Each row's ``value`` as a percentage of the sum over all rows.

    The total is a scalar subquery evaluated once, so rows stay spread over
    their partitions instead of gathering in one window partition.
    """
    if total is None:
        total = df.agg(F.sum(value)).scalar()
    return df.withColumn(name, percent(F.col(value), total, digits).cast("double"))


def group_share(df: DataFrame, key: ColumnOrName, count_name: str, pct_name: str) -> DataFrame:
    """Rows per group and the group's percentage of all rows, which are summed from the groups."""
    return share_of_total(count_by(df, key, name=count_name), count_name, pct_name)


# --------------------------------------------------------------------------
# Ordering
# --------------------------------------------------------------------------


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; ties are broken by the order itself.

    Sort and limit stay adjacent so Spark plans a per-partition top-k followed
    by a merge of at most ``k`` rows per partition.
    """
    return df.orderBy(*order).limit(k)


def ranked(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """:func:`top_k` with a 1-based ``rank`` column first.

    The window runs over at most ``k`` rows after the limit.
    """
    from pyspark.sql import Window

    top = top_k(df, order, k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias(rank), *df.columns)


def status(ok: Column, fail: str = "FAIL") -> Column:
    """``PASS`` when ``ok`` is true, otherwise ``fail``."""
    return F.when(F.coalesce(ok, F.lit(False)), F.lit("PASS")).otherwise(F.lit(fail))


__all__ = [
    "add_audit_timestamp",
    "add_surrogate_id",
    "as_col",
    "conditional_counts",
    "count_by",
    "drop_columns",
    "exclude_keys",
    "fill_missing",
    "find_orphans",
    "group_share",
    "keep_matching",
    "normalize_names",
    "ranked",
    "replace_column",
    "resolve_aliases",
    "select_rename",
    "share_of_total",
    "status",
    "top_k",
]
