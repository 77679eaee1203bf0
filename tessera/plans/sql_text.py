"""Helpers for writing the DuckDB statements that state what each query returns.

The statements live beside each job's code and serve as independent
checks: the test suite runs them on DuckDB over the same Parquet tables and
compares the rows with the Spark result.
"""

from __future__ import annotations


def ratio(num: str, den: str, digits: int = 2) -> str:
    """``num / den`` rounded half away from zero, exactly, as DOUBLE.

    Both operands must be exact with at most two decimal places; they are
    scaled to integers so the rounding never sees a binary fraction.
    """
    n = f"CAST(({num}) * 100 AS HUGEINT)"
    d = f"CAST(({den}) * 100 AS HUGEINT)"
    s = 10**digits
    return (
        f"(CASE WHEN {d} = 0 THEN NULL ELSE CAST(sign({n}) * sign({d}) * "
        f"((2 * abs({n}) * {s} + abs({d})) // (2 * abs({d}))) AS DOUBLE) / {s} END)"
    )


def cents(col: str) -> str:
    """A double unit amount rounded half away from zero to cents."""
    return f"round(CAST({col} AS DECIMAL(18,4)), 2)::DECIMAL(10,2)"


def sale_time(col: str = "date") -> str:
    """Exact ``yyyy-MM-dd HH:mm:ss.SSS`` parse; anything else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{3}}') "
        f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S.%g') END)"
    )


def iso_date(col: str) -> str:
    """Exact ``yyyy-MM-dd`` parse; anything else NULL."""
    return f"(CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime({col}, '%Y-%m-%d')::DATE END)"


def utc_wall_time(sql: str, columns: list[str]) -> str:
    """The statement with zone-aware timestamp ``columns`` given as UTC wall time.

    Spark returns timestamps without a zone; converting the stored instants
    to plain UTC timestamps makes both sides the same kind of value whatever
    the DuckDB session's zone.
    """
    replaced = ", ".join(f"timezone('UTC', {c}) AS {c}" for c in columns)
    return f"SELECT * REPLACE ({replaced}) FROM ({sql}) AS q"
