"""Data-quality checks that return report DataFrames instead of asserting.

Row-level checks over one table are fused into a single aggregation, so a
suite costs one scan; each report row carries a ``status`` of PASS, FAIL or
WARNING. Nothing here collects data rows to the driver: schema checks read
only the DataFrame's schema, and everything else is a Spark aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import round_ratio
from tessera.operators.relational import status

_INTEGRAL_WIDTH = {"tinyint": 1, "smallint": 2, "int": 4, "bigint": 8}


def null_profile_aggs(columns: Sequence[str]) -> list[Column]:
    """Aggregate expressions of :func:`null_profile`, to fuse with other checks."""
    return [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(F.col(f"`{c}`").isNull()).alias(f"__null{i}") for i, c in enumerate(columns)
    ]


def null_profile_report(counts: DataFrame, columns: Sequence[str], total_label: str = "TOTAL") -> DataFrame:
    """The NULL profile from a one-row DataFrame of :func:`null_profile_aggs`."""
    cols = list(columns)
    parts = [f"'{c}', __null{i}, __rows" for i, c in enumerate(cols)]
    parts.append(f"'{total_label}', {' + '.join(f'__null{i}' for i in range(len(cols))) or '0L'}, __rows * {len(cols)}")
    rows = counts.selectExpr(f"stack({len(parts)}, {', '.join(parts)}) as (column_name, null_count, row_count)")
    return rows.select(
        "column_name",
        F.col("null_count").cast("bigint"),
        F.col("row_count").cast("bigint"),
        round_ratio((F.col("row_count") - F.col("null_count")) * 100, F.col("row_count"))
        .cast("double")
        .alias("completeness_pct"),
        status(F.col("null_count") == 0).alias("status"),
    )


def null_profile(df: DataFrame, columns: Sequence[str] | None = None, total_label: str = "TOTAL") -> DataFrame:
    """NULL count and completeness per column, plus a total row, in one scan.

    ``''`` is not NULL. The total row sums the NULLs and counts rows times
    columns. PASS when a row's NULL count is 0.
    """
    cols = list(columns or df.columns)
    return null_profile_report(df.agg(*null_profile_aggs(cols)), cols, total_label)


def rule_count_aggs(rules: Mapping[str, Column]) -> list[Column]:
    """Aggregate expressions of :func:`rule_counts`, to fuse with other checks."""
    return [F.count_if(F.coalesce(c, F.lit(False))).alias(f"__rule{i}") for i, c in enumerate(rules.values())]


def rule_count_report(counts: DataFrame, names: Sequence[str], name: str = "rule", count: str = "violations") -> DataFrame:
    """Rule rows from a one-row DataFrame of :func:`rule_count_aggs`."""
    stack = ", ".join(f"'{r}', __rule{i}" for i, r in enumerate(names))
    out = counts.selectExpr(f"stack({len(names)}, {stack}) as ({name}, {count})")
    return out.select(name, F.col(count).cast("bigint"), status(F.col(count) == 0).alias("status"))


def rule_counts(df: DataFrame, rules: Mapping[str, Column], name: str = "rule", count: str = "violations") -> DataFrame:
    """Rows breaking each rule, one report row per rule, all from one scan.

    A rule evaluating to NULL counts as not broken. PASS at zero.
    """
    return rule_count_report(df.agg(*rule_count_aggs(rules)), list(rules), name, count)


def _type_name(dt: T.DataType) -> str:
    return dt.simpleString()


def schema_report(
    spark: SparkSession,
    schema: T.StructType,
    expected: Mapping[str, str],
    narrower_ints_pass: bool = False,
    extra_columns_fail: bool = False,
) -> DataFrame:
    """Compare a schema with required ``{column: type}``; one row per column.

    Reads only the schema, never data. With ``narrower_ints_pass`` a smaller
    integer type passes for a wider one. With ``extra_columns_fail`` each
    column that is not required adds a FAIL row.
    """
    actual = {f.name: _type_name(f.dataType) for f in schema.fields}
    rows = []
    for name, want in expected.items():
        got = actual.get(name)
        ok = got == want
        if not ok and narrower_ints_pass and got in _INTEGRAL_WIDTH and want in _INTEGRAL_WIDTH:
            ok = _INTEGRAL_WIDTH[got] <= _INTEGRAL_WIDTH[want]
        rows.append((name, want, got is not None, got, "PASS" if ok else "FAIL"))
    if extra_columns_fail:
        rows += [(n, None, True, t, "FAIL") for n, t in actual.items() if n not in expected]
    report_schema = "column_name string, expected_type string, found boolean, actual_type string, status string"
    return spark.createDataFrame(rows, report_schema)


def key_repeats(df: DataFrame, key: str, label: str, key_text: Column | None = None) -> DataFrame:
    """Keys held by more than one row, and whether those rows are identical.

    Two aggregations: rows per (key, whole row), then per key. The first
    collapses exact copies map-side, so a hot key costs one row per variant.
    NULL keys are ignored.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    variants = df.filter(F.col(key).isNotNull()).groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    per_key = variants.groupBy(key).agg(F.sum("__n").alias("copies"), F.count(F.lit(1)).alias("__variants"))
    return per_key.filter(F.col("copies") > 1).select(
        F.lit(label).alias("dimension"),
        (key_text if key_text is not None else F.col(key).cast("string")).alias("key_value"),
        F.col("copies").cast("bigint"),
        (F.col("__variants") == 1).alias("identical"),
    )


def foreign_key_counts(facts: DataFrame, key: str, dim: DataFrame, dim_key: str | None = None) -> DataFrame:
    """Lines checked, lines whose key has no dimension row, and lines with no key.

    Facts are counted per key first (partial aggregation absorbs hot keys),
    and only those per-key counts meet the distinct dimension keys.
    """
    per_key = facts.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    keys = dim.select(F.col(dim_key or key).alias(key)).filter(F.col(key).isNotNull()).distinct()
    keys = keys.withColumn("__present", F.lit(True))
    j = per_key.join(keys, key, "left")
    return j.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("checked"),
        F.coalesce(F.sum(F.when(F.col(key).isNotNull() & F.col("__present").isNull(), F.col("__n"))), F.lit(0))
        .cast("bigint")
        .alias("orphan_count"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("__n"))), F.lit(0)).cast("bigint").alias("null_key_count"),
    )


def duplicate_groups(df: DataFrame, keys: Sequence[str], min_copies: int = 2) -> DataFrame:
    """Key groups with at least ``min_copies`` rows, with ``copies``. NULL equals NULL."""
    return (
        df.groupBy(*[F.col(f"`{k}`") for k in keys])
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= min_copies)
    )


def id_collisions(df: DataFrame, id_col: str, key: Sequence[str], flag: str = "collision") -> DataFrame:
    """Flag rows whose id is shared with a row of a different key.

    Distinct (id, key) pairs are counted per id, so a hot key costs one row;
    only ids held by two keys matter, and those are joined back.
    """
    pairs = df.select(id_col, *key).groupBy(id_col, *key).agg(F.lit(1).alias("__one"))
    shared = pairs.groupBy(id_col).agg(F.count(F.lit(1)).alias("__keys")).filter(F.col("__keys") > 1)
    flagged = shared.select(id_col, F.lit(True).alias(flag))
    return df.join(flagged, id_col, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def compare_runs(first: DataFrame, second: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows that one run has more often than the other, as a multiset difference.

    Output has ``side`` ('first' or 'second') and the compared columns; equal
    runs give no rows.
    """
    a = first.select(*columns)
    b = second.select(*columns)
    return a.exceptAll(b).select(F.lit("first").alias("side"), *columns).unionByName(
        b.exceptAll(a).select(F.lit("second").alias("side"), *columns)
    )


def expand_rows(one_row: DataFrame, rows: Sequence[Sequence[Column]]) -> DataFrame:
    """Several report rows, each a list of named columns, from a one-row DataFrame that is computed once."""
    return one_row.select(F.inline(F.array(*[F.struct(*columns) for columns in rows])))


def single_check(name_col: str, name: str, observed: Column, reference: Column, ok: Column, fail: str = "FAIL") -> list[Column]:
    """Columns of one validation-report row."""
    return [
        F.lit(name).alias(name_col),
        observed.cast("bigint").alias("observed"),
        reference.cast("bigint").alias("reference"),
        status(ok, fail).alias("status"),
    ]


def check_unique(df: DataFrame, columns: Sequence[str], name: str, fail: str = "FAIL") -> DataFrame:
    """Distinct values of ``columns`` (NULL equal to NULL) against the row count.

    One report row: observed distinct count, reference row count, and PASS
    when they are equal, else ``fail`` (use ``WARNING`` for soft checks such
    as shared email hashes).
    """
    per_value = df.groupBy(*[F.col(f"`{c}`") for c in columns]).agg(F.count(F.lit(1)).alias("__n"))
    a = per_value.agg(F.count(F.lit(1)).alias("observed"), F.coalesce(F.sum("__n"), F.lit(0)).alias("reference"))
    return a.select(*single_check("check_name", name, F.col("observed"), F.col("reference"),
                                  F.col("observed") == F.col("reference"), fail))

