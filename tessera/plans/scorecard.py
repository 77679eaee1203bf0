"""A quality scorecard over the checks of one retail and customer run.

Each check lands in a dimension (completeness, validity, uniqueness, volume)
and counts as passed only with status PASS (a WARNING is not a pass). The
score of a dimension is the share of its checks that passed, and the
``overall`` row scores all checks together. The check reports are small
DataFrames, so the roll-up is one tiny aggregation after the checks' own
scans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import round_ratio
from tessera.operators.relational import status
from tessera.plans.customers import checks as CC
from tessera.plans.customers import core as K
from tessera.plans.retail import analytics as A
from tessera.plans.retail import checks as RC


def _tag(df: DataFrame, dimension: str, name: Column) -> DataFrame:
    return df.select(F.lit(dimension).alias("dimension"), name.alias("check_name"), F.col("status"))


def run_checks(docs: DataFrame, raw_lines: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Every check of the run as (dimension, check_name, status)."""
    lines = A.typed_lines(raw_lines)
    flat = K.flatten_customers(docs)
    secure = K.secure_customers(flat, as_of)
    report = CC.validation_report(secure, docs)
    dup = RC.duplicate_lines(raw_lines).agg(F.count(F.lit(1)).alias("n")).select(
        status(F.col("n") == 0).alias("status")
    )
    parts = [
        _tag(RC.transaction_null_profile(lines).filter(F.col("column_name") != "TOTAL"), "completeness",
             F.concat(F.lit("null_"), F.col("column_name"))),
        _tag(report.filter(F.col("check_name") == "null_check"), "completeness", F.col("check_name")),
        _tag(RC.transaction_rule_checks(lines, as_of.date()), "validity", F.col("rule")),
        _tag(report.filter(F.col("check_name") == "email_masking"), "validity", F.col("check_name")),
        _tag(CC.email_format_check(flat), "validity", F.lit("email_format")),
        _tag(CC.age_range_check(flat, as_of.date()), "validity", F.lit("age_range")),
        _tag(report.filter(F.col("check_name") == "hash_uniqueness"), "uniqueness", F.col("check_name")),
        _tag(dup, "uniqueness", F.lit("duplicate_lines")),
        _tag(report.filter(F.col("check_name") == "row_count"), "volume", F.col("check_name")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_scorecard(checks: DataFrame) -> DataFrame:
    """Checks and passes per dimension and overall, with the pass percentage."""
    rolled = checks.rollup("dimension").agg(
        F.count(F.lit(1)).alias("checks"), F.count_if(F.col("status") == "PASS").alias("passed")
    )
    return rolled.select(
        F.coalesce(F.col("dimension"), F.lit("overall")).alias("dimension"),
        "checks",
        "passed",
        round_ratio(F.col("passed") * 100, F.col("checks")).cast("double").alias("score_pct"),
    )
