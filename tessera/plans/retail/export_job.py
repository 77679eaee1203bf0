"""The whole retail run from raw CSV exports, with results published by name.

A file that was sent again replaces its earlier version. Cells that do not fit
their type are counted per file and never stop the run or drop a line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import sinks
from tessera.functions import double_from_cents
from tessera.plans.retail import analytics as A
from tessera.plans.retail import checks as C
from tessera.plans.retail.landing import landed_lines

TOP_PRODUCTS_VIEW = "top_10_products_by_revenue"
TOP_REGIONS_TABLE = "top_3_regions_by_profit"


def current_files(exports: DataFrame) -> DataFrame:
    """The latest version of each file; of those exported at the same time, the one with the highest id."""
    latest = exports.groupBy("file_name").agg(F.max(F.struct("exported_at", "export_id")).alias("latest"))
    # Only ids are compared, so no file's text travels.
    return exports.join(latest.select(F.col("latest.export_id").alias("export_id")), "export_id", "left_semi")


def file_report(files: DataFrame, landed: DataFrame) -> DataFrame:
    """One row per file: its lines, the cells that did not fit, and its revenue (0 without lines)."""
    cells = F.size(F.array_remove("misfits", "record"))
    priced = A.typed_lines(landed.withColumn("cells", cells), keep=["export_id", "cells"])
    sums = priced.groupBy("export_id").agg(
        F.count("*").alias("line_count"), F.sum("cells").alias("misfit_cells"), F.sum(A.revenue()).alias("revenue")
    )
    filled = {"line_count": 0, "misfit_cells": 0, "revenue": 0}
    return files.select("file_name", "export_id").join(sums, "export_id", "left").fillna(filled).select(
        "file_name", "export_id", "line_count", "misfit_cells", double_from_cents(F.col("revenue")).alias("revenue")
    )


def run_export_job(spark: SparkSession, exports: DataFrame, stores: DataFrame, products: DataFrame, out: str, as_of: dt.date) -> DataFrame:
    """Load the current files, check and rank their lines, publish the rankings, and account for every file.

    The product ranking becomes the view ``top_10_products_by_revenue`` and the region ranking the table
    ``top_3_regions_by_profit``; both are read back by name for their CSV exports. Below ``out`` lie the landed lines, the
    NULL and business-rule counts, both rankings, their CSV exports and the report per file, which is returned.
    """
    files = current_files(exports)
    sinks.write_parquet(landed_lines(files), f"{out}/lines")
    landed = spark.read.parquet(f"{out}/lines")
    lines = A.typed_lines(landed)
    sinks.run_together(
        lambda: sinks.write_parquet(C.line_quality_counts(lines, as_of), f"{out}/quality/line_counts", files=1),
        lambda: sinks.write_parquet(A.top_products(lines, products), f"{out}/top_products"),
        lambda: sinks.save_table(A.top_regions(lines, stores), TOP_REGIONS_TABLE, path=f"{out}/top_regions"),
        lambda: sinks.write_parquet(file_report(files, landed), f"{out}/files"),
    )
    sinks.publish_view(spark.read.parquet(f"{out}/top_products"), TOP_PRODUCTS_VIEW)
    nulls, rules = C.reports_from_counts(spark.read.parquet(f"{out}/quality/line_counts"), as_of)
    sinks.run_together(
        lambda: sinks.write_parquet(nulls, f"{out}/quality/null_profile", files=1),
        lambda: sinks.write_parquet(rules, f"{out}/quality/rule_checks", files=1),
        *[
            lambda name=name: sinks.write_csv(spark.sql(f"SELECT * FROM {name}"), f"{out}/csv/{name}", files=1)
            for name in (TOP_PRODUCTS_VIEW, TOP_REGIONS_TABLE)
        ],
    )
    return spark.read.parquet(f"{out}/files")
