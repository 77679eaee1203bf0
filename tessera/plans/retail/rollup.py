"""Daily sales per store, kept current as lines arrive.

A refresh streams the files that arrived since the last one. Sales are told
apart by a digest of all their columns but the landing time, so a line that is
delivered again, however late, counts once. Three tables live in the rollup's
folder, each split by the month of sale:

- ``sales``: each sale once with its digest, by batch. A batch looks up digests in the months of its own sales only.
- ``additions``: what each batch adds per day and store.
- ``daily_sales``: the published table. A batch rewrites the months it adds to, from the additions.

Every write replaces exactly what the same batch wrote before. So a batch that
stopped half-way is simply done again from the stream's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import double_from_cents, parse_timestamp
from tessera.plans.retail.analytics import profit, revenue, typed_lines
from tessera.streaming import run_batches

#: What makes a sale: every landed column but the landing time.
SALE_COLUMNS = [
    "date", "order_number", "product_name", "sku_number", "quantity", "cost", "price", "store_key", "cust_key", "customer_name",
]
SALES_SCHEMA = (
    "sale_key binary, sale_date date, store_key long, quantity int, revenue long, profit long, sale_month date, batch long"
)
ADDITIONS_SCHEMA = "store_key long, sales long, units long, revenue long, profit long, sale_date date, sale_month date, batch long"
DAILY_SCHEMA = "store_key long, sales long, units long, revenue double, profit double, sale_date date, sale_month date"


def sale_key(raw: DataFrame) -> Column:
    """SHA-256 over all of a sale's columns; NULL, ``''`` and missing text differ, 0.0 and -0.0 do not."""
    kinds = dict(raw.dtypes)
    values = [(F.col(c) + F.lit(0.0)).alias(c) if kinds[c] == "double" else F.col(c) for c in SALE_COLUMNS]
    return F.unhex(F.sha2(F.to_json(F.struct(*values)), 256))


def sales_of(raw: DataFrame) -> DataFrame:
    """Each sale of these lines once: key, day, month, store and exact amounts in cents."""
    lines = typed_lines(raw.withColumn("sale_key", sale_key(raw)), keep=["sale_key"])
    return lines.select(
        "sale_key", F.to_date("transaction_date").alias("sale_date"), "store_key", "quantity",
        revenue().alias("revenue"), profit().alias("profit"), F.trunc("transaction_date", "month").alias("sale_month"),
    ).dropDuplicates(["sale_key"])


def _replace(df: DataFrame, path: str, *partitions: str) -> None:
    """Replace the partitions that ``df`` has rows of; Spark splits large ones over several files."""
    spread = df.hint("rebalance", *[F.col(p) for p in partitions])
    spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


def _in_months(table: DataFrame, months: list) -> DataFrame:
    known = [m for m in months if m is not None]
    return table.filter(F.col("sale_month").isin(known) | (F.lit(None in months) & F.col("sale_month").isNull()))


def add_batch(lines: DataFrame, batch: int, folder: str) -> None:
    """Add one batch of landed lines to the rollup in ``folder``; doing it again changes nothing."""
    spark = lines.sparkSession
    fresh = sales_of(lines).withColumn("batch", F.lit(batch).cast("long"))
    if batch:  # the first one has no earlier months to look at, so its lines are read once
        month = F.trunc(parse_timestamp("date"), "month").alias("month")
        months = [r["month"] for r in lines.select(month).distinct().collect()]  # of the calendar, so few
        known = spark.read.schema(SALES_SCHEMA).parquet(f"{folder}/sales").filter(F.col("batch") < batch)
        fresh = fresh.join(_in_months(known, months).select("sale_key"), "sale_key", "left_anti")
    _replace(fresh, f"{folder}/sales", "sale_month", "batch")
    written = spark.read.schema(SALES_SCHEMA).parquet(f"{folder}/sales").filter(F.col("batch") == batch)
    added = written.groupBy("sale_month", "batch", "sale_date", "store_key").agg(
        F.count("*").alias("sales"), F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit")
    )
    _replace(added, f"{folder}/additions", "sale_month", "batch")
    additions = spark.read.schema(ADDITIONS_SCHEMA).parquet(f"{folder}/additions").filter(F.col("batch") <= batch)
    changed = _in_months(additions, months) if batch else additions
    daily = changed.groupBy("sale_month", "sale_date", "store_key").agg(
        F.sum("sales").alias("sales"), F.sum("units").alias("units"),
        double_from_cents(F.sum("revenue")).alias("revenue"), double_from_cents(F.sum("profit")).alias("profit"),
    )
    _replace(daily, f"{folder}/daily_sales", "sale_month")


def refresh_daily_sales(spark: SparkSession, source: str, folder: str, schema: T.StructType | str,
                        max_files_per_batch: int | None = None) -> DataFrame:
    """Add the line files that arrived in ``source`` since the last refresh; returns the whole daily table.

    One row per ``sale_date`` and ``store_key``, NULL being a value of either. Late sales are added to their day.
    """
    run_batches(spark, source, f"{folder}/_checkpoint", schema, lambda lines, batch: add_batch(lines, batch, folder), max_files_per_batch)
    return daily_sales(spark, folder)


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The published table of the rollup in ``folder``."""
    table = spark.read.schema(DAILY_SCHEMA).parquet(f"{folder}/daily_sales")
    return table.select("sale_date", "store_key", "sales", "units", "revenue", "profit")
