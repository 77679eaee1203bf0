"""Landed retail lines as a star schema: one fact per sale, one dimension row per key.

Every fact finds exactly one row in each dimension, so joins neither lose nor
multiply sales. Keys that no dimension knows become ``unknown`` or -1, and are
listed for follow-up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import sinks
from tessera.functions import double_from_cents
from tessera.plans.retail import analytics as A

UNKNOWN_PRODUCT = "unknown"
UNKNOWN_STORE = -1


def dimension(rows: DataFrame, key: str, attributes: Sequence[str], unknown: str | int) -> DataFrame:
    """One row per value of ``key`` and one for ``unknown``, whose attributes are NULL.

    Of several rows with one key, the smallest by its attributes in order supplies them all.
    """
    known = rows.filter(F.col(key).isNotNull() & (F.col(key) != F.lit(unknown)))
    chosen = known.groupBy(key).agg(F.min(F.struct(*attributes)).alias("of")).select(key, "of.*")
    return chosen.unionByName(rows.sparkSession.range(1).select(F.lit(unknown).cast(rows.schema[key].dataType).alias(key)), allowMissingColumns=True)


def product_dimension(products: DataFrame) -> DataFrame:
    """Catalog products by ``product_key``, their SKU without outer spaces."""
    return dimension(
        products.withColumn("product_key", F.trim("sku_number")), "product_key", ["product_name", "product_type", "product_family"], UNKNOWN_PRODUCT
    )


def store_dimension(stores: DataFrame) -> DataFrame:
    return dimension(stores, "store_key", [c for c in stores.columns if c != "store_key"], UNKNOWN_STORE)


def sales(raw: DataFrame) -> DataFrame:
    """One typed row per sale: lines that agree on all but their landing time are deliveries of the same one."""
    lines = A.typed_lines(raw.drop("ingested_at").distinct())
    return lines.select(
        F.to_date("transaction_date").alias("sale_date"), "order_number", F.trim("sku_number").alias("sku"), F.col("store_key").alias("store"),
        F.col("customer_key").alias("cust_key"), "quantity", double_from_cents(A.revenue()).alias("revenue"), double_from_cents(A.profit()).alias("profit"),
    )


def sales_facts(sold: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Sales with their keys in both dimensions."""
    return (
        sold.join(products.select("product_key"), F.col("sku") == F.col("product_key"), "left")
        .join(stores.select("store_key"), F.col("store") == F.col("store_key"), "left")
        .select(
            "sale_date", "order_number", F.coalesce("product_key", F.lit(UNKNOWN_PRODUCT)).alias("product_key"),
            F.coalesce("store_key", F.lit(UNKNOWN_STORE).cast("long")).alias("store_key"), "cust_key", "quantity", "revenue", "profit",
        )
    )


def unknown_keys(sold: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """SKUs and store keys of sales that no dimension knows (``dimension``, ``key``), with their number of ``sales``."""
    def missing(name: str, column: str, known: DataFrame, key: str) -> DataFrame:
        counted = sold.groupBy(column).agg(F.count("*").alias("sales"))
        return counted.join(known, F.col(column) == F.col(key), "left_anti").select(
            F.lit(name).alias("dimension"), F.col(column).cast("string").alias("key"), "sales"
        )

    return missing("product", "sku", products, "product_key").unionAll(missing("store", "store", stores, "store_key"))


def run_star_job(spark: SparkSession, raw: DataFrame, stores: DataFrame, products: DataFrame, out: str) -> DataFrame:
    """Write both dimensions, the facts and the list of unknown keys below ``out``; returns the facts.

    Raises an error if joining the facts to both dimensions changes the number of sales.
    """
    sinks.run_together(
        lambda: sinks.write_parquet(product_dimension(products), f"{out}/products"),
        lambda: sinks.write_parquet(store_dimension(stores), f"{out}/stores"),
        lambda: sinks.write_parquet(sales(raw), f"{out}/sales"),
    )
    by_product, by_store, sold = (spark.read.parquet(f"{out}/{name}") for name in ("products", "stores", "sales"))
    sinks.run_together(
        lambda: sinks.write_parquet(sales_facts(sold, by_product, by_store), f"{out}/facts"),
        lambda: sinks.write_parquet(unknown_keys(sold, by_product, by_store), f"{out}/unknown_keys"),
    )
    facts = spark.read.parquet(f"{out}/facts")
    joined = facts.join(by_product, "product_key").join(by_store, "store_key").count()
    if not joined == facts.count() == sold.count():
        raise RuntimeError("joining the facts to their dimensions loses or multiplies sales")
    return facts
