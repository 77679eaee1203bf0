"""Retail reports over time, customers and baskets, from typed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import double_from_cents
from tessera.plans.retail.analytics import dimension_copies, profit, revenue


def region_month_trend(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Per store region and calendar month: revenue, profit, and revenue's change on the month before and on the
    same month a year earlier, in percent.

    Lines are summed per store and month before they meet the stores. The result has one row per region and month, so
    looking up earlier months is a join of small tables.
    """
    dated = lines.filter("transaction_date is not null and store_key is not null")
    per_store = dated.groupBy("store_key", F.trunc("transaction_date", "month").alias("month")).agg(
        F.sum(revenue()).alias("r"), F.sum(profit()).alias("p")
    )
    regions = dimension_copies(stores, ["store_key", "store_region"], "store_key")
    months = per_store.join(regions, "store_key").groupBy("store_region", "month").agg(
        F.sum(F.col("r") * F.col("copies")).alias("r"), F.sum(F.col("p") * F.col("copies")).alias("p")
    )
    out = months
    for name, back in (("month_change_pct", 1), ("year_change_pct", 12)):
        earlier = months.select(
            F.col("store_region").alias("earlier_region"), F.add_months("month", back).alias("later"), F.col("r").alias(name)
        )
        same = F.col("store_region").eqNullSafe(F.col("earlier_region")) & (F.col("month") == F.col("later"))
        out = out.join(earlier, same, "left").drop("earlier_region", "later")
    change = {c: F.try_divide((F.col("r") - F.col(c)).cast("double"), F.col(c).cast("double")) * 100
              for c in ("month_change_pct", "year_change_pct")}
    return out.select(
        "store_region", "month", double_from_cents("r").alias("revenue"), double_from_cents("p").alias("profit"),
        *[c.alias(name) for name, c in change.items()],
    )


def customer_cohorts(lines: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: the cohort's customers, those who bought then, and their share."""
    bought = lines.filter("customer_key is not null and transaction_date is not null").select(
        "customer_key", F.trunc("transaction_date", "month").alias("month")
    ).distinct()
    first = bought.groupBy("customer_key").agg(F.min("month").alias("cohort_month"))
    since = F.round(F.months_between("month", "cohort_month")).cast("int")
    active = bought.join(first, "customer_key").groupBy("cohort_month", since.alias("months_since")).agg(
        F.count("*").alias("active_customers")
    )
    sizes = active.filter("months_since = 0").select("cohort_month", F.col("active_customers").alias("cohort_size"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def loss_leader_review(lines: DataFrame) -> DataFrame:
    """SKUs sold below cost: their lines, the money lost, and how many of the orders still made a profit."""
    below = F.coalesce(F.col("price_cents") < F.col("cost_cents"), F.lit(False))
    known = lines.filter("sku_number is not null")
    per_sku = known.groupBy("sku_number").agg(
        F.count("*").alias("line_count"), F.count_if(below).alias("below_cost_lines"), F.sum(F.when(below, -profit())).alias("loss")
    ).filter("below_cost_lines > 0")
    orders = known.filter(below & F.col("order_number").isNotNull()).select("sku_number", "order_number").distinct()
    earned = lines.filter("order_number is not null").groupBy("order_number").agg((F.sum(profit()) > 0).alias("profitable"))
    counts = orders.join(earned, "order_number").groupBy("sku_number").agg(
        F.count("*").alias("loss_orders"), F.count_if("profitable").alias("profitable_orders")
    )
    return per_sku.join(counts, "sku_number", "left").select(
        "sku_number", "line_count", "below_cost_lines", double_from_cents("loss").alias("loss"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("loss_orders", "profitable_orders")],
    )


def product_pairs(lines: DataFrame) -> DataFrame:
    """SKUs bought in the same order, with how often, and how much more often than by chance (``lift``).

    Lines are shuffled once, into one set of SKUs per order. Pairs are made within these sets, and partial sums per pair
    leave each task.
    """
    sold = lines.filter("order_number is not null and sku_number is not null")
    total = sold.select("order_number").distinct().agg(F.count("*")).scalar()
    baskets = sold.groupBy("order_number").agg(F.collect_set("sku_number").alias("skus"))
    one = baskets.select("skus", F.explode("skus").alias("sku_a"))
    per_sku = one.groupBy("sku_a").agg(F.count("*").alias("orders"))
    together = one.select("sku_a", F.explode("skus").alias("sku_b")).filter("sku_a < sku_b").groupBy("sku_a", "sku_b").agg(
        F.count("*").alias("orders_together")
    )
    for s in "ab":
        together = together.join(per_sku.select(F.col("sku_a").alias(f"sku_{s}"), F.col("orders").alias(f"orders_{s}")), f"sku_{s}")
    lift = F.col("orders_together") * total / (F.col("orders_a") * F.col("orders_b"))
    return together.select("sku_a", "sku_b", "orders_together", "orders_a", "orders_b", lift.cast("double").alias("lift"))
