"""Retail analytics over a sales-line fact table and store and product dimensions.

Input is the typed line table of :func:`typed_lines`. Money is carried as
whole cents in ``long`` columns, so every product and sum is exact integer
arithmetic (no rounding, no dependence on row order or partitioning) at the
speed of plain numbers; results become decimals or doubles only in the last
projection. A total beyond 64-bit cents (92 quadrillion) raises an error under
Spark's default ANSI mode instead of going missing.

Scale notes. The fact table is the only large input. Where the result is per
product or per store, facts are aggregated per key *before* the dimension
join, so partial (map-side) aggregation absorbs hot keys and only one row per
key and task crosses the network. A dimension listed twice multiplies its
facts, which is applied as a multiplicity column instead of duplicating
fact rows. Join strategies are left to Catalyst and adaptive execution,
which broadcast a side only when its measured size is under the configured
threshold and otherwise fall back to a sort-merge join with skew splitting.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import (
    cents,
    cents_times,
    days_between,
    double_from_cents,
    money_from_cents,
    parse_timestamp,
    percent,
    round_ratio,
    unit_cents,
)
from tessera.operators.relational import group_share, top_k

# Store left out of product rankings by default.
EXCLUDED_STORE = 443
PRODUCT_KEYS = ["sku_number", "product_name", "product_type", "product_family"]
# The published columns of a typed line, in order.
TYPED_COLUMNS = [
    "transaction_date",
    "order_number",
    "sku_number",
    "quantity",
    "cost_per_unit",
    "price_per_unit",
    "store_key",
    "customer_key",
]


def typed_lines(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Raw landed lines to typed, renamed lines.

    ``transaction_date`` must match ``yyyy-MM-dd HH:mm:ss.SSS`` exactly or is
    NULL; unit cost and price are rounded half away from zero to cents.
    Nothing is trimmed or recased; NULL stays NULL. Columns named in ``keep``
    are carried unchanged after the typed ones, followed by ``cost_cents`` and
    ``price_cents``: the same unit amounts as whole cents, which the
    analytics use for exact integer arithmetic.
    """
    return raw.select(
        parse_timestamp("date").alias("transaction_date"),
        F.col("order_number"),
        F.col("sku_number"),
        F.col("quantity"),
        cents("cost").alias("cost_per_unit"),
        cents("price").alias("price_per_unit"),
        F.col("store_key"),
        F.col("cust_key").alias("customer_key"),
        *keep,
        unit_cents("cost").alias("cost_cents"),
        unit_cents("price").alias("price_cents"),
    )


def revenue() -> Column:
    """Line revenue in cents."""
    return cents_times("quantity", "price_cents")


def line_cost() -> Column:
    """Line cost in cents."""
    return cents_times("quantity", "cost_cents")


def profit() -> Column:
    """Line profit in cents."""
    return cents_times("quantity", F.col("price_cents") - F.col("cost_cents"))


def line_measures(lines: DataFrame) -> DataFrame:
    """Per line: exact revenue, cost and profit, and the margin in percent."""
    return lines.select(
        "order_number",
        "sku_number",
        "quantity",
        "price_per_unit",
        "cost_per_unit",
        revenue().alias("r"),
        line_cost().alias("c"),
        profit().alias("p"),
    ).select(
        "order_number",
        "sku_number",
        "quantity",
        "price_per_unit",
        "cost_per_unit",
        money_from_cents("r").alias("revenue"),
        money_from_cents("c").alias("line_cost"),
        money_from_cents("p").alias("profit"),
        percent("p", "r").cast("decimal(20,2)").alias("margin_pct"),
    )


def _money(c: Column) -> Column:
    """A total in cents as the published double amount."""
    return double_from_cents(c)


def dimension_copies(dim: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Distinct dimension rows with ``copies``, the number of times each is listed.

    Joining facts to this instead of the raw dimension keeps the fact rows
    single while still counting a row listed n times n times.
    """
    return dim.filter(F.col(key).isNotNull()).groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))


def _product_sales(lines: DataFrame, exclude_stores: Sequence[int]) -> DataFrame:
    return _kept_lines(lines, exclude_stores).groupBy("sku_number").agg(
        F.sum(revenue()).alias("revenue"),
        F.sum("quantity").alias("units"),
        F.count_distinct("order_number").alias("total_orders"),
        F.count_distinct("store_key").alias("stores_sold_in"),
    )


def product_revenue(
    lines: DataFrame, products: DataFrame, exclude_stores: Sequence[int] = (EXCLUDED_STORE,)
) -> DataFrame:
    """Per catalog product: exact revenue and units, distinct orders and stores.

    Lines of the excluded stores and lines with no store drop out. SKUs match
    the catalog as exact text; a SKU listed n times counts its lines n times.
    """
    sales = _product_sales(lines, exclude_stores)
    catalog = dimension_copies(products, PRODUCT_KEYS, "sku_number")
    joined = sales.join(catalog, "sku_number")
    rev = F.col("revenue") * F.col("copies")
    units = F.col("units") * F.col("copies")
    return joined.select(
        *PRODUCT_KEYS,
        rev.alias("revenue_cents"),
        units.alias("total_units_sold"),
        "total_orders",
        "stores_sold_in",
    )


def _product_columns(df: DataFrame) -> DataFrame:
    return df.select(
        *PRODUCT_KEYS,
        _money(F.col("revenue_cents")).alias("total_sales_revenue"),
        F.col("total_units_sold").cast("bigint"),
        F.col("total_orders").cast("bigint"),
        F.col("stores_sold_in").cast("bigint"),
        round_ratio(F.col("revenue_cents"), F.col("total_units_sold").cast("decimal(20,0)") * 100)
        .cast("double")
        .alias("avg_price_per_unit"),
    )


def _above(min_revenue: float) -> Column:
    """Revenue strictly above an amount, compared exactly in cents."""
    return F.col("revenue_cents").cast("decimal(20,0)") > F.lit(Decimal(repr(min_revenue)) * 100)


def products_over_threshold(
    lines: DataFrame,
    products: DataFrame,
    exclude_stores: Sequence[int] = (EXCLUDED_STORE,),
    min_revenue: float = 500000,
) -> DataFrame:
    """Every product whose revenue is strictly above ``min_revenue``; no order, no cap."""
    p = product_revenue(lines, products, exclude_stores)
    return _product_columns(p.filter(_above(min_revenue)))


def _kept_lines(lines: DataFrame, exclude_stores: Sequence[int]) -> DataFrame:
    return lines.filter(
        F.col("store_key").isNotNull()
        & ~F.col("store_key").isin(list(exclude_stores))
        & F.col("sku_number").isNotNull()
    )


def top_products(
    lines: DataFrame,
    products: DataFrame,
    exclude_stores: Sequence[int] = (EXCLUDED_STORE,),
    min_revenue: float = 500000,
    k: int = 10,
) -> DataFrame:
    """The ``k`` products with the highest revenue above ``min_revenue``.

    Ties are broken by the four product columns ascending (NULL first).
    Ranking needs only revenue, so products are ranked from per-SKU sums
    (one partial aggregation, no distinct counting). Distinct orders and
    stores are then counted for the lines of the winning SKUs alone, joined
    to the at most ``k`` winners, whose broadcast is bounded by ``k``
    whatever the data size.
    """
    kept = _kept_lines(lines, exclude_stores)
    sums = kept.groupBy("sku_number").agg(F.sum(revenue()).alias("revenue"), F.sum("quantity").alias("units"))
    catalog = dimension_copies(products, PRODUCT_KEYS, "sku_number")
    candidates = sums.join(catalog, "sku_number").select(
        *PRODUCT_KEYS,
        (F.col("revenue") * F.col("copies")).alias("revenue_cents"),
        (F.col("units") * F.col("copies")).alias("total_units_sold"),
    )
    order = [F.col("revenue_cents").desc(), *[F.col(c).asc() for c in PRODUCT_KEYS]]
    best = top_k(candidates.filter(_above(min_revenue)), order, k)
    # Every winner has lines (its revenue comes from them), so an inner join
    # to the winners keeps them all; a SKU listed twice matches both rows.
    winners_lines = kept.select("sku_number", "order_number", "store_key").join(F.broadcast(best), "sku_number")
    counted = winners_lines.groupBy(*PRODUCT_KEYS, "revenue_cents", "total_units_sold").agg(
        F.count_distinct("order_number").alias("total_orders"),
        F.count_distinct("store_key").alias("stores_sold_in"),
    )
    return _product_columns(counted.orderBy(*order))


def _region_lines(lines: DataFrame, stores: DataFrame) -> DataFrame:
    regions = dimension_copies(stores, ["store_key", "store_region"], "store_key")
    return lines.join(regions, "store_key")


def top_regions(lines: DataFrame, stores: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` store regions with the highest profit, with their measures.

    No store is excluded. Regions are compared exactly as stored; a store
    listed n times counts its lines n times. Ties go to the region name
    ascending, NULL first.
    """
    j = _region_lines(lines, stores)
    m = F.col("copies")
    agg = j.groupBy("store_region").agg(
        F.sum(profit() * m).alias("p"),
        F.sum(revenue() * m).alias("r"),
        F.sum(line_cost() * m).alias("c"),
        F.sum(F.col("quantity").cast("long") * m).alias("total_units_sold"),
        F.count_distinct("order_number").alias("total_orders"),
        F.count_distinct("store_key").alias("store_count"),
        F.count_distinct("customer_key").alias("unique_customers"),
    )
    best = top_k(agg, [F.col("p").desc_nulls_last(), F.col("store_region").asc_nulls_first()], k)
    return best.select(
        "store_region",
        _money(F.col("p")).alias("total_profit"),
        _money(F.col("r")).alias("total_revenue"),
        _money(F.col("c")).alias("total_cost"),
        percent("p", "r").cast("double").alias("profit_margin_pct"),
        F.col("total_units_sold").cast("bigint"),
        "total_orders",
        "store_count",
        "unique_customers",
    )


def region_revenue_share(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue per store region and its percentage of all joined revenue.

    Lines are summed per store first, so only one row per store and task
    meets the store dimension, whichever join strategy Spark picks.
    """
    per_store = lines.filter(F.col("store_key").isNotNull()).groupBy("store_key").agg(F.sum(revenue()).alias("r"))
    regions = dimension_copies(stores, ["store_key", "store_region"], "store_key")
    per_region = (
        per_store.join(regions, "store_key")
        .groupBy("store_region")
        .agg(F.sum(F.col("r") * F.col("copies")).alias("r"))
    )
    total = per_region.agg(F.sum("r")).scalar()
    return per_region.select(
        "store_region",
        _money(F.col("r")).alias("revenue"),
        percent("r", total).cast("double").alias("share_pct"),
    )


def approx_region_reach(lines: DataFrame, stores: DataFrame, rsd: float = 0.015) -> DataFrame:
    """Approximate distinct customers and orders per region (HyperLogLog++).

    Each task keeps one fixed-size sketch per region instead of every
    distinct value, and only sketches cross the network. The default ``rsd``
    selects 2^13 registers, a standard error near 1.2%, so estimates stay well
    within 5% of the exact counts; finer settings make every row update of
    Spark's sketch noticeably dearer for little gain.
    """
    regions = stores.filter(F.col("store_key").isNotNull()).select("store_key", "store_region").distinct()
    return (
        lines.select("store_key", "customer_key", "order_number")
        .join(regions, "store_key")
        .groupBy("store_region")
        .agg(
            F.approx_count_distinct("customer_key", rsd).cast("double").alias("approx_customers"),
            F.approx_count_distinct("order_number", rsd).cast("double").alias("approx_orders"),
        )
    )


def sales_overview(lines: DataFrame) -> DataFrame:
    """One row: lines, total revenue, revenue per line, date span and lines per day."""
    agg = lines.agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(revenue()).alias("total"),
        F.min("transaction_date").alias("earliest"),
        F.max("transaction_date").alias("latest"),
    )
    span = days_between("latest", "earliest")
    return agg.select(
        "line_count",
        _money(F.col("total")).alias("total_revenue"),
        round_ratio(F.col("total"), F.col("line_count").cast("decimal(20,0)") * 100).cast("double").alias("revenue_per_line"),
        "earliest",
        "latest",
        span.alias("days_span"),
        round_ratio(F.col("line_count"), span).cast("double").alias("lines_per_day"),
    )


def catalog_coverage(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct catalog SKUs, how many of them sold, and the share sold."""
    catalog = products.select("sku_number").filter(F.col("sku_number").isNotNull()).distinct()
    sold = (
        lines.select("sku_number")
        .filter(F.col("sku_number").isNotNull())
        .distinct()
        .join(catalog, "sku_number", "left_semi")
    )
    sold_count = sold.agg(F.count(F.lit(1))).scalar()
    return catalog.agg(F.count(F.lit(1)).alias("catalog_skus")).select(
        "catalog_skus",
        sold_count.alias("sold_skus"),
        percent(sold_count, F.col("catalog_skus")).cast("double").alias("coverage_pct"),
    )


def stores_by_region(stores: DataFrame) -> DataFrame:
    """Stores per region (as stored) and each region's share of all store rows."""
    return group_share(stores, "store_region", "store_count", "share_pct")


def store_totals(lines: DataFrame) -> DataFrame:
    """Per store key (NULL a group): lines, units, revenue, profit, orders, customers."""
    agg = lines.groupBy("store_key").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").alias("units"),
        F.sum(revenue()).alias("r"),
        F.sum(profit()).alias("p"),
        F.count_distinct("order_number").alias("orders"),
        F.count_distinct("customer_key").alias("customers"),
    )
    return agg.select(
        "store_key",
        "line_count",
        F.col("units").cast("bigint"),
        _money(F.col("r")).alias("revenue"),
        _money(F.col("p")).alias("profit"),
        "orders",
        "customers",
    )


def daily_sales(lines: DataFrame) -> DataFrame:
    """Per calendar day of sale (NULL for unparsed times): lines, units, revenue."""
    agg = lines.groupBy(F.to_date("transaction_date").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").alias("units"),
        F.sum(revenue()).alias("r"),
    )
    return agg.select("sale_date", "line_count", F.col("units").cast("bigint"), _money(F.col("r")).alias("revenue"))


def dataset_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row counts of named datasets, one row each, in the given order."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("dataset"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


__all__ = [
    "EXCLUDED_STORE",
    "approx_region_reach",
    "catalog_coverage",
    "daily_sales",
    "dataset_profile",
    "dimension_copies",
    "line_measures",
    "product_revenue",
    "products_over_threshold",
    "region_revenue_share",
    "sales_overview",
    "store_totals",
    "stores_by_region",
    "top_products",
    "top_regions",
    "typed_lines",
]
