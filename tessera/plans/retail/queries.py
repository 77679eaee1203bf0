"""Retail queries over a folder of landed tables.

Each function takes a session and the folder holding ``txn_lines``,
``store_details`` and ``product_catalog`` and returns a lazy DataFrame (the
job functions also write their outputs first). Default parameters: store 443
left out of product rankings, a 500,000 revenue threshold, the ten best
products and the three best regions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import sinks
from tessera.plans.retail import analytics as A
from tessera.plans.retail import assortments
from tessera.plans.retail import checks as C
from tessera.plans.retail import trends as T
from tessera.plans.retail.buyers import buyers_by_period, daily_buyers
from tessera.plans.retail.export_job import run_export_job
from tessera.plans.retail.star import run_star_job
from tessera.session import run_folder
from tessera.sources.landed import LANDED_SCHEMAS
from tessera.sources.tables import read_named

RULES_AS_OF = dt.date(2025, 1, 1)


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "txn_lines")


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return A.typed_lines(_raw(spark, folder))


def _stores(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "store_details")


def _products(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "product_catalog")


def typed_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines typed and renamed, sale time parsed, unit money in cents."""
    return _lines(spark, folder).select(*A.TYPED_COLUMNS)


def line_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Every typed line with revenue, cost, profit and margin."""
    return A.line_measures(_lines(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-selling products above 500,000 outside store 443."""
    return A.top_products(_lines(spark, folder), _products(spark, folder))


def products_over_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Every product above 100,000 revenue outside store 443, unranked."""
    return A.products_over_threshold(_lines(spark, folder), _products(spark, folder), min_revenue=100000)


def top_regions(spark: SparkSession, folder: str) -> DataFrame:
    """The three store regions with the highest profit."""
    return A.top_regions(_lines(spark, folder), _stores(spark, folder))


def sales_overview(spark: SparkSession, folder: str) -> DataFrame:
    """One-row overview: lines, total revenue, revenue per line, date span and lines per day."""
    return A.sales_overview(_lines(spark, folder))


def catalog_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of distinct catalog SKUs that sold at least once."""
    return A.catalog_coverage(_lines(spark, folder), _products(spark, folder))


def stores_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Store rows per region as stored, with each region's share of all store rows."""
    return A.stores_by_region(_stores(spark, folder))


def region_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per store region and its percentage of all revenue that joins a store."""
    return A.region_revenue_share(_lines(spark, folder), _stores(spark, folder))


def store_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per store key (NULL a group): lines, units, revenue, profit, distinct orders and customers."""
    return A.store_totals(_lines(spark, folder))


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, units and revenue per calendar day of sale; unparsed sale times form one NULL day."""
    return A.daily_sales(_lines(spark, folder))


def approx_region_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct customers and orders per store region, within a few percent."""
    return A.approx_region_reach(_lines(spark, folder), _stores(spark, folder))


def dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the three retail inputs."""
    return A.dataset_profile(
        {"transactions": _raw(spark, folder), "stores": _stores(spark, folder), "products": _products(spark, folder)}
    )


def transaction_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts and completeness of every typed line column, with a total row."""
    return C.transaction_null_profile(_lines(spark, folder))


def transaction_rule_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Lines breaking each business rule, with sales on or after 2025-01-01 as future."""
    return C.transaction_rule_checks(_lines(spark, folder), RULES_AS_OF)


def foreign_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose store or SKU matches no dimension row, and lines without a key."""
    return C.foreign_key_check(_raw(spark, folder), _stores(spark, folder), _products(spark, folder))


def orphan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines whose SKU is missing from the catalog, for follow-up."""
    return C.orphan_lines(_raw(spark, folder), _products(spark, folder))


def duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Sale values delivered in more than one row, with their first and last landing times."""
    return C.duplicate_lines(_raw(spark, folder))


def sales_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest and latest sale time, days between, and unparsed or missing sale times."""
    return C.sales_date_range(_raw(spark, folder))


def store_exclusion_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Lines kept, excluded and lost to NULL store keys by the store filter, against the total."""
    return C.store_exclusion_reconcile(_raw(spark, folder))


def dimension_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Store and product keys listed more than once, and whether the copies are identical."""
    return C.dimension_key_check(_stores(spark, folder), _products(spark, folder))


def transactions_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the landed lines carry every required column with its type."""
    return C.transactions_schema_check(spark, read_named(spark, folder, "txn_lines", infer=True))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale value once, with its first landing time and number of deliveries."""
    return C.deduplicated_lines(_raw(spark, folder))


def product_name_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Till product names that match no catalog name of their SKU."""
    return C.product_name_drift(_raw(spark, folder), _products(spark, folder))


def landing_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per band of days between sale and landing."""
    return C.landing_delay_profile(_raw(spark, folder))


def region_label_check(spark: SparkSession, folder: str) -> DataFrame:
    """Store region labels that are NULL or padded with spaces."""
    return C.region_label_check(_stores(spark, folder))


def key_skew_report(spark: SparkSession, folder: str) -> DataFrame:
    """The stores and SKUs holding the most lines, with their share of all lines."""
    return C.key_skew_report(_raw(spark, folder))


# Declared schemas of the landed retail inputs.
LINES_SCHEMA = LANDED_SCHEMAS["txn_lines"]
STORES_SCHEMA = LANDED_SCHEMAS["store_details"]
PRODUCTS_SCHEMA = LANDED_SCHEMAS["product_catalog"]


def read_retail_inputs(spark: SparkSession, folder: str, fmt: str = "parquet") -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three retail inputs read with declared schemas.

    For CSV a cell that does not fit its type becomes NULL and the run goes on.
    """
    from tessera.sources.files import read_csv_typed
    from tessera.sources.tables import table_path

    def read(name: str, schema: str) -> DataFrame:
        if fmt == "csv":
            return read_csv_typed(spark, f"{folder.rstrip('/')}/{name}.csv", schema)
        return spark.read.schema(schema).parquet(table_path(folder, name))

    return read("txn_lines", LINES_SCHEMA), read("store_details", STORES_SCHEMA), read("product_catalog", PRODUCTS_SCHEMA)


def run_retail_job(
    spark: SparkSession,
    raw: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    out: str,
    exclude_stores: tuple[int, ...] = (A.EXCLUDED_STORE,),
    min_revenue: float = 500000,
    top_k: int = 10,
    regions_k: int = 3,
) -> DataFrame:
    """The whole retail run; returns the dataset profile of inputs and results.

    Writes the NULL profile and business-rule counts of the typed lines, the
    product and region rankings as Parquet tables, and both rankings as CSV
    exports (from the Parquet copies, so each ranking is computed once).
    Quality findings are reported, never fatal.
    """
    from tessera import sinks

    lines = A.typed_lines(raw)
    results = {
        "top_products": A.top_products(lines, products, exclude_stores, min_revenue, top_k),
        "top_regions": A.top_regions(lines, stores, regions_k),
    }
    counts_path = f"{out}/quality/line_counts"
    sinks.run_together(
        lambda: sinks.write_parquet(C.line_quality_counts(lines, RULES_AS_OF), counts_path, files=1),
        *[lambda n=name, d=df: sinks.write_parquet(d, f"{out}/{n}") for name, df in results.items()],
    )
    nulls, rules = C.reports_from_counts(spark.read.parquet(counts_path), RULES_AS_OF)
    published = {name: spark.read.parquet(f"{out}/{name}") for name in results}
    sinks.run_together(
        lambda: sinks.write_parquet(nulls, f"{out}/quality/null_profile", files=1),
        lambda: sinks.write_parquet(rules, f"{out}/quality/rule_checks", files=1),
        *[lambda n=name, d=df: sinks.write_csv(d, f"{out}/csv/{n}", files=1) for name, df in published.items()],
    )
    return A.dataset_profile(
        {"transactions": raw, "stores": stores, "products": products, **published}
    )


def retail_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole retail run into a fresh run folder; returns the dataset profile."""
    from tessera.session import run_folder

    raw, stores, products = read_retail_inputs(spark, folder)
    return run_retail_job(spark, raw, stores, products, run_folder(spark, "retail-job"))


def retail_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole retail run from raw CSV exports; one row per file with its lines, misfits and revenue."""
    exports = read_named(spark, folder, "retail_exports")
    return run_export_job(spark, exports, _stores(spark, folder), _products(spark, folder), run_folder(spark, "retail-exports"), RULES_AS_OF)


def retail_star_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole modelling run from landed lines to a star schema; returns the fact table."""
    return run_star_job(spark, _raw(spark, folder), _stores(spark, folder), _products(spark, folder), run_folder(spark, "retail-star"))


def distinct_buyers_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Different customers per day, week, month, quarter and year, from each day's set of buyers, which is kept."""
    days = f"{run_folder(spark, 'daily-buyers')}/days"
    sinks.write_parquet(daily_buyers(_raw(spark, folder)), days)
    return buyers_by_period(spark.read.parquet(days))


def store_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Stores in four groups of similar product mix; each group's units per product are written beside."""
    out = run_folder(spark, "store-clusters")
    sinks.write_parquet(assortments.product_mix(read_named(spark, folder, "weekly_store_sales")), f"{out}/mix")
    mix = spark.read.parquet(f"{out}/mix")
    sinks.write_parquet(assortments.store_clusters(mix, assortments.grouped_stores(mix)), f"{out}/stores")
    stores = spark.read.parquet(f"{out}/stores")
    sinks.write_parquet(assortments.group_assortments(mix, stores), f"{out}/assortments")
    return stores


def region_month_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue and profit per region with their change over time."""
    return T.region_month_trend(_lines(spark, folder), _stores(spark, folder))


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers of each first-purchase month bought again later."""
    return T.customer_cohorts(_lines(spark, folder))


def loss_leader_review(spark: SparkSession, folder: str) -> DataFrame:
    """Products sold below cost and whether their orders still paid."""
    return T.loss_leader_review(_lines(spark, folder))


def product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Products bought together, with lift."""
    return T.product_pairs(_raw(spark, folder))
