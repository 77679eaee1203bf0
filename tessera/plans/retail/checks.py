"""Quality checks for retail lines and their dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import days_between, parse_timestamp, timestamp_literal
from tessera.operators.quality import (
    foreign_key_counts,
    key_repeats,
    null_profile,
    null_profile_aggs,
    null_profile_report,
    rule_count_aggs,
    rule_count_report,
    rule_counts,
    schema_report,
)
from tessera.operators.relational import status
from tessera.plans.retail.analytics import EXCLUDED_STORE, TYPED_COLUMNS

# Columns and types a landed retail line must carry.
RAW_LINE_TYPES = {
    "date": "string",
    "order_number": "bigint",
    "sku_number": "string",
    "quantity": "int",
    "cost": "double",
    "price": "double",
    "store_key": "bigint",
    "cust_key": "bigint",
}


# A unit amount is NULL exactly when its whole cents are, so NULLs of the
# decimal columns are counted on the cheaper integer columns.
NULL_SOURCE = {"cost_per_unit": "cost_cents", "price_per_unit": "price_cents"}


def _null_view(lines: DataFrame) -> DataFrame:
    """The typed columns for NULL counting."""
    return lines.select(*[F.col(NULL_SOURCE.get(c, c)).alias(c) for c in TYPED_COLUMNS])


def transaction_null_profile(lines: DataFrame) -> DataFrame:
    """NULLs per typed column and in total, with completeness and PASS/FAIL."""
    return null_profile(_null_view(lines), TYPED_COLUMNS)


def business_rules(as_of: dt.date) -> dict[str, Column]:
    """The retail business rules, each true when a line breaks it."""
    cutoff = timestamp_literal(dt.datetime.combine(as_of, dt.time()))
    return {
        "negative_quantity": F.col("quantity") < 0,
        "negative_price": F.col("price_cents") < 0,
        "price_below_cost": F.col("price_cents") < F.col("cost_cents"),
        "negative_cost": F.col("cost_cents") < 0,
        "future_date": F.col("transaction_date") >= cutoff,
    }


def transaction_rule_checks(lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Lines breaking each business rule; a rule on a NULL operand is not broken."""
    return rule_counts(lines, business_rules(as_of))


def line_quality_counts(lines: DataFrame, as_of: dt.date) -> DataFrame:
    """One row holding every count behind the NULL profile and the rule checks.

    Both reports come from this row, so the lines are scanned once.
    """
    view = lines.select(*[F.col(NULL_SOURCE.get(c, c)).alias(c) for c in TYPED_COLUMNS], "price_cents", "cost_cents")
    return view.agg(*null_profile_aggs(TYPED_COLUMNS), *rule_count_aggs(business_rules(as_of)))


def reports_from_counts(counts: DataFrame, as_of: dt.date) -> tuple[DataFrame, DataFrame]:
    """The NULL profile and rule checks from :func:`line_quality_counts`."""
    return null_profile_report(counts, TYPED_COLUMNS), rule_count_report(counts, list(business_rules(as_of)))


def foreign_key_check(raw_lines: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Orphan and NULL keys of lines against the store and product dimensions."""
    parts = []
    for relationship, key, dim in (("store", "store_key", stores), ("product", "sku_number", products)):
        counts = foreign_key_counts(raw_lines.select(key), key, dim)
        parts.append(
            counts.select(
                F.lit(relationship).alias("relationship"),
                "checked",
                "orphan_count",
                "null_key_count",
                status(F.col("orphan_count") == 0).alias("status"),
            )
        )
    return parts[0].unionByName(parts[1])


def orphan_lines(raw_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose SKU is not NULL and matches no catalog SKU as exact text."""
    skus = products.select("sku_number").filter(F.col("sku_number").isNotNull()).distinct()
    return (
        raw_lines.filter(F.col("sku_number").isNotNull())
        .join(skus, "sku_number", "left_anti")
        .select("order_number", "sku_number", "product_name", "quantity", "price", "store_key", "ingested_at")
    )


def duplicate_lines(raw_lines: DataFrame) -> DataFrame:
    """Sale values delivered in more than one row (all columns but the landing time)."""
    value_cols = [c for c in raw_lines.columns if c != "ingested_at"]
    groups = raw_lines.groupBy(*value_cols).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    return groups.filter(F.col("copies") > 1).select(
        "date",
        "order_number",
        "sku_number",
        "store_key",
        "quantity",
        "price",
        "copies",
        "first_ingested_at",
        "last_ingested_at",
    )


def sales_date_range(raw_lines: DataFrame) -> DataFrame:
    """Earliest and latest sale time, days between, and unparsed or missing dates."""
    t = parse_timestamp("date")
    agg = raw_lines.agg(
        F.min(t).alias("earliest"),
        F.max(t).alias("latest"),
        F.count_if(F.col("date").isNotNull() & t.isNull()).alias("unparsed"),
        F.count_if(F.col("date").isNull()).alias("missing"),
    )
    return agg.select("earliest", "latest", days_between("latest", "earliest").alias("days_span"), "unparsed", "missing")


def store_exclusion_reconcile(raw_lines: DataFrame, excluded_store: int = EXCLUDED_STORE) -> DataFrame:
    """Kept plus excluded plus NULL-key lines against the total, in one scan."""
    k = F.col("store_key")
    agg = raw_lines.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(k.isNotNull() & (k != excluded_store)).alias("kept"),
        F.count_if(k == excluded_store).alias("excluded"),
        F.count_if(k.isNull()).alias("lost_to_null"),
    )
    return agg.withColumn("balanced", (F.col("kept") + F.col("excluded") + F.col("lost_to_null")) == F.col("total"))


def dimension_key_check(stores: DataFrame, products: DataFrame) -> DataFrame:
    """Store and product keys held by more than one dimension row."""
    return key_repeats(stores, "store_key", "store").unionByName(
        key_repeats(products, "sku_number", "product", F.col("sku_number"))
    )


def transactions_schema_check(spark: SparkSession, raw_lines: DataFrame) -> DataFrame:
    """Required raw columns and types; narrower integers pass for bigint."""
    return schema_report(spark, raw_lines.schema, RAW_LINE_TYPES, narrower_ints_pass=True)


def deduplicated_lines(raw_lines: DataFrame) -> DataFrame:
    """Each sale value once, however often it was delivered.

    Rows equal on every column but the landing time (NULL equal to NULL) are
    one line; it keeps its first landing time and the number of deliveries.
    Partial aggregation collapses repeats before the shuffle.
    """
    value_cols = [c for c in raw_lines.columns if c != "ingested_at"]
    return raw_lines.groupBy(*value_cols).agg(
        F.min("ingested_at").alias("first_ingested_at"), F.count(F.lit(1)).alias("deliveries")
    )


def product_name_drift(raw_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Names typed at the till that match no catalog name of their SKU.

    One row per (SKU, till name) with the number of such lines and the
    catalog's names for that SKU. Lines are counted per (SKU, name) before
    any join; SKUs missing from the catalog are left to the orphan check.
    """
    typed = (
        raw_lines.filter(F.col("sku_number").isNotNull() & F.col("product_name").isNotNull())
        .groupBy("sku_number", F.col("product_name").alias("till_name"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    catalog = products.filter(F.col("sku_number").isNotNull() & F.col("product_name").isNotNull())
    known = catalog.select("sku_number", F.col("product_name").alias("till_name")).distinct()
    names = catalog.groupBy("sku_number").agg(F.sort_array(F.collect_set("product_name")).alias("catalog_names"))
    drift = typed.join(known, ["sku_number", "till_name"], "left_anti")
    return drift.join(names, "sku_number").select("sku_number", "till_name", "lines", "catalog_names")


# Landing delay bands in days after the sale date: (label, low, high), inclusive.
DELAY_BANDS = [
    ("negative", None, -1),
    ("same day", 0, 0),
    ("1-7 days", 1, 7),
    ("8-30 days", 8, 30),
    ("31-400 days", 31, 400),
    ("over 400 days", 401, None),
]


def landing_delay_profile(raw_lines: DataFrame) -> DataFrame:
    """Lines per band of days between sale and landing, with percentages.

    Lines without a parseable sale time form the ``unknown`` band. Sizes the
    look-back window of incremental loads that must not miss late lines.
    """
    from tessera.functions import bucketize
    from tessera.operators.relational import group_share

    delay = F.datediff(F.to_date("ingested_at"), F.to_date(parse_timestamp("date")))
    banded = raw_lines.select(bucketize(delay, DELAY_BANDS, "unknown").alias("delay_band"))
    return group_share(banded, "delay_band", "lines", "pct")


def key_skew_report(raw_lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stores and ``k`` SKUs holding the most lines, with their share.

    One row per (key_type, rank): key_type 'store' or 'sku', key_value as
    text (NULL keys form their own group), lines and percentage of all lines.
    Used to decide salting and skew-join settings before a large run. Lines
    are counted per key with partial aggregation; only the top ``k`` of each
    kind are kept, which is the point of the report.
    """
    from tessera.functions import percent
    from tessera.operators.relational import ranked

    parts = []
    for key_type, column in (("store", "store_key"), ("sku", "sku_number")):
        counts = raw_lines.groupBy(F.col(column).cast("string").alias("key_value")).agg(
            F.count(F.lit(1)).alias("lines")
        )
        total = counts.agg(F.sum("lines")).scalar()
        top = ranked(counts, [F.col("lines").desc(), F.col("key_value").asc_nulls_first()], k)
        parts.append(
            top.select(
                F.lit(key_type).alias("key_type"),
                "rank",
                "key_value",
                "lines",
                percent(F.col("lines"), total).cast("double").alias("share_pct"),
            )
        )
    return parts[0].unionByName(parts[1])


def region_label_check(stores: DataFrame) -> DataFrame:
    """Store region labels that are NULL or carry leading or trailing spaces.

    Such labels split regional totals ('West ' is its own region). One row
    per offending label as stored, with its store rows and the trimmed label.
    """
    region = F.col("store_region")
    bad = stores.filter(region.isNull() | (F.trim(region) != region))
    return bad.groupBy("store_region").agg(F.count(F.lit(1)).alias("store_rows")).select(
        "store_region", F.trim(region).alias("trimmed_region"), "store_rows"
    )
