"""Retail queries against independent DuckDB statements, on clean and odd data."""

from __future__ import annotations

import pytest

from tessera.plans.retail import queries as Q
from tessera.plans.retail import sql_equivalents as S
from tessera.plans.retail import trends_sql as TS
from tests.compare import assert_same

CASES = [
    (Q.typed_transactions, S.TYPED_TRANSACTIONS_SQL),
    (Q.line_measures, S.LINE_MEASURES_SQL),
    (Q.top_products, S.TOP_PRODUCTS_SQL),
    (Q.products_over_threshold, S.PRODUCTS_OVER_THRESHOLD_SQL),
    (Q.top_regions, S.TOP_REGIONS_SQL),
    (Q.sales_overview, S.SALES_OVERVIEW_SQL),
    (Q.catalog_coverage, S.CATALOG_COVERAGE_SQL),
    (Q.stores_by_region, S.STORES_BY_REGION_SQL),
    (Q.region_revenue_share, S.REGION_REVENUE_SHARE_SQL),
    (Q.store_totals, S.STORE_TOTALS_SQL),
    (Q.daily_sales, S.DAILY_SALES_SQL),
    (Q.dataset_profile, S.DATASET_PROFILE_SQL),
    (Q.transaction_null_profile, S.TRANSACTION_NULL_PROFILE_SQL),
    (Q.transaction_rule_checks, S.TRANSACTION_RULE_CHECKS_SQL),
    (Q.foreign_key_check, S.FOREIGN_KEY_CHECK_SQL),
    (Q.orphan_lines, S.ORPHAN_LINES_SQL),
    (Q.duplicate_lines, S.DUPLICATE_LINES_SQL),
    (Q.sales_date_range, S.SALES_DATE_RANGE_SQL),
    (Q.store_exclusion_reconcile, S.STORE_EXCLUSION_RECONCILE_SQL),
    (Q.dimension_key_check, S.DIMENSION_KEY_CHECK_SQL),
    (Q.deduplicated_lines, S.DEDUPLICATED_LINES_SQL),
    (Q.product_name_drift, S.PRODUCT_NAME_DRIFT_SQL),
    (Q.landing_delay_profile, S.LANDING_DELAY_PROFILE_SQL),
    (Q.key_skew_report, S.KEY_SKEW_REPORT_SQL),
    (Q.region_label_check, S.REGION_LABEL_CHECK_SQL),
    (Q.retail_star_job, S.SALES_FACTS_SQL),
    (Q.region_month_trend, TS.REGION_MONTH_TREND_SQL),
    (Q.customer_cohorts, TS.CUSTOMER_COHORTS_SQL),
    (Q.loss_leader_review, TS.LOSS_LEADER_REVIEW_SQL),
    (Q.product_pairs, TS.PRODUCT_PAIRS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("where", ["sf_small", "odd_dir"])
def test_matches_duckdb(spark, request, where, query, sql):
    folder = request.getfixturevalue(where)
    assert_same(query(spark, folder), folder, sql)


def test_top_products_ordered(spark, sf_mid):
    assert_same(Q.top_products(spark, sf_mid), sf_mid, S.TOP_PRODUCTS_SQL, ordered=True)


def test_top_regions_ordered(spark, sf_mid):
    assert_same(Q.top_regions(spark, sf_mid), sf_mid, S.TOP_REGIONS_SQL, ordered=True)
