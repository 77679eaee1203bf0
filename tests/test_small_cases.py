"""Known answers on small hand-built inputs, and plan shape."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera.functions import (
    age_years,
    array_item,
    array_length,
    bucketize,
    cents,
    email_domain,
    hash_md5,
    hash_sha256,
    is_blank,
    mask_email,
    parse_date,
    parse_timestamp,
    round_ratio,
)
from tessera.operators import relational as R
from tessera.operators.quality import compare_runs, null_profile, rule_counts
from tessera.plans.customers import core as K
from tessera.plans.retail import analytics as A
from tessera.plans.retail import queries as RQ
from tessera.plans.retail.trends import product_pairs

LINE_COLUMNS = (
    "date string, order_number bigint, product_name string, sku_number string, quantity int, cost double, "
    "price double, store_key bigint, cust_key bigint, customer_name string, ingested_at timestamp"
)


@pytest.fixture()
def retail_case(spark):
    # made-up sales lines, stores and products for the test
    lines = spark.createDataFrame(
        [
            ("2023-01-01 10:00:00.000", 1, "p", "A", 10, 2.00, 5.00, 1, 100, "c", None),
            ("2023-01-01 10:00:00.000", 1, "p", "B", 5, 4.00, 10.00, 1, 100, "c", None),
            ("2023-01-02 10:00:00.000", 2, "p", "A", 2, 72.17, 99.00, 2, 101, "c", None),
            ("2023-01-03 10:00:00.000", 3, "p", "A", 1, 1.00, 1000.00, 443, 102, "c", None),
            ("2023-01-04 10:00:00.000", 4, "p", "B", 1, 12.00, 10.00, None, 103, "c", None),
            ("2023-01-05 10:00:00.000", 5, "p", "Z", 1, 1.00, 2.00, 2, 101, "c", None),
        ],
        LINE_COLUMNS,
    )
    stores = spark.createDataFrame(
        [(1, "s1", "West"), (2, "s2", "East"), (443, "s443", "West")], "store_key bigint, store_name string, store_region string"
    )
    products = spark.createDataFrame(
        [("A", "Alpha", "t", "f"), ("B", "Beta", "t", "f")],
        "sku_number string, product_name string, product_type string, product_family string",
    )
    return A.typed_lines(lines), stores, products


def test_top_products_small_case(retail_case):
    lines, _, products = retail_case
    rows = A.top_products(lines, products, min_revenue=50).collect()
    assert [tuple(r) for r in rows] == [("A", "Alpha", "t", "f", 248.0, 12, 2, 2, 20.67)]


def test_top_regions_small_case(retail_case):
    lines, stores, _ = retail_case
    rows = [tuple(r) for r in A.top_regions(lines, stores).collect()]
    assert rows == [
        ("West", 1059.0, 1100.0, 41.0, 96.27, 16, 2, 2, 2),
        ("East", 54.66, 200.0, 145.34, 27.33, 3, 2, 1, 1),
    ]


def test_duplicate_store_rows_multiply_lines(spark, retail_case):
    lines, stores, _ = retail_case
    doubled = stores.unionByName(stores.filter("store_key = 2"))
    east = [r for r in A.top_regions(lines, doubled).collect() if r["store_region"] == "East"][0]
    assert (east["total_revenue"], east["total_units_sold"], east["store_count"]) == (400.0, 6, 1)


def test_money_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1.005,), (-2.345,), (17.4488,), (None,)], "v double")
    got = [r[0] for r in df.select(cents("v")).collect()]
    assert got == [Decimal("1.01"), Decimal("-2.35"), Decimal("17.45"), None]


def test_round_ratio_exact_and_null_on_zero(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (2, 3), (5, 0), (None, 2)], "n bigint, d bigint")
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"))).collect()]
    assert got == [Decimal("0.13"), Decimal("-0.13"), Decimal("0.67"), None, None]


def test_sale_time_must_match_exactly(spark):
    df = spark.createDataFrame(
        [("2021-04-29 10:52:17.363",), ("2021-04-29 10:52:17",), ("N/A",), ("",), (None,), ("31/12/2022 10:00",)], "d string"
    )
    got = [r[0] for r in df.select(parse_timestamp("d")).collect()]
    assert got[0] == dt.datetime(2021, 4, 29, 10, 52, 17, 363000) and got[1:] == [None] * 5


def test_birth_dates_and_age(spark):
    df = spark.createDataFrame([("1991-01-05",), ("05/01/1991",), ("unknown",), (None,), ("2000-01-01",)], "b string")
    rows = df.select(parse_date("b").alias("d")).select("d", age_years("d", dt.date(2025, 1, 1)).alias("a")).collect()
    assert [(r["d"], r["a"]) for r in rows] == [
        (dt.date(1991, 1, 5), 33), (None, None), (None, None), (None, None), (dt.date(2000, 1, 1), 25)
    ]


def test_email_protection_known_answers(spark):
    # made-up addresses for the test
    df = spark.createDataFrame(
        [("ada@example.org",), ("ada+tag@example.org",), ("",), ("no-at-sign",), (None,), ("ada@@example.org",),
         ("ada@mx.example.org",), ("ADA@example.org",)],
        "e string",
    )
    rows = df.select(email_domain("e"), mask_email("e"), hash_sha256("e"), hash_md5("e")).collect()
    assert rows[0][2] == "cfe00dde46ef942601ffafb9e2825e802858b460e586b8305b344c1eb826357d"
    assert rows[0][3] == "5bfcf2d8e394674550332640d72db509"
    assert [r[0] for r in rows] == [
        "example.org", "example.org", "", "", None, "@example.org", "mx.example.org", "example.org"
    ]
    assert rows[1][1] == "*******@example.org" and rows[2][1] == "*******@" and rows[4][1] is None
    assert rows[7][2] != rows[0][2]


def test_arrays_blank_and_bands(spark):
    df = spark.createDataFrame([(["a", "b"], " "), ([], "\t"), (None, None)], "xs array<string>, s string")
    rows = df.select(array_length("xs"), array_item("xs", 1), array_item("xs", 5), is_blank("s")).collect()
    assert [tuple(r) for r in rows] == [(2, "b", None, True), (0, None, None, False), (None, None, None, True)]
    ages = spark.createDataFrame([(29,), (30,), (50,), (51,), (None,)], "a int")
    bands = [("Under 30", None, 29), ("30-50", 30, 50), ("Over 50", 51, None)]
    assert [r[0] for r in ages.select(bucketize("a", bands, "Unknown")).collect()] == [
        "Under 30", "30-50", "30-50", "Over 50", "Unknown"
    ]


def test_flatten_drops_empty_lists_and_keeps_text(spark):
    # made-up company document for the test
    docs = spark.createDataFrame(
        [
            ("1", [("Acme", [("1990-01-01", " Ada@X.org ", "Zoë", None, None, "Dev")]), ("Empty", [])]),
            ("2", None),
            ("3", [("NoCustomers", None)]),
        ],
        "CompanyID string, CompanyInfo array<struct<Name: string, Customers: array<struct<Birth: string, "
        "Email: string, Name: string, Phone: string, `Place of Birth`: string, Role: string>>>>",
    )
    rows = [tuple(r) for r in K.flatten_customers(docs).collect()]
    assert rows == [("1", "Acme", "Zoë", " Ada@X.org ", "1990-01-01", None, None, "Dev")]


def test_quality_operators(spark):
    df = spark.createDataFrame([(1, None), (None, "x"), (3, "")], "a int, b string")
    prof = {r["column_name"]: (r["null_count"], r["row_count"], r["completeness_pct"], r["status"])
            for r in null_profile(df).collect()}
    assert prof == {"a": (1, 3, 66.67, "FAIL"), "b": (1, 3, 66.67, "FAIL"), "TOTAL": (2, 6, 66.67, "FAIL")}
    rules = {r["rule"]: r["violations"] for r in rule_counts(df, {"neg": F.col("a") < 0, "big": F.col("a") > 2}).collect()}
    assert rules == {"neg": 0, "big": 1}
    other = spark.createDataFrame([(1, None), (3, ""), (3, "")], "a int, b string")
    sides = sorted((r["side"], r["a"]) for r in compare_runs(df, other, ["a", "b"]).collect())
    assert sides == [("first", None), ("second", 3)]


def test_relational_operators(spark):
    df = spark.createDataFrame([("x", 1), ("y", None), (None, 3), ("x", 4)], "k string, v int")
    assert R.exclude_keys(df, "v", [4]).count() == 2
    assert R.count_by(df, "k").count() == 3
    shares = {r["k"]: r["pct"] for r in R.group_share(df, "k", "n", "pct").collect()}
    assert shares == {"x": 50.0, "y": 25.0, None: 25.0}
    filled = R.fill_missing(df, {"v": 0, "tags": []})
    assert filled.filter("v IS NULL").count() == 0
    top = R.ranked(R.count_by(df, "k", name="n"), [F.col("n").desc(), F.col("k").asc_nulls_first()], 2).collect()
    assert [(r["rank"], r["k"]) for r in top] == [(1, "x"), (2, None)]
    with pytest.raises(ValueError):
        R.normalize_names(spark.createDataFrame([(1, 2)], "`Store Key` int, store_key int"))
    assert R.normalize_names(spark.createDataFrame([(1,)], "`Store Key` int")).columns == ["store_key"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_push_filters_and_avoid_python(spark, sf_small):
    plan = _plan(RQ.top_products(spark, sf_small))
    assert "TakeOrderedAndProject" in plan
    assert "PushedFilters: [IsNotNull(store_key), Not(EqualTo(store_key,443))" in plan
    scans = [line for line in plan.split("\n") if "FileScan" in line and "txn_lines" in line]
    assert scans and all("ingested_at" not in s and "customer_name" not in s for s in scans)
    assert all("PushedFilters: [IsNotNull(store_key), Not(EqualTo(store_key,443))" in s for s in scans)
    for q in (RQ.top_regions, RQ.store_totals, RQ.region_revenue_share):
        p = _plan(q(spark, sf_small))
        assert "PythonUDF" not in p and "ArrowEvalPython" not in p and "BatchEvalPython" not in p


def test_results_do_not_depend_on_ansi_mode(spark, odd_dir):
    from tests.compare import rows_of_spark

    before = {q.__name__: sorted(rows_of_spark(q(spark, odd_dir))) for q in (RQ.top_products, RQ.line_measures, RQ.sales_overview)}
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        after = {q.__name__: sorted(rows_of_spark(q(spark, odd_dir))) for q in (RQ.top_products, RQ.line_measures, RQ.sales_overview)}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert before == after


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    from tests.compare import rows_of_spark

    raw = spark.read.parquet(f"{odd_dir}/txn_lines.parquet")
    products = spark.read.parquet(f"{odd_dir}/product_catalog.parquet")
    a = rows_of_spark(A.products_over_threshold(A.typed_lines(raw), products, min_revenue=0))
    b = rows_of_spark(A.products_over_threshold(A.typed_lines(raw.repartition(13)), products.repartition(3), min_revenue=0))
    assert sorted(a) == sorted(b)


def test_fallback_reader_uses_snapshot_on_truncated_file(spark, scratch):
    import pathlib

    from tessera.sources.files import read_with_fallback

    # made-up directory files for the test
    good = pathlib.Path(scratch, "snapshot.json")
    good.write_text('[{"name": "A", "country": "X"}, {"name": "B"}]')
    broken = pathlib.Path(scratch, "primary.json")
    broken.write_text('[{"name": "C", "country": "Y"}, {"name": "D"')
    schema = "name string, country string"
    got = read_with_fallback(spark, str(broken), str(good), schema, f"{scratch}/landing")
    assert sorted(r["name"] for r in got.collect()) == ["A", "B"]
    ok = read_with_fallback(spark, str(good), None, schema, f"{scratch}/landing2")
    assert ok.count() == 2
    with pytest.raises(Exception):
        read_with_fallback(spark, str(broken), None, schema, f"{scratch}/landing3")


def test_write_many_verifies_each_format(spark, scratch):
    from tessera.sinks import write_many

    # made-up rows for the test, with NULL, '' and a comma
    df = spark.createDataFrame([("a, b", None), ("", 1), (None, 2)], "s string, n int")
    report = {r["target"]: (r["rows_written"], r["rows_read"], r["status"]) for r in write_many(spark, df, scratch).collect()}
    assert report == {"parquet": (3, 3, "PASS"), "csv": (3, 3, "PASS"), "json": (3, 3, "PASS")}


def test_check_unique(spark):
    from tessera.operators.quality import check_unique

    df = spark.createDataFrame([("a",), ("a",), (None,), (None,), ("b",)], "h string")
    row = check_unique(df, ["h"], "hash_uniqueness", fail="WARNING").collect()[0]
    assert (row["observed"], row["reference"], row["status"]) == (3, 5, "WARNING")


@pytest.mark.parametrize("where", ["odd_dir", "sf_mid"])
def test_approx_reach_within_five_percent(spark, request, where):
    folder = request.getfixturevalue(where)
    approx = {r["store_region"]: r for r in RQ.approx_region_reach(spark, folder).collect()}
    lines = A.typed_lines(spark.read.parquet(f"{folder}/txn_lines.parquet"))
    regions = spark.read.parquet(f"{folder}/store_details.parquet").select("store_key", "store_region").distinct()
    exact = lines.join(regions, "store_key").groupBy("store_region").agg(
        F.count_distinct("customer_key").alias("c"), F.count_distinct("order_number").alias("o")
    )
    for r in exact.collect():
        a = approx[r["store_region"]]
        assert abs(a["approx_customers"] - r["c"]) <= 0.05 * r["c"]
        assert abs(a["approx_orders"] - r["o"]) <= 0.05 * r["o"]


def test_unit_cents_equals_exact_decimal_cents_of_any_size(spark):
    import random

    from tessera.functions import unit_cents

    rng = random.Random(11)
    values = [1.005, -1.005, 2.345, -2.345, 0.005, -0.005, 1.00499999, 1.0050000001, 99999999.99, 99999999.994,
              99999999.995, 99999999.996, -99999999.996, 1e8, 1e-5, 0.0, -0.0, 17.4488, 123.45675, 1e15,
              float("nan"), float("inf"), float("-inf"), None]
    values += [round(rng.uniform(-1e4, 1e4), rng.randint(0, 6)) for _ in range(3000)]
    values += [rng.uniform(-1e6, 1e6) for _ in range(1000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    exact = (F.col("v").try_cast("decimal(30,2)") * 100).cast("long")
    bad = df.filter(~unit_cents("v").eqNullSafe(exact))
    assert bad.count() == 0, bad.limit(5).collect()


def test_round_ratio_matches_exact_fractions(spark):
    import random
    from fractions import Fraction

    from tessera.functions import percent

    def half_away(q: Fraction) -> Decimal:
        scaled = abs(q) * 100
        whole = int(scaled)
        if scaled - whole >= Fraction(1, 2):
            whole += 1
        return Decimal(whole if q >= 0 else -whole) / 100

    rng = random.Random(5)
    pairs = [(rng.randint(-10**12, 10**12), rng.randint(-10**6, 10**6)) for _ in range(2000)]
    pairs += [(n, d) for n in range(-40, 41) for d in (1, 2, 3, 4, 7, 8, 200, -8)]
    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    rows = df.select("n", "d", round_ratio(F.col("n"), F.col("d")).alias("r"), percent("n", "d").alias("p")).collect()
    for r in rows:
        if r["d"] == 0:
            assert r["r"] is None and r["p"] is None
            continue
        assert r["r"] == half_away(Fraction(r["n"], r["d"])), (r["n"], r["d"], r["r"])
        assert r["p"] == half_away(Fraction(r["n"] * 100, r["d"])), (r["n"], r["d"], r["p"])


def test_product_pairs_known_answer_from_one_shuffle_by_order(spark):
    # made-up orders: a repeated line, lines without an order or SKU, an order of one SKU, SKUs that differ in case or are empty
    rows = [(1, "a"), (1, "b"), (1, "b"), (2, "a"), (2, "b"), (2, "B"), (3, "a"), (4, None), (None, "a"), (None, "b"), (5, ""), (5, "b")]
    lines = spark.createDataFrame(rows, "order_number long, sku_number string")
    pairs = product_pairs(lines)
    assert sorted(tuple(r) for r in pairs.collect()) == [
        ("", "b", 1, 1, 3, 4 / 3), ("B", "a", 1, 1, 3, 4 / 3), ("B", "b", 1, 1, 3, 4 / 3), ("a", "b", 2, 3, 3, 8 / 9),
    ]
    assert product_pairs(lines.limit(0)).collect() == []
    plan = _plan(pairs)
    assert "Join [order_number" not in plan and "hashpartitioning(order_number#" in plan
    assert not re.search(r"hashpartitioning\(order_number#\d+L?, sku_number", plan)
