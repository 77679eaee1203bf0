"""Each quality check passes on clean input and fails when a fault is injected."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tessera.operators.quality import check_unique, schema_report
from tessera.plans.customers import checks as CC
from tessera.plans.customers import core as K
from tessera.plans.directory import core as D
from tessera.plans.retail import analytics as A
from tessera.plans.retail import checks as RC

AS_OF = dt.datetime(2025, 1, 1)


def _status(df, name_col=None):
    rows = df.collect()
    if name_col is None:
        return rows[0]["status"]
    return {r[name_col]: r["status"] for r in rows}


def _customers(spark, email="ada@example.org", birth="1990-05-01"):
    # made-up customer document for the test
    return spark.createDataFrame(
        [("1", [("Acme", [(birth, email, "Ada", "555-0100", "Town", "Dev")])])],
        K.COMPANY_DOCS_SCHEMA,
    )


def test_customer_checks_pass_on_clean_documents(spark):
    docs = _customers(spark)
    flat = K.flatten_customers(docs)
    secure = K.secure_customers(flat, AS_OF)
    assert set(_status(CC.validation_report(secure, docs), "check_name").values()) == {"PASS"}
    assert _status(CC.email_format_check(flat)) == "PASS"
    assert _status(CC.masking_check(flat)) == "PASS"
    assert set(_status(CC.plaintext_check(secure), "column_name").values()) == {"PASS"}
    assert set(_status(CC.hash_shape_check(flat), "hash_column").values()) == {"PASS"}
    assert _status(CC.age_range_check(flat, AS_OF.date())) == "PASS"
    assert _status(CC.row_count_check(docs, flat)) == "PASS"


def test_customer_checks_catch_injected_faults(spark):
    bad_email = K.flatten_customers(_customers(spark, email="ada@localhost"))
    assert _status(CC.email_format_check(bad_email)) == "FAIL"
    assert _status(CC.masking_check(bad_email)) == "FAIL"
    no_email = _customers(spark, email=None)
    secure = K.secure_customers(K.flatten_customers(no_email), AS_OF)
    assert _status(CC.validation_report(secure, no_email), "check_name")["null_check"] == "FAIL"
    leaked = secure.withColumn("phone_number", F.lit("ada@example.org"))
    assert _status(CC.plaintext_check(leaked), "column_name")["phone_number"] == "FAIL"
    old = K.flatten_customers(_customers(spark, birth="1900-01-01"))
    assert _status(CC.age_range_check(old, AS_OF.date())) == "FAIL"
    empty = _customers(spark).limit(0)
    assert _status(CC.row_count_check(empty, K.flatten_customers(empty))) == "FAIL"
    twice = K.flatten_customers(_customers(spark).unionByName(_customers(spark)))
    report = _status(CC.validation_report(K.secure_customers(twice, AS_OF), _customers(spark)), "check_name")
    assert report["hash_uniqueness"] == "WARNING"
    hashes = K.protect_emails(K.flatten_customers(_customers(spark))).select(
        F.upper("email_sha256").alias("h")
    )
    assert hashes.filter(F.col("h").rlike("^[0-9a-f]{64}$")).count() == 0


def _lines(spark, **changes):
    # made-up sales line and dimensions for the test
    row = {
        "date": "2023-01-01 10:00:00.000", "order_number": 1, "product_name": "P", "sku_number": "A",
        "quantity": 1, "cost": 1.0, "price": 2.0, "store_key": 1, "cust_key": 9, "customer_name": "C",
        "ingested_at": dt.datetime(2023, 1, 2),
    }
    row.update(changes)
    schema = (
        "date string, order_number bigint, product_name string, sku_number string, quantity int, cost double, "
        "price double, store_key bigint, cust_key bigint, customer_name string, ingested_at timestamp"
    )
    return spark.createDataFrame([tuple(row.values())], schema)


def test_retail_checks_pass_and_fail(spark):
    stores = spark.createDataFrame([(1, "West")], "store_key bigint, store_region string")
    products = spark.createDataFrame([("A", "P", "T", "F")], "sku_number string, product_name string, product_type string, product_family string")
    clean = _lines(spark)
    assert set(_status(RC.transaction_null_profile(A.typed_lines(clean)), "column_name").values()) == {"PASS"}
    assert set(_status(RC.transaction_rule_checks(A.typed_lines(clean), AS_OF.date()), "rule").values()) == {"PASS"}
    assert set(_status(RC.foreign_key_check(clean, stores, products), "relationship").values()) == {"PASS"}

    faults = {
        "negative_quantity": {"quantity": -1},
        "negative_price": {"price": -2.0},
        "price_below_cost": {"price": 0.5},
        "negative_cost": {"cost": -1.0, "price": 2.0},
        "future_date": {"date": "2031-01-01 00:00:00.000"},
    }
    for rule, change in faults.items():
        statuses = _status(RC.transaction_rule_checks(A.typed_lines(_lines(spark, **change)), AS_OF.date()), "rule")
        assert statuses[rule] == "FAIL", rule
    missing = _status(RC.transaction_null_profile(A.typed_lines(_lines(spark, date="junk"))), "column_name")
    assert missing["transaction_date"] == "FAIL" and missing["TOTAL"] == "FAIL"
    orphan = _status(RC.foreign_key_check(_lines(spark, store_key=7, sku_number="Z"), stores, products), "relationship")
    assert orphan == {"store": "FAIL", "product": "FAIL"}
    assert RC.dimension_key_check(stores.unionByName(stores), products).count() == 1
    report = schema_report(spark, clean.drop("price").schema, RC.RAW_LINE_TYPES, narrower_ints_pass=True)
    assert _status(report, "column_name")["price"] == "FAIL"


def test_directory_checks_pass_and_fail(spark):
    # made-up institution records for the test
    good = spark.createDataFrame(
        [("Uni", "United States", "US", "Ohio", ["u.edu"], ["http://u.edu"])], D.INSTITUTION_SCHEMA
    )
    assert set(_status(D.directory_format_checks(good), "rule").values()) == {"PASS"}
    bad = spark.createDataFrame(
        [("  ", "United States", "USA", None, [], ["www.u.edu"]), ("X", "United States", "us", None, None, None)],
        D.INSTITUTION_SCHEMA,
    )
    assert set(_status(D.directory_format_checks(bad), "rule").values()) == {"FAIL"}
    states = _status(D.state_required_check(spark, good.unionByName(bad), ["United States", "Canada"]), "country")
    assert states == {"United States": "FAIL", "Canada": "PASS"}
    assert D.country_code_consistency(good.unionByName(bad)).count() == 1
    expected = _status(D.expected_countries_check(spark, good, ["United States", "China"]), "country")
    assert expected == {"United States": "PASS", "China": "FAIL"}
    assert _status(check_unique(good.unionByName(good), ["name"], "unique_names")) == "FAIL"
