"""Erasure, star schema and anonymous counts on small made-up rows with worked results."""

from __future__ import annotations

import hashlib

from tessera.plans.customers import anonymity, erasure
from tessera.plans.retail import star


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


FLAT = "company_id string, company_name string, customer_name string, email string, date_of_birth string, place_of_birth string, phone_number string, role string"


def test_erasure_covers_spellings_and_repeats_without_change(spark, scratch):
    # Made-up addresses.
    emails = [("1", "ann@mail.example"), ("2", " ANN@mail.example "), ("2", "ann@mail.example"), ("3", "bob@mail.example"), ("3", "  "), ("3", None)]
    flat = spark.createDataFrame([(c, None, None, e, None, None, None, None) for c, e in emails], FLAT)
    asked = spark.createDataFrame(
        [(1, sha("ann@mail.example")), (2, sha(" ANN@mail.example ")), (3, sha("bob@mail.example").upper()), (4, None), (5, sha("  ")), (6, sha("Bob@mail.example"))],
        "request_id long, email_hash string",
    )
    suffix = scratch.rsplit("-", 1)[-1].lower()
    secure, reference = f"erasure_secure_{suffix}", f"erasure_reference_{suffix}"
    hashed = [(k, None if e is None else sha(e)) for k, (_, e) in enumerate(emails)]
    spark.createDataFrame(hashed, "customer_id int, email_sha256 string").write.option("path", f"{scratch}/secure").saveAsTable(secure)
    spark.createDataFrame([(sha(e), e) for e in {e for _, e in emails if e}] + [(None, None)], "email_hash string, original_email string").write.option(
        "path", f"{scratch}/reference").saveAsTable(reference)
    for run in ("first", "second"):
        report = erasure.run_erasure(spark, asked, flat, secure, reference, f"{scratch}/{run}")
        assert {r.request_id: (r.records_erased, r.companies) for r in report.collect()} == {
            1: (3, 2), 2: (3, 2), 3: (0, 0), 4: (0, 0), 5: (0, 0), 6: (0, 0)
        }
        assert "@" not in str(report.collect())
        assert {r.customer_id for r in spark.table(secure).collect()} == {3, 4, 5}
        assert {r.original_email for r in spark.table(reference).collect()} == {"bob@mail.example", "  ", None}


def test_star_keeps_each_sale_once(spark, scratch):
    raw = spark.createDataFrame(
        [
            ("2023-01-02 10:00:00.000", 1, "a", " S1 ", 2, 1.0, 1.005, 7, 5, "x", None),
            ("2023-01-02 10:00:00.000", 1, "b", " S1 ", 2, 1.0, 1.005, 7, 5, "x", None),  # looks alike as a fact
            ("2023-01-02 10:00:00.000", 1, "a", "S9", 1, None, 3.0, 8, None, None, None),
            ("2023-01-02", None, None, None, None, 1.0, 3.0, None, None, None, None),
        ] * 2,  # delivered twice
        "date string, order_number long, product_name string, sku_number string, quantity int, cost double, price double, "
        "store_key long, cust_key long, customer_name string, ingested_at timestamp",
    )
    stores = spark.createDataFrame([(7, "n"), (7, "m"), (-1, "odd")], "store_key long, store_name string")
    catalog = [("S1", "old"), ("S1 ", "new"), ("unknown", "odd"), ("S2", None)]
    products = spark.createDataFrame([(*r, None, None) for r in catalog], "sku_number string, product_name string, product_type string, product_family string")
    facts = star.run_star_job(spark, raw, stores, products, scratch)
    found = sorted((str(r.sale_date), r.product_key, r.store_key, r.revenue, r.profit) for r in facts.collect())
    same_sale = ("2023-01-02", "S1", 7, 2.02, 0.02)
    assert found[:2] == [same_sale, same_sale]
    assert found[2:] == [("2023-01-02", "unknown", -1, 3.0, None), ("None", "unknown", -1, None, None)]
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/stores").collect()} == {(7, "m"), (-1, None)}
    assert {r.product_key: r.product_name for r in spark.read.parquet(f"{scratch}/products").collect()} == {"S1": "new", "S2": None, "unknown": None}
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/unknown_keys").collect()} == {
        ("product", "S9", 1), ("product", None, 1), ("store", "8", 1), ("store", None, 1)
    }


def test_anonymous_counts_give_up_detail_only_when_needed(spark, scratch):
    def person(n, birth, place="Oslo", role="Chef", company="1"):
        return (company, None, f"made up {n}", None, birth, place, None, role)

    rows = [person(k, "1980-01-01") for k in range(5)] + [person(k, f"1981-01-0{k}") for k in range(1, 6)]
    rows += [person(k, f"199{k}-01-01", place=None) for k in range(5)] + [person(9, "unknown", role=None), person(9, "unknown", role=None)]
    flat = spark.createDataFrame(rows, FLAT)
    found = {tuple(r) for r in anonymity.anonymized_customers(spark, flat, scratch).collect()}
    assert found == {(1, "1", "1980-01-01", "Oslo", "Chef", 5), (2, "1", "1981", "Oslo", "Chef", 5), (3, "1", "1990s", None, "Chef", 5)}
