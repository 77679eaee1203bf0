"""Customer queries: DuckDB equivalents, ids, round trips and publishing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.plans.customers import core as K
from tessera.plans.customers import queries as Q
from tessera.plans.customers import sql_equivalents as S
from tests.compare import assert_same, duck, norm, rows_of_spark

CASES = [
    (Q.flatten_customers, S.FLATTEN_CUSTOMERS_SQL),
    (Q.protect_emails, S.PROTECT_EMAILS_SQL),
    (Q.email_reference, S.EMAIL_REFERENCE_SQL),
    (Q.lookup_by_hash, S.LOOKUP_BY_HASH_SQL),
    (Q.audit_lookups, S.AUDIT_LOOKUPS_SQL),
    (Q.access_log_job, S.ACCESS_LOG_SQL),
    (Q.apply_retention, S.APPLY_RETENTION_SQL),
    (Q.customers_by_role, S.CUSTOMERS_BY_ROLE_SQL),
    (Q.domain_distribution, S.DOMAIN_DISTRIBUTION_SQL),
    (Q.age_statistics, S.AGE_STATISTICS_SQL),
    (Q.role_demographics, S.ROLE_DEMOGRAPHICS_SQL),
    (Q.age_distribution, S.AGE_DISTRIBUTION_SQL),
    (Q.customer_company_summary, S.CUSTOMER_COMPANY_SUMMARY_SQL),
    (Q.requester_activity, S.REQUESTER_ACTIVITY_SQL),
    (Q.customer_validation_report, S.CUSTOMER_VALIDATION_REPORT_SQL),
    (Q.email_format_check, S.EMAIL_FORMAT_CHECK_SQL),
    (Q.masking_check, S.MASKING_CHECK_SQL),
    (Q.plaintext_check, S.PLAINTEXT_CHECK_SQL),
    (Q.hash_shape_check, S.HASH_SHAPE_CHECK_SQL),
    (Q.age_range_check, S.AGE_RANGE_CHECK_SQL),
    (Q.repeated_email_hashes, S.REPEATED_EMAIL_HASHES_SQL),
    (Q.customer_row_count_check, S.CUSTOMER_ROW_COUNT_CHECK_SQL),
    (Q.lookup_outcomes_by_purpose, S.LOOKUP_OUTCOMES_BY_PURPOSE_SQL),
    (Q.erasure_job, S.ERASURE_REPORT_SQL),
    (Q.anonymized_customers, S.ANONYMIZED_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("where", ["sf_small", "odd_dir"])
def test_matches_duckdb(spark, request, where, query, sql):
    folder = request.getfixturevalue(where)
    assert_same(query(spark, folder), folder, sql)


@pytest.mark.parametrize("where", ["sf_small", "odd_dir"])
def test_secure_table_matches_apart_from_ids(spark, request, where):
    folder = request.getfixturevalue(where)
    secure = Q.secure_customers(spark, folder)
    assert_same(secure.drop("customer_id"), folder, S.SECURE_WITHOUT_ID_SQL)
    assert secure.select("customer_id").distinct().count() == secure.count()


def test_secure_table_holds_no_raw_email_or_md5(spark, odd_dir):
    secure = Q.secure_customers(spark, odd_dir)
    assert "email_md5" not in secure.columns
    flat = Q.flatten_customers(spark, odd_dir).filter(F.col("email").contains("@"))
    leaked = secure.join(flat.select(F.col("email").alias("raw")), F.col("email") == F.col("raw"), "left_semi")
    assert leaked.count() == 0


def test_flatten_then_regroup_rebuilds_customers(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/company_docs.parquet")
    flat = K.flatten_customers(docs)
    fields = ["customer_name", "email", "date_of_birth", "place_of_birth", "phone_number", "role"]
    rebuilt = flat.groupBy("company_id", "company_name").agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("people")
    )
    entries = docs.select(F.col("CompanyID").alias("company_id"), F.explode("CompanyInfo").alias("e")).select(
        "company_id",
        F.col("e.Name").alias("company_name"),
        F.explode("e.Customers").alias("c"),
    ).select(
        "company_id", "company_name",
        F.struct(*[F.col("c").getField(f).alias(n) for f, n in K.CUSTOMER_FIELDS.items()]).alias("p"),
    )
    original = entries.groupBy("company_id", "company_name").agg(F.sort_array(F.collect_list("p")).alias("people"))
    assert rebuilt.exceptAll(original).count() == 0
    assert original.exceptAll(rebuilt).count() == 0


def test_keyed_ids_are_stable_and_flag_only_true_collisions(spark, odd_dir):
    first = Q.customer_keyed_ids(spark, odd_dir)
    docs = spark.read.parquet(f"{odd_dir}/company_docs.parquet").repartition(5)
    again = K.keyed_ids(K.flatten_customers(docs))
    key = ["company_id", "customer_name", "email"]
    a = {tuple(norm(v) for v in r[1:]): r[0] for r in first.select("customer_id", *key).collect()}
    b = {tuple(norm(v) for v in r[1:]): r[0] for r in again.select("customer_id", *key).collect()}
    assert a == b
    # brute force: an id is a collision when two different keys share it
    by_id: dict[int, set] = {}
    for k, i in a.items():
        by_id.setdefault(i, set()).add(k)
    for r in first.collect():
        assert r["collision"] == (len(by_id[r["customer_id"]]) > 1)
    _, rows = duck(odd_dir, S.KEYED_ID_KEYS_SQL)
    assert sorted(tuple(norm(v) for v in r) for r in rows) == sorted(
        tuple(norm(v) for v in r) for r in first.select(*key).collect()
    )


def test_null_positions_give_different_ids(spark):
    df = spark.createDataFrame(
        [("1", None, "x"), ("1", "x", None), (None, "1", "x")], "company_id string, customer_name string, email string"
    )
    assert K.keyed_ids(df).select("customer_id").distinct().count() == 3


def test_rerun_over_reordered_input_is_identical(spark, odd_dir):
    assert Q.customer_rerun_diff(spark, odd_dir).count() == 0


def test_rerun_diff_reports_a_changed_row(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/company_docs.parquet")
    first = K.secure_customers(K.flatten_customers(docs), Q.AS_OF)
    second = first.withColumn("age", F.col("age") + F.when(F.col("customer_id") == F.lit(0), 1).otherwise(0))
    from tessera.plans.customers.checks import rerun_diff

    sides = sorted(r["side"] for r in rerun_diff(first, second).collect())
    assert sides == ["first", "second"]


def test_schema_check_passes_and_flags_extra_columns(spark, sf_small):
    report = Q.customer_schema_check(spark, sf_small)
    assert {r["status"] for r in report.collect()} == {"PASS"}
    assert report.count() == 12
    from tessera.plans.customers.checks import schema_check

    extra = schema_check(spark, Q.secure_customers(spark, sf_small).withColumn("email_md5", F.lit("x")))
    assert [r["column_name"] for r in extra.filter("status = 'FAIL'").collect()] == ["email_md5"]


def test_enriched_customers(spark, odd_dir):
    enriched = Q.enrich_customers(spark, odd_dir)
    assert enriched.columns[0] == "customer_id"
    assert enriched.select("customer_id").distinct().count() == enriched.count()
    assert enriched.filter(F.col("load_timestamp") != F.lit("2025-01-01 00:00:00").cast("timestamp")).count() == 0


def test_publish_writes_three_targets(spark, sf_small):
    report = {r["target"]: r for r in Q.customer_publish(spark, sf_small).collect()}
    assert set(report) == {"parquet", "csv", "table"}
    n = Q.secure_customers(spark, sf_small).count()
    for r in report.values():
        assert (r["rows_written"], r["rows_read"], r["status"]) == (n, n, "PASS")


def test_customer_job_returns_secure_table(spark, odd_dir):
    job = Q.customer_job(spark, odd_dir)
    assert_same(job.drop("customer_id"), odd_dir, S.SECURE_WITHOUT_ID_SQL)
    assert rows_of_spark(job.select("customer_id").distinct()).__len__() == job.count()
