"""Directory queries: DuckDB equivalents, round trips, fallback and publishing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.plans.directory import core as D
from tessera.plans.directory import queries as Q
from tessera.plans.directory import sql_equivalents as S
from tests.compare import assert_same, duck, norm, rows_of_spark

CASES = [
    (Q.institutions_per_million, S.INSTITUTIONS_PER_MILLION_SQL),
    (Q.institutions_from_responses, S.INSTITUTIONS_FROM_RESPONSES_SQL),
    (Q.directory_with_fallback, S.DIRECTORY_WITH_FALLBACK_SQL),
    (Q.directory_snapshot_refresh, S.DIRECTORY_SNAPSHOT_REFRESH_SQL),
    (Q.institutions_without_domains, S.INSTITUTIONS_WITHOUT_DOMAINS_SQL),
    (Q.top_countries, S.TOP_COUNTRIES_SQL),
    (Q.count_requested, S.COUNT_REQUESTED_SQL),
    (Q.directory_summary, S.DIRECTORY_SUMMARY_SQL),
    (Q.country_codes, S.COUNTRY_CODES_SQL),
    (Q.enrollment_for_top, S.ENROLLMENT_FOR_TOP_SQL),
    (Q.highest_enrollment, S.HIGHEST_ENROLLMENT_SQL),
    (Q.country_share, S.COUNTRY_SHARE_SQL),
    (Q.institution_search, S.INSTITUTION_SEARCH_SQL),
    (Q.institution_web_pages, S.INSTITUTION_WEB_PAGES_SQL),
    (Q.directory_format_checks, S.DIRECTORY_FORMAT_CHECKS_SQL),
    (Q.country_code_consistency, S.COUNTRY_CODE_CONSISTENCY_SQL),
    (Q.state_required_check, S.STATE_REQUIRED_CHECK_SQL),
    (Q.expected_countries_check, S.EXPECTED_COUNTRIES_CHECK_SQL),
    (Q.institution_duplicates, S.INSTITUTION_DUPLICATES_SQL),
    (Q.institutions_filled, S.INSTITUTIONS_FILLED_SQL),
    (Q.institutions_relational, S.INSTITUTIONS_RELATIONAL_SQL),
    (Q.institutions_csv_roundtrip, S.INSTITUTIONS_CSV_ROUNDTRIP_SQL),
    (Q.institutions_sql_inserts, S.INSTITUTIONS_SQL_INSERTS_SQL),
    (Q.archive_raw_responses, S.ARCHIVE_RAW_RESPONSES_SQL),
    (Q.directory_job, S.DIRECTORY_JOB_SQL),
    (Q.directory_jdbc_publish, S.DIRECTORY_JDBC_PUBLISH_SQL),
    (Q.enrollment_restatements, S.ENROLLMENT_RESTATEMENTS_SQL),
    (Q.response_status_summary, S.RESPONSE_STATUS_SUMMARY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("where", ["sf_small", "odd_dir"])
def test_matches_duckdb(spark, request, where, query, sql):
    folder = request.getfixturevalue(where)
    assert_same(query(spark, folder), folder, sql)


def test_top_countries_ordered_with_ties(spark, sf_mid):
    assert_same(Q.top_countries(spark, sf_mid), sf_mid, S.TOP_COUNTRIES_SQL, ordered=True)
    assert_same(Q.directory_summary(spark, sf_mid).orderBy("rank"), sf_mid, S.DIRECTORY_SUMMARY_SQL + " ORDER BY rank", ordered=True)


def test_sql_inserts_rebuild_the_table(spark, odd_dir):
    import duckdb

    statements = [r["statement"] for r in Q.institutions_sql_inserts(spark, odd_dir).collect()]
    assert sum(s.startswith("CREATE TABLE") for s in statements) == 1
    con = duckdb.connect()
    for s in sorted(statements, key=lambda s: not s.startswith("CREATE")):
        con.execute(s)
    got = sorted(tuple(norm(v) for v in r) for r in con.execute("SELECT * FROM universities").fetchall())
    _, rows = duck(
        odd_dir,
        "SELECT name, country, alpha_two_code, state_province, CAST(to_json(web_pages) AS VARCHAR) FROM institutions",
    )
    assert got == sorted(tuple(norm(v) for v in r) for r in rows)


def test_relational_text_parses_back(spark, odd_dir):
    rel = Q.institutions_relational(spark, odd_dir)
    back = rel.select(
        "name", F.from_json("domains_json", "array<string>").alias("domains"),
        F.from_json("web_pages_json", "array<string>").alias("web_pages"),
    )
    orig = Q._inst(spark, odd_dir).select("name", "domains", "web_pages")
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0


def test_fallback_uses_primary_when_latest_fetch_is_good(spark):
    # made-up responses for the test
    responses = spark.createDataFrame(
        [
            (1, "u", "2024-01-01 00:00:00", 200, '[{"name": "A", "country": "X", "extra": 1}]'),
            (2, "u", "2024-01-02 00:00:00", 200, '[{"name": "B"}, {"name": "C", "domains": []}]'),
            (3, "v", "2024-01-03 00:00:00", 500, "Internal error"),
        ],
        "response_id bigint, url string, fetched_at string, http_status int, body string",
    ).withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))
    snapshot = spark.createDataFrame([("S", "Y", None, None, None, None)], D.INSTITUTION_SCHEMA)
    primary = D.with_fallback(responses, snapshot, "u")
    assert sorted((r["name"], r["source"]) for r in primary.collect()) == [("B", "primary"), ("C", "primary")]
    fallback = D.with_fallback(responses, snapshot, "v")
    assert [(r["name"], r["source"]) for r in fallback.collect()] == [("S", "snapshot")]
    never = D.with_fallback(responses, snapshot, "w")
    assert [(r["name"], r["source"]) for r in never.collect()] == [("S", "snapshot")]
    assert sorted(r["name"] for r in D.with_fallback(responses, None, "u").collect()) == ["B", "C"]
    with pytest.raises(RuntimeError, match="no snapshot"):
        D.with_fallback(responses, None, "v")


def test_truncated_and_non_array_bodies_give_no_records(spark):
    # made-up bodies for the test
    responses = spark.createDataFrame(
        [
            (1, "u", 200, '[{"name": "A"}, {"name": "B"'),
            (2, "u", 200, '{"name": "lone object"}'),
            (3, "u", 200, "<html></html>"),
            (4, "u", 200, '[{"name": "ok"}] trailing'),
            (5, "u", 200, None),
            (6, "u", 404, '[{"name": "not found"}]'),
            (7, "u", 200, " [{\"name\": \"Zürich\", \"state-province\": \"ZH\"}] "),
        ],
        "response_id bigint, url string, http_status int, body string",
    ).withColumn("fetched_at", F.current_timestamp())
    got = D.institutions_from_responses(responses).select("response_id", "name", "state_province").collect()
    assert [tuple(r) for r in got] == [(7, "Zürich", "ZH")]
    rejected = sorted(r["response_id"] for r in D.rejected_responses(responses).collect())
    assert rejected == [1, 2, 3, 4, 5]


def test_count_requested_zero_and_case(spark):
    # made-up institutions for the test
    inst = spark.createDataFrame(
        [("a", "United Kingdom"), ("b", "United Kingdom"), ("c", "france"), ("d", "China")],
        "name string, country string",
    )
    got = {r["country"]: (r["actual_country_name"], r["university_count"])
           for r in D.count_requested(spark, inst, ["UK", "France", "China", "Atlantis"]).collect()}
    assert got == {
        "UK": ("United Kingdom", 2), "France": ("France", 0), "China": ("China", 1), "Atlantis": ("Atlantis", 0)
    }


def test_jdbc_publish_reports_pass(spark, sf_small):
    rows = {r["table_name"]: r for r in Q.directory_jdbc_publish(spark, sf_small).collect()}
    assert rows["uk_france_china_universities"]["written"] == 3
    assert all(r["status"] == "PASS" for r in rows.values())


def test_archive_round_trip_is_exact(spark, odd_dir):
    back = Q.archive_raw_responses(spark, odd_dir)
    orig = spark.read.parquet(f"{odd_dir}/directory_responses.parquet")
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0
    assert rows_of_spark(back.filter("body IS NULL")) == rows_of_spark(orig.filter("body IS NULL"))
