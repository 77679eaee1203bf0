"""Incremental loads, HTTP fetching, the retail job and the scorecard."""

from __future__ import annotations

import os
import pathlib

import pytest
from pyspark.sql import functions as F

from tessera.plans import incremental as I
from tessera.plans.directory import core as D
from tessera.plans.retail import queries as RQ
from tessera.plans.retail import sql_equivalents as RS
from tessera.plans.scorecard import quality_scorecard, run_checks
from tessera.sources.http import FetchError, fetch_json
from tessera.streaming import IncrementalLoad
from tests.compare import assert_same


def test_retail_stream_resumes_without_loss_or_duplicates(spark, sf_small, scratch):
    raw = spark.read.parquet(f"{sf_small}/txn_lines.parquet")
    src = f"{scratch}/in"
    first, second = raw.randomSplit([0.5, 0.5], seed=7)
    first.write.parquet(f"{src}/a")
    schema = raw.schema
    from tessera.streaming import run_load

    # Files arrive in one flat folder: the first batch now, the second later.
    flat_src = f"{scratch}/flat"
    os.makedirs(flat_src)
    for p in pathlib.Path(f"{src}/a").glob("*.parquet"):
        os.link(p, f"{flat_src}/a-{p.name}")
    load = IncrementalLoad(source=flat_src, target=f"{scratch}/out", checkpoint=f"{scratch}/ckpt", file_glob="*.parquet")
    run_load(spark, load, schema, I.typed_lines_landed)
    n1 = spark.read.parquet(load.target).count()
    run_load(spark, load, schema, I.typed_lines_landed)
    assert spark.read.parquet(load.target).count() == n1
    second.write.parquet(f"{src}/b")
    for p in pathlib.Path(f"{src}/b").glob("*.parquet"):
        os.link(p, f"{flat_src}/b-{p.name}")
    run_load(spark, load, schema, I.typed_lines_landed)
    out = spark.read.parquet(load.target)
    expected = I.typed_lines_landed(raw)
    assert out.exceptAll(expected).count() == 0 and expected.exceptAll(out).count() == 0


def test_retail_incremental_load_equals_typed_input(spark, odd_dir):
    out = I.retail_incremental_load(spark, odd_dir)
    expected = I.typed_lines_landed(spark.read.parquet(f"{odd_dir}/txn_lines.parquet"))
    assert out.columns == expected.columns
    assert out.exceptAll(expected).count() == 0 and expected.exceptAll(out).count() == 0


def test_directory_incremental_load_equals_batch_parse(spark, odd_dir):
    out = I.directory_incremental_load(spark, odd_dir)
    expected = D.institutions_from_responses(spark.read.parquet(f"{odd_dir}/directory_responses.parquet"))
    assert out.exceptAll(expected).count() == 0 and expected.exceptAll(out).count() == 0


def test_fetch_reads_file_urls_and_fails_on_error_status(spark, scratch):
    # made-up response bodies for the test
    good = pathlib.Path(scratch, "good.json")
    good.write_text('[{"name": "A"}]')
    urls = spark.createDataFrame([(good.as_uri(),)], "url string")
    rows = fetch_json(urls).collect()
    assert [(r["http_status"], r["body"]) for r in rows] == [(200, '[{"name": "A"}]')]

    def failing_transport():
        return lambda url, timeout: (503, "unavailable")

    with pytest.raises(Exception, match="503"):
        fetch_json(urls, transport_factory=failing_transport).collect()


def test_fetch_retries_connection_errors(spark, scratch):
    marker = pathlib.Path(scratch, "attempts")
    marker.write_text("")

    def flaky_transport():
        def fetch(url, timeout):
            with open(marker, "a") as f:
                f.write("x")
            if len(marker.read_text()) < 3:
                raise ConnectionError("reset")
            return 200, "[]"

        return fetch

    urls = spark.createDataFrame([("http://made-up.example/a",)], "url string")
    rows = fetch_json(urls, backoff=0.01, transport_factory=flaky_transport).collect()
    assert rows[0]["body"] == "[]" and len(marker.read_text()) == 3

    def dead_transport():
        def fetch(url, timeout):
            raise ConnectionError("refused")

        return fetch

    with pytest.raises(Exception, match="could not reach"):
        fetch_json(urls, retries=1, backoff=0.01, transport_factory=dead_transport).collect()
    assert FetchError.__name__ == "FetchError"


def test_refresh_reuses_fresh_and_fetches_stale(spark, scratch):
    import datetime as dt

    # made-up responses for the test
    responses = spark.createDataFrame(
        [
            (1, "fresh", "2024-02-29 23:30:00", 200, "[]"),
            (2, "stale", "2024-02-28 00:00:00", 200, "[]"),
        ],
        "response_id bigint, url string, fetched_at string, http_status int, body string",
    ).withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))

    def fake_fetch(urls):
        return urls.select("url", F.current_timestamp().alias("fetched_at"), F.lit(200).alias("http_status"),
                           F.lit('[{"name": "new"}]').alias("body"))

    out = D.refresh_responses(responses, dt.datetime(2024, 3, 1), dt.timedelta(hours=1), fake_fetch)
    got = {r["url"]: r["body"] for r in out.collect()}
    assert got == {"fresh": "[]", "stale": '[{"name": "new"}]'}


def test_retail_job_profile(spark, sf_small):
    assert_same(RQ.retail_job(spark, sf_small), sf_small, RS.RETAIL_JOB_SQL)


def test_retail_job_reads_csv_with_bad_cells(spark, scratch):
    # made-up lines for the test; one quantity is not a number
    pathlib.Path(scratch, "txn_lines.csv").write_text(
        "date,order_number,product_name,sku_number,quantity,cost,price,store_key,cust_key,customer_name,ingested_at\n"
        "2023-01-01 10:00:00.000,1,P,A,10,2.0,5.0,1,100,C,2023-01-02 00:00:00\n"
        "2023-01-01 11:00:00.000,2,P,A,ten,2.0,5.0,1,101,C,2023-01-02 00:00:00\n"
    )
    pathlib.Path(scratch, "store_details.csv").write_text(
        "store_key,store_name,store_region,store_state,store_city,store_latitude,store_longitude\n1,S,West,CA,LA,1.0,2.0\n"
    )
    pathlib.Path(scratch, "product_catalog.csv").write_text("sku_number,product_name,product_type,product_family\nA,P,T,F\n")
    raw, stores, products = RQ.read_retail_inputs(spark, scratch, fmt="csv")
    assert raw.filter(F.col("quantity").isNull()).count() == 1
    profile = {r["dataset"]: r["row_count"] for r in RQ.run_retail_job(spark, raw, stores, products, f"{scratch}/out", min_revenue=10).collect()}
    assert profile == {"transactions": 2, "stores": 1, "products": 1, "top_products": 1, "top_regions": 1}


def test_scorecard_scores_every_dimension(spark, odd_dir):
    import datetime as dt

    docs = spark.read.parquet(f"{odd_dir}/company_docs.parquet")
    lines = spark.read.parquet(f"{odd_dir}/txn_lines.parquet")
    checks = run_checks(docs, lines, dt.datetime(2025, 1, 1))
    rows = {r["dimension"]: r for r in quality_scorecard(checks).collect()}
    assert set(rows) == {"completeness", "validity", "uniqueness", "volume", "overall"}
    all_checks = checks.collect()
    assert rows["overall"]["checks"] == len(all_checks)
    assert rows["overall"]["passed"] == sum(r["status"] == "PASS" for r in all_checks)
    for r in rows.values():
        assert 0 <= r["score_pct"] <= 100


@pytest.mark.parametrize("job", ["retail", "directory", "customers"])
def test_command_line_runs_each_job(spark, sf_small, scratch, capsys, job):
    from tessera.__main__ import main

    main([job, "--input", sf_small, "--output", f"{scratch}/{job}"])
    out = capsys.readouterr().out
    assert out.startswith(f"{job}: wrote {scratch}/{job}")
    assert os.listdir(f"{scratch}/{job}")


def test_jobs_start_from_raw_input(spark, sf_small, scratch):
    import json
    import pathlib

    from tessera.__main__ import main
    from tessera.sources.tables import read_named

    for name in ("txn_lines", "store_details", "product_catalog"):
        read_named(spark, sf_small, name).write.option("header", True).csv(f"{scratch}/retail/{name}.csv")
    main(["retail", "--raw", "--input", f"{scratch}/retail", "--output", f"{scratch}/retail-out"])
    body = pathlib.Path(scratch, "answer.json")
    body.write_text(json.dumps([{"name": "A", "country": "X", "alpha_two_code": "XX"}]))
    spark.createDataFrame([(body.as_uri(),)], "url string").write.parquet(f"{scratch}/urls")
    main(["directory", "--raw", "--input", f"{scratch}/urls", "--output", f"{scratch}/directory"])
    assert spark.read.parquet(f"{scratch}/directory/responses").count() == 1
    doc = [{"CompanyID": "1", "CompanyInfo": [{"Name": "c", "Customers": [{"Name": "n", "Email": "a@x.example"}]}]}]
    pathlib.Path(scratch, "docs.json").write_text(json.dumps(doc, indent=1))
    main(["customers", "--raw", "--input", f"{scratch}/docs.json", "--output", f"{scratch}/customers-raw"])
    assert spark.read.parquet(f"{scratch}/customers-raw/secure_customers/parquet").count() == 1
