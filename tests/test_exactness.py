"""Hand-worked results for very large amounts, odd text and keys, and retried fetches."""

from __future__ import annotations

import datetime as dt
import socket

import pytest
from pyspark.sql import functions as F

from tessera.functions import is_hex_digest, parse_timestamp, round_ratio
from tessera.operators.relational import add_surrogate_id
from tessera.plans.customers import core as K
from tessera.plans.customers import privacy as P
from tessera.plans.customers.queries import append_to_audit_log
from tessera.plans.directory import core as D
from tessera.plans.retail import analytics as A
from tessera.sources import http

LINE = ("date string, order_number bigint, product_name string, sku_number string, quantity int, cost double, price double, "
        "store_key bigint, cust_key bigint, customer_name string")
STORE = "store_key bigint, store_region string"


def lines(spark, *rows):
    """Typed lines from (quantity, cost, price, store)."""
    full = [("2022-01-05 10:00:00.123", k, "p", "1", q, c, p, s, k, "n") for k, (q, c, p, s) in enumerate(rows)]
    return A.typed_lines(spark.createDataFrame(full, LINE))


def test_margins_and_shares_of_very_large_regions(spark):
    stores = spark.createDataFrame([(1, "West"), (2, "East")], STORE)
    sold = lines(spark, *[(2_000_000, 1e8, 2e8, 1)] * 1, (1, 0.0, 1e14, 2))  # 400 and 100 trillion
    west = A.top_regions(sold, stores).filter("store_region = 'West'").first()
    assert (west.total_revenue, west.total_profit, west.profit_margin_pct) == (4e14, 2e14, 50.0)
    shares = {r.store_region: r.share_pct for r in A.region_revenue_share(sold, stores).collect()}
    assert shares == {"West": 80.0, "East": 20.0}


def test_large_unit_prices_count_and_overflow_is_an_error(spark):
    assert A.sales_overview(lines(spark, (2, 1.0, 150_000_000.0, 1), (None, 1.0, 5.0, 1))).first().total_revenue == 300_000_000.0
    with pytest.raises(Exception, match="(?i)overflow"):
        A.sales_overview(lines(spark, *[(2_000_000_000, 1.0, 4e7, 1)] * 2)).collect()


@pytest.mark.parametrize("num, den, want", [(1, 8, "0.13"), (-1, 8, "-0.13"), (1, -8, "-0.13"), (5, 1000, "0.01"), (4, 1000, "0.00"), (1, 0, None)])
def test_ratio_rounds_half_away_from_zero(spark, num, den, want):
    got = spark.range(1).select(round_ratio(F.lit(num), F.lit(den)).cast("string")).first()[0]
    assert got == want


def test_only_exact_text_matches(spark):
    df = spark.createDataFrame([("2022-01-05 10:00:00.12",), ("-2022-01-05 10:00:00.123",), ("2022-01-05 10:00:00.123\n",),
                                ("2022-01-05 10:00:00.123",), ("2022-02-30 10:00:00.123",), (None,)], "t string")
    assert [r[0] is not None for r in df.select(parse_timestamp("t")).collect()] == [False, False, False, True, False, False]
    digest = "ab" * 32
    df = spark.createDataFrame([(digest,), (digest + "\n",), (digest.upper(),)], "h string")
    assert [r[0] for r in df.select(is_hex_digest("h", 64)).collect()] == [True, False, False]


def test_keyed_ids_tell_nulls_apart(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", None)], "x string, y string")
    one, other, again = (r.id for r in add_surrogate_id(df, "id", ["x", "y"]).collect())
    assert one == again != other


RESPONSE = "response_id bigint, url string, fetched_at timestamp, http_status int, body string"
AT = dt.datetime(2024, 3, 1)


@pytest.mark.parametrize("body, names", [
    ('[{"name": 5}]', [None]),
    ('[1, {"name": "B"}]', [None, "B"]),
    ('[{"name":"A"}],[{"name":"B"}]', None),
    ('[{"name":"A"}] x ]', None),
    ('[{"name":"A"}]]', None),
    ("[{'name':'A'}]", None),
    (' [{"name":"A","domains":["x",3],"other":1}] ', ["A"]),
    ("[]", []),
    ('{"name":"A"}', None),
])
def test_only_one_complete_array_gives_records(spark, body, names):
    responses = spark.createDataFrame([(1, "u", AT, 200, body)], RESPONSE)
    assert [r.name for r in D.institutions_from_responses(responses).collect()] == (names or [])
    assert responses.select(D.usable_body(responses)).first()[0] == (names is not None)


def test_one_stored_response_per_url_when_fetch_times_tie(spark):
    responses = spark.createDataFrame([(1, "u", AT, 200, "[]"), (2, "u", AT, 500, "down"), (3, "u", AT, 200, '[{"name":"A"}]')], RESPONSE)
    none = spark.createDataFrame([], "url string, fetched_at timestamp, http_status int, body string")
    kept = D.refresh_responses(responses, AT, dt.timedelta(hours=1), lambda urls: none).collect()
    assert [(r.http_status, r.body) for r in kept] == [(200, '[{"name":"A"}]')]


def test_refused_connections_are_tried_four_times(monkeypatch):
    urllib3 = pytest.importorskip("urllib3")
    with socket.socket() as s:  # bound but not listening, so connections to it are refused
        s.bind(("127.0.0.1", 0))
        port = s.getsockname()[1]
        tried, real = [], urllib3.connection.HTTPConnection.connect
        monkeypatch.setattr(urllib3.connection.HTTPConnection, "connect", lambda self: (tried.append(1), real(self)))
        with pytest.raises(http.FetchError):
            http._fetch_with_retries(http.pooled_transport(), f"http://127.0.0.1:{port}/x", 3, 1.0, 0.0)
    assert len(tried) == 4


def test_redirects_are_followed(monkeypatch):
    urllib3 = pytest.importorskip("urllib3")
    asked = []

    def answer(self, conn, method, url, **kwargs):
        asked.append(url)
        moved = url == "/old"
        return urllib3.HTTPResponse(b"" if moved else b"[]", status=301 if moved else 200, headers={"Location": "/new"} if moved else {})

    monkeypatch.setattr(urllib3.HTTPConnectionPool, "_make_request", answer)
    assert http.pooled_transport()("http://host.example/old", 1.0) == (200, "[]") and asked == ["/old", "/new"]


def test_fetches_are_spread_and_parse_directly(spark):
    urls = spark.createDataFrame([(f"u{k}",) for k in range(40)], "url string").coalesce(1)
    fetched = http.fetch_json(urls, transport_factory=lambda: lambda url, timeout: (200, f'[{{"name":"{url}"}}]'), tasks=4)
    assert fetched.select(F.spark_partition_id()).distinct().count() == 4
    assert {r.name for r in D.institutions_from_responses(fetched).collect()} == {f"u{k}" for k in range(40)}
    with pytest.raises(Exception, match="answered 304"):
        http.fetch_json(urls, transport_factory=lambda: lambda url, timeout: (304, "")).collect()


def test_audit_log_keeps_every_run(spark):
    flat = spark.createDataFrame([("a@x.example",)], "email string")
    known = flat.select(K.hash_sha256("email")).first()[0]
    schema = "request_id bigint, requester string, requested_at timestamp, email_hash string, purpose string"
    january, february = (spark.createDataFrame([(k, "r", AT, h, "p")], schema) for k, h in ((1, known), (2, known + "\n")))
    name = "audit_log_of_two_runs"
    spark.sql(f"drop table if exists {name}")
    append_to_audit_log(spark, january, flat, name)
    append_to_audit_log(spark, january, flat, name)
    log = append_to_audit_log(spark, february, flat, name)
    assert sorted((r.request_id, r.outcome) for r in log.collect()) == [(1, "found"), (2, "invalid")]
    spark.sql(f"drop table {name}")


def test_directory_changes_pass_over_failed_fetches(spark):
    def body(*names: str) -> str:
        return "[" + ",".join(f'{{"name":"{n}","country":"X"}}' for n in names) + "]"

    days = [AT + dt.timedelta(days=k) for k in range(5)]
    responses = spark.createDataFrame([
        (1, "u", days[0], 200, body("A", "B", "B")), (2, "u", days[1], 500, "down"), (3, "u", days[2], 200, body("B", "C")),
        (4, "u", days[3], 200, "[]"), (5, "u", days[3], 200, body("A")), (6, "v", days[4], 200, body("A")),
    ], RESPONSE)
    got = sorted((r.response_id, r.name, r.change) for r in D.directory_changes(responses).collect())
    assert got == [(1, "A", "added"), (1, "B", "added"), (3, "A", "removed"), (3, "C", "added"), (4, "B", "removed"),
                   (4, "C", "removed"), (5, "A", "added"), (6, "A", "added")]


def scans(df) -> int:
    """File scans in the plan without runtime changes; reused exchanges count once."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df.select("*")._jdf.queryExecution().executedPlan().toString().count("FileScan")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_reports_scan_their_input_once(spark, sf_small):
    from tessera.plans.customers import queries as customers
    from tessera.plans.directory import queries as directory
    from tessera.plans.retail import queries as retail

    for query in (retail.transaction_null_profile, retail.stores_by_region, retail.landing_delay_profile, directory.country_share,
                  customers.hash_shape_check, customers.domain_distribution):
        assert scans(query(spark, sf_small)) == 1, query.__name__
    assert scans(customers.customer_validation_report(spark, sf_small)) == 2  # the customers, and the documents they came in
    assert scans(retail.key_skew_report(spark, sf_small)) == 2  # once by store and once by SKU


FLAT = ("company_id string, company_name string, customer_name string, email string, date_of_birth string, phone_number string, "
        "place_of_birth string, role string")


def test_reidentification_risk_and_access_report(spark):
    people = [("1", "c", f"n{k}", "a@x.example", "1990-01-01", None, "Rome", "buyer") for k in range(5)]
    people += [("1", "c", "m", None, "junk", None, None, "buyer"), ("2", "d", "m", "a@x.example", None, None, None, None), people[0]]
    flat = spark.createDataFrame(people, FLAT)
    risk = {r.column_set: tuple(r)[1:] for r in P.reidentification_risk(flat).collect()}
    assert len(risk) == 15
    assert risk["company_id"] == (2, 1, 1) and risk["date_of_birth"] == (2, 0, 2) and risk["role"] == (2, 1, 1)
    assert risk["company_id,date_of_birth,place_of_birth,role"] == (3, 2, 2)

    known = flat.select(K.hash_sha256("email")).first()[0]
    rows = [(1, known, P.ACCESS_PURPOSE), (2, None, P.ACCESS_PURPOSE), (3, known, "other"), (4, "f" * 64, P.ACCESS_PURPOSE)]
    requests = spark.createDataFrame(rows, "request_id long, email_hash string, purpose string")
    report = P.subject_access_report(requests, flat).collect()
    assert sorted((r.request_id, r.company_id or "", r.times_looked_up) for r in report) == [
        *[(1, "1", 2)] * 5, (1, "2", 2), (2, "", 0), (4, "", 1)
    ]
