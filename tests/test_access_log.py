"""Monthly access log runs: appended, expired and repeated, on made-up requests and addresses."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest

from tessera.plans.customers import access_log as L

ADDRESS = "someone@mail.example"  # made up
KNOWN = hashlib.sha256(ADDRESS.encode()).hexdigest()


def at(month, day):
    return dt.datetime(2024, month, day, 12)


REQUESTS = [
    (1, "r", at(1, 1), KNOWN, "p"), (2, "r", at(1, 31), None, None), (3, "r", at(2, 1), KNOWN.upper(), "p"),
    (4, "q", at(2, 2), "0" * 64, "p"), (5, "r", at(5, 1), KNOWN, "p"), (6, "r", at(5, 1), KNOWN, "p"),
]


@pytest.fixture()
def run(spark, scratch):
    requests = spark.createDataFrame(REQUESTS, "request_id long, requester string, requested_at timestamp, email_hash string, purpose string")
    reference = spark.createDataFrame([(KNOWN, ADDRESS), (None, None)], "email_hash string, original_email string")
    log = "access_log_test_" + scratch.rsplit("-", 1)[-1].lower()

    def one(month: int) -> dict[int, str]:
        L.serve_month(spark, dt.date(2024, month, 1), requests, reference, log, f"{scratch}/restricted")
        table = spark.table(log)
        assert "@" not in "".join(str(v) for r in table.collect() for v in r)
        return {r.request_id: r.outcome for r in table.collect()}

    one.months = L.months_of(requests)
    one.found = lambda month: spark.read.parquet(f"{scratch}/restricted/run_month=2024-0{month}-01").collect()
    return one


def test_months_append_expire_and_repeat(run):
    assert [m.month for m in run.months] == [1, 2, 3, 4, 5]
    january = {1: "found", 2: "invalid"}
    assert run(1) == january and run(1) == january
    assert [r.original_email for r in run.found(1)] == [ADDRESS]
    both = january | {3: "invalid", 4: "not_found"}
    assert run(2) == both and run.found(2) == []
    assert run(3) == {2: "invalid", 3: "invalid", 4: "not_found"}  # 90 days before April start on 2 January
    assert run(4) == {3: "invalid", 4: "not_found"}  # 90 days before May start on 1 February
    assert run(5) == {5: "found", 6: "found"}
    assert run(5) == {5: "found", 6: "found"} and run(2) == {5: "found", 6: "found"}


def test_outcomes_need_only_the_addresses_found(run, monkeypatch):
    audit, given = L.K.audit_lookups, []

    def counted(requests, flat, keep):
        given.append(flat.count())
        return audit(requests, flat, keep)

    monkeypatch.setattr(L.K, "audit_lookups", counted)
    assert run(1) == {1: "found", 2: "invalid"} and run(2)[4] == "not_found"
    assert given == [1, 0]


def test_requests_split_by_month_in_utc(spark, scratch):
    # made-up requests around the turn of a month; one comes twice, one has no time
    times = ["2024-01-31T23:59:59.999999Z", "2024-02-01T00:00:00Z", "2024-02-01T00:00:00Z", None, "1969-12-31T23:59:59.5Z"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(times)] + [(0, times[0])], "request_id long, t string")
    requests = rows.selectExpr("request_id", "cast(t as timestamp) as requested_at")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        split = L.split_by_month(requests, f"{scratch}/requests")
        found = {m: sorted(r.request_id for r in split.filter(f"run_month <=> {m}").collect())
                 for m in ("date'2024-01-01'", "date'2024-02-01'", "date'1969-12-01'", "null")}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [*found.values()] == [[0, 0], [1, 2], [4], [3]]
    january = spark.read.parquet(f"{scratch}/requests/run_month=2024-01-01")
    assert sorted(r.request_id for r in january.collect()) == [0, 0]
