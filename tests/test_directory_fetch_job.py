"""The directory run from URLs: failures stay with their URL. Services and answers are made up for the test."""

from __future__ import annotations

import datetime as dt

from tessera.plans.directory.fetch_job import run_fetch_job
from tessera.sources.http import fetch_json

GOOD = '[{"name": "%s", "country": "X"}, 5]'
SERVICE = {"a": (200, GOOD % "a"), "b": (500, "down"), "c": (200, "<html>"), "d": (404, ""), "f": (200, "[]"), "g": (200, GOOD % "g")}


def made_up_service():
    """Answers by URL; ``g`` is reached at the second attempt, ``e`` never."""
    tried = set()

    def fetch(url, timeout):
        if url not in SERVICE or (url == "g" and url not in tried):
            tried.add(url)
            raise ConnectionError(url)
        return SERVICE[url]

    return fetch


def test_one_failing_url_changes_no_other(spark, scratch):
    day = lambda n: dt.datetime(2024, 1, n)
    stored = spark.createDataFrame(
        [
            (1, "b", day(1), 200, GOOD % "old"), (2, "b", day(2), 200, GOOD % "lower id"), (3, "b", day(2), 200, GOOD % "latest"),
            (4, "b", day(3), 200, GOOD % "cut short" + "["), (5, "a", day(3), 200, GOOD % "not needed"),
            (6, "e", day(1), 200, GOOD % "e"), (7, "d", day(1), 500, GOOD % "error"), (8, "f", day(1), 200, GOOD % "f"),
        ],
        "response_id long, url string, fetched_at timestamp, http_status int, body string",
    )
    urls = spark.createDataFrame([(u,) for u in "aabcdefg"], "url string")
    fetch = lambda u: fetch_json(u, backoff=0, transport_factory=made_up_service, fail_on_error_status=False, keep_unreachable=True)
    records = run_fetch_job(spark, urls, stored, fetch, scratch).collect()
    named = {(r.url, r.name, r.source) for r in records if r.name}
    assert named == {("a", "a", "fetched"), ("g", "g", "fetched"), ("b", "latest", "stored"), ("e", "e", "stored")}
    assert len(records) == 8 and {r.fetched_at for r in records if r.url == "b"} == {day(2)}
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/left_over").collect()} == {("c", 200), ("d", 404)}
    assert spark.read.parquet(f"{scratch}/answers").count() == 7
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/top_countries").collect()] == [(None, 4), ("X", 4)]
