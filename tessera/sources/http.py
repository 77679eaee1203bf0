"""Fetching JSON over HTTP as a distributed job.

URLs are rows of a DataFrame, so fetching spreads over executors: each
partition opens one pooled client (connections are reused across its URLs),
follows redirects, retries connection errors with backoff, and fails the task on
a final status other than 2xx. Responses are returned as rows (id, URL, fetch
time, status, body) to be landed once and parsed from the landed copy, since Spark may retry a fetch task.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCHED_SCHEMA = "url string, fetched_at timestamp, http_status int, body string"

# (url, timeout seconds) -> (status, body text)
Transport = Callable[[str, float], tuple[int, str]]


MOST_REDIRECTS = 5
GROUP_BYTES = 16 << 20


class FetchError(RuntimeError):
    """A URL answered with an error status or could not be reached."""


def _text(body: bytes) -> str:
    # Bytes that are not UTF-8 become U+FFFD so one bad body cannot fail the task.
    return body.decode("utf-8", errors="replace")


def _file_transport(url: str, timeout: float) -> tuple[int, str]:
    with urllib.request.urlopen(url, timeout=timeout) as r:
        return 200, _text(r.read())


def pooled_transport(max_connections: int = 8) -> Transport:
    """An HTTP(S) client with a connection pool; ``file://`` URLs are read directly."""
    try:
        import urllib3

        # Redirects are the client's business; failed connections are retried by the caller, with its backoff.
        follow = urllib3.Retry(total=None, connect=0, read=0, other=0, status=0, redirect=MOST_REDIRECTS)
        pool = urllib3.PoolManager(maxsize=max_connections, retries=follow)
    except ImportError:
        pool = None

    def fetch(url: str, timeout: float) -> tuple[int, str]:
        if url.startswith("file:"):
            return _file_transport(url, timeout)
        if pool is None:
            try:
                with urllib.request.urlopen(url, timeout=timeout) as r:
                    return r.status, _text(r.read())
            except urllib.error.HTTPError as err:
                return err.code, _text(err.read())
        try:
            r = pool.request("GET", url, timeout=timeout)
        except urllib3.exceptions.HTTPError as err:
            raise ConnectionError(f"{url}: {err}") from err
        return r.status, _text(r.data)

    return fetch


def _fetch_with_retries(fetch: Transport, url: str, retries: int, timeout: float, backoff: float) -> tuple[int, str]:
    attempt = 0
    while True:
        try:
            return fetch(url, timeout)
        except OSError as err:
            attempt += 1
            if attempt > retries:
                raise FetchError(f"could not reach {url} after {retries + 1} attempts") from err
            time.sleep(backoff * 2 ** (attempt - 1))


def fetch_json(
    urls: DataFrame,
    url_col: str = "url",
    retries: int = 3,
    timeout: float = 30.0,
    backoff: float = 0.5,
    transport_factory: Callable[[], Transport] = pooled_transport,
    fail_on_error_status: bool = True,
    tasks: int | None = None,
    keep_unreachable: bool = False,
) -> DataFrame:
    """Fetch every URL once per row; returns response_id, url, fetched_at, http_status, body.

    URLs are dealt out over ``tasks`` tasks (the session's default parallelism
    if not given), however few files the URL table has. ``transport_factory``
    is called once per task on the executor, so each task owns one client and
    its connection pool. Connection errors are retried ``retries`` times; a
    final status other than 2xx raises ``FetchError`` unless
    ``fail_on_error_status`` is off, in which case it is returned. With
    ``keep_unreachable``, a URL that could not be reached gives a row without
    status and body instead of failing the job. The id is a hash of URL and
    fetch time.
    """

    def as_frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["url", "fetched_at", "http_status", "body"]).astype({"http_status": "Int32"})

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fetch = transport_factory()
        for batch in batches:
            out, held = [], 0
            for url in batch[url_col]:
                try:
                    status, body = _fetch_with_retries(fetch, url, retries, timeout, backoff)
                except FetchError:
                    if not keep_unreachable:
                        raise
                    status, body = None, None
                if fail_on_error_status and status is not None and not 200 <= status < 300:
                    raise FetchError(f"{url} answered {status}")
                out.append((url, dt.datetime.now(dt.timezone.utc), status, body))
                held += len(body or "")
                if held >= GROUP_BYTES:
                    yield as_frame(out)
                    out, held = [], 0
            yield as_frame(out)

    spread = urls.select(F.col(url_col).alias(url_col)).repartition(
        tasks or urls.sparkSession.sparkContext.defaultParallelism, F.col(url_col)
    )
    fetched = spread.mapInPandas(fetch_partition, FETCHED_SCHEMA)
    return fetched.select(F.xxhash64("url", "fetched_at").alias("response_id"), "*")
