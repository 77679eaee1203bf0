"""The whole directory run from a list of URLs, in which no URL can spoil another's records.

Each URL is fetched with retries. Its answer is kept as it came. Where it is no
usable list of records, the URL's latest usable stored answer takes its place;
where there is none either, the URL is listed as left over.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import sinks
from tessera.plans.directory.core import RECORD_COLUMNS, institutions_from_responses, top_countries, usable_body

ANSWER_COLUMNS = ["url", "fetched_at", "http_status", "body"]


def latest_usable(stored: DataFrame) -> DataFrame:
    """Each URL's latest usable stored answer; of those fetched at the same time, the one with the highest id."""
    usable = stored.filter(usable_body(stored))
    order = F.struct("fetched_at", "response_id")
    # Ids alone are compared, so bodies travel once, and only the chosen ones.
    latest = usable.groupBy("url").agg(F.max(order).alias("latest")).select("url", "latest.*")
    return usable.join(latest, ["url", "fetched_at", "response_id"], "left_semi")


def chosen_answers(fetched: DataFrame, stored: DataFrame) -> DataFrame:
    """The answer that counts for each URL and its ``source``: ``fetched`` if usable, else the latest ``stored`` one."""
    good = fetched.filter(usable_body(fetched)).select("url", "fetched_at", "http_status", "body", F.lit("fetched").alias("source"))
    failed = fetched.join(good.select("url"), "url", "left_anti").select("url").distinct()
    spare = latest_usable(stored.join(failed, "url", "left_semi"))
    return good.unionByName(spare.select(*ANSWER_COLUMNS, F.lit("stored").alias("source")))


def run_fetch_job(spark: SparkSession, urls: DataFrame, stored: DataFrame, fetch: Callable[[DataFrame], DataFrame], out: str) -> DataFrame:
    """Fetch each URL, fall back to stored answers, and return one record per element of the answers that count.

    ``fetch`` takes a DataFrame of URLs and returns ``url``, ``fetched_at``, ``http_status`` and ``body`` for each, also
    for those that fail, as :func:`tessera.sources.http.fetch_json` does with ``fail_on_error_status`` off and
    ``keep_unreachable``. Writes below ``out``: ``answers`` as fetched, ``records``, ``left_over`` (URLs without any
    usable answer) and ``top_countries``.
    """
    sinks.write_parquet(fetch(urls.select("url").distinct()).select(*ANSWER_COLUMNS), f"{out}/answers")
    fetched = spark.read.parquet(f"{out}/answers")
    sinks.write_parquet(chosen_answers(fetched, stored), f"{out}/chosen")
    chosen = spark.read.parquet(f"{out}/chosen")
    parsed = institutions_from_responses(chosen.withColumn("response_id", F.lit(None).cast("long")), keep=["source"])
    sinks.write_parquet(parsed.select("url", "fetched_at", *RECORD_COLUMNS, "source"), f"{out}/records")
    records = spark.read.parquet(f"{out}/records")
    sinks.run_together(
        lambda: sinks.write_parquet(fetched.select("url", "http_status").join(chosen, "url", "left_anti"), f"{out}/left_over"),
        lambda: sinks.write_parquet(top_countries(records, 3), f"{out}/top_countries"),
    )
    return records
