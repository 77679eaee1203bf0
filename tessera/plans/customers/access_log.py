"""Monthly service of restricted email lookups, with one lasting audit log.

A run answers one calendar month of requests: found addresses go to restricted
storage, and every request goes to the log with its outcome, never with an
address. Then entries past their retention are deleted from the log. The log is
a catalog table split by run month, so a run rewrites its own month and the one
that the retention limit falls into, drops older ones, and reads no others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import timestamp_literal
from tessera.plans.customers import core as K
from tessera.session import run_folder

LOG_COLUMNS = {
    "request_id": "bigint", "requester": "string", "requested_at": "timestamp", "email_hash": "string",
    "purpose": "string", "outcome": "string",
}
RETENTION_DAYS = 90


def next_month(month: dt.date) -> dt.date:
    return (month.replace(day=1) + dt.timedelta(days=32)).replace(day=1)


def _midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day)


def months_of(requests: DataFrame) -> list[dt.date]:
    """Every calendar month from the first request to the last."""
    first, last = requests.agg(F.trunc(F.min("requested_at"), "month"), F.trunc(F.max("requested_at"), "month")).first()
    months = [first] if first else []
    while months and months[-1] < last:
        months.append(next_month(months[-1]))
    return months


def split_by_month(requests: DataFrame, path: str) -> DataFrame:
    """Write requests to ``path``, split by their calendar month (UTC) as ``run_month``, so that a run can read its own alone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("requested_at") / 86400).cast("int"))
    by_month = requests.withColumn("run_month", F.trunc(day, "month"))
    by_month.hint("rebalance", F.col("run_month")).write.partitionBy("run_month").parquet(path)
    return requests.sparkSession.read.schema(by_month.schema).parquet(path)


def _replace_month(spark: SparkSession, log: str, month: dt.date, rows: DataFrame) -> None:
    spark.sql(
        f"INSERT OVERWRITE TABLE {log} PARTITION (run_month = DATE'{month}') SELECT {', '.join(LOG_COLUMNS)} FROM {{rows}}", rows=rows
    )


def delete_expired(spark: SparkSession, log: str, limit: dt.datetime) -> None:
    """Delete all entries requested before ``limit`` from the log."""
    old = spark.table(log).filter(F.col("run_month") <= F.lit(limit.date()))
    held = [r["run_month"] for r in old.select("run_month").distinct().collect()]  # one for each month
    for month in held:
        if _midnight(next_month(month)) <= limit:
            spark.sql(f"ALTER TABLE {log} DROP IF EXISTS PARTITION (run_month = DATE'{month}')")
        elif _midnight(month) < limit:
            # A table can't be read while it is overwritten, so what stays is written elsewhere first.
            kept = f"{run_folder(spark, 'access-log')}/kept"
            entries = spark.table(log).filter((F.col("run_month") == F.lit(month)) & (F.col("requested_at") >= timestamp_literal(limit)))
            entries.write.parquet(kept)
            _replace_month(spark, log, month, spark.read.parquet(kept))


def serve_month(spark: SparkSession, month: dt.date, requests: DataFrame, reference: DataFrame, log: str, restricted: str,
                days: int = RETENTION_DAYS) -> None:
    """Answer the requests of the month that starts at ``month``, log them, and delete expired entries.

    ``reference`` maps hashes to addresses (``email_hash``, ``original_email``). It is read once: found addresses are
    written below ``restricted`` alone, and the log's outcomes follow from these. Entries older than ``days`` at the end of
    the latest month in the log are deleted. Repeating a run changes nothing.
    """
    columns = ", ".join(f"{name} {kind}" for name, kind in LOG_COLUMNS.items())
    spark.sql(f"CREATE TABLE IF NOT EXISTS {log} ({columns}, run_month date) USING parquet PARTITIONED BY (run_month)")
    at = F.col("requested_at")
    asked = requests.filter((at >= timestamp_literal(_midnight(month))) & (at < timestamp_literal(_midnight(next_month(month)))))
    answers = K.lookup_by_hash(reference, asked)
    answers.write.mode("overwrite").parquet(f"{restricted}/run_month={month}")
    found = spark.read.schema(answers.schema).parquet(f"{restricted}/run_month={month}")
    _replace_month(spark, log, month, K.audit_lookups(asked, found.select(F.col("original_email").alias("email")), keep=["purpose"]))
    latest = spark.table(log).filter(F.col("run_month") > F.lit(month)).agg(F.max("run_month")).first()[0] or month
    delete_expired(spark, log, _midnight(next_month(latest)) - dt.timedelta(days=days))
