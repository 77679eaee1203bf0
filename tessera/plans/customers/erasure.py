"""Deleting the people who ask for it from the published customer tables.

A request names an address by its hash. It covers every spelling of that
address: letter case and outer spaces don't matter. The published tables hold
hashes, so each covered spelling is deleted by its own hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import sinks
from tessera.functions import hash_sha256


def spellings(flat: DataFrame) -> DataFrame:
    """Every customer email as written, by ``email_hash``, with the ``address`` it stands for and its ``company_id``; blank ones are left out."""
    address = F.lower(F.trim("email"))
    return flat.select("company_id", hash_sha256("email").alias("email_hash"), address.alias("address")).filter("address <> ''")


def covered_hashes(requests: DataFrame, flat: DataFrame) -> DataFrame:
    """The different hashes (``email_hash``) of all emails that some request covers."""
    known = spellings(flat).select("email_hash", "address").distinct()
    asked = known.join(requests.select("email_hash").distinct(), "email_hash", "left_semi").select("address").distinct()
    return known.join(asked, "address", "left_semi").select("email_hash")


def erasure_report(requests: DataFrame, flat: DataFrame) -> DataFrame:
    """One row per request: ``records_erased``, the customer records that it covers, and their different ``companies``.

    Requests for the same person each count that person's records. Unknown, malformed and NULL hashes cover none.
    """
    known = spellings(flat)
    held = known.groupBy("address").agg(F.count("*").alias("records"), F.count_distinct("company_id").alias("companies"))
    named = known.select("email_hash", "address").distinct().join(requests.select("email_hash").distinct(), "email_hash", "left_semi")
    return requests.join(named.join(held, "address"), "email_hash", "left").select(
        "request_id", "email_hash", F.coalesce("records", F.lit(0)).alias("records_erased"), F.coalesce("companies", F.lit(0)).alias("companies")
    )


def erase(spark: SparkSession, table: str, hash_column: str, covered: DataFrame, work: str) -> None:
    """Delete the rows of a catalog table whose hash is in ``covered`` (``email_hash``); an error if any are left.

    A table without such rows is not touched, so a repeated run changes nothing. A table can't be read while it is
    overwritten, so the rows that stay are first written to ``work``, which must be as protected as the table.
    """
    hashes = covered.select(F.col("email_hash").alias("covered_hash"))
    match = F.col(hash_column) == F.col("covered_hash")

    def clean() -> bool:
        return spark.table(table).join(hashes, match, "left_semi").isEmpty()

    if clean():
        return
    sinks.write_parquet(spark.table(table).join(hashes, match, "left_anti"), work)
    spark.sql(f"INSERT OVERWRITE TABLE {table} SELECT * FROM {{rows}}", rows=spark.read.parquet(work))
    spark.catalog.refreshTable(table)
    if not clean():
        raise RuntimeError(f"{table} still holds records that were to be erased")


def run_erasure(spark: SparkSession, requests: DataFrame, flat: DataFrame, secure: str, reference: str, restricted: str) -> DataFrame:
    """Erase everyone whom ``requests`` (``request_id``, ``email_hash``) cover from both published tables.

    ``flat`` holds the flattened customers that the tables ``secure`` and ``reference`` were published from. The folder
    ``restricted`` takes the hashes, the rows that stay and the report, which is returned and holds no address.
    """
    sinks.run_together(
        lambda: sinks.write_parquet(covered_hashes(requests, flat), f"{restricted}/covered"),
        lambda: sinks.write_parquet(erasure_report(requests, flat), f"{restricted}/report"),
    )
    covered = spark.read.parquet(f"{restricted}/covered")
    erase(spark, secure, "email_sha256", covered, f"{restricted}/kept/secure_customers")
    erase(spark, reference, "email_hash", covered, f"{restricted}/kept/email_reference")
    return spark.read.parquet(f"{restricted}/report")
