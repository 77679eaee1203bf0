"""Quality checks of the customer tables.

The row-level checks of the validation report share one aggregation over
the secure table; the document count is a scalar subquery on the input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import hash_md5, hash_sha256, is_hex_digest, mask_email
from tessera.operators.quality import compare_runs, duplicate_groups, expand_rows, rule_counts, schema_report, single_check
from tessera.operators.relational import status
from tessera.plans.customers.core import SECURE_COLUMNS, with_age

# A well-formed address: one '@', something before it, and a dotted part after it.
WELL_FORMED_EMAIL = r"(?s)^[^@]+@[^@]+\.[^@]+$"
# A masked address: asterisks, '@', and a domain with a dot inside it.
MASKED_EMAIL = r"(?s)^\*+@.+\..+$"

SECURE_TYPES = {
    "customer_id": "bigint",
    "company_id": "string",
    "company_name": "string",
    "customer_name": "string",
    "email": "string",
    "email_sha256": "string",
    "date_of_birth": "date",
    "age": "bigint",
    "place_of_birth": "string",
    "phone_number": "string",
    "role": "string",
    "load_timestamp": "timestamp",
}

SECURE_TEXT_COLUMNS = [
    "company_id",
    "company_name",
    "customer_name",
    "email",
    "email_sha256",
    "place_of_birth",
    "phone_number",
    "role",
]


def validation_report(secure: DataFrame, docs: DataFrame) -> DataFrame:
    """Row count, required NULLs, masking and hash uniqueness of the secure table."""
    doc_count = docs.agg(F.count(F.lit(1))).scalar()
    sha = F.col("email_sha256")
    a = secure.agg(
        F.count(F.lit(1)).alias("rows"),
        (
            F.count_if(F.col("customer_name").isNull())
            + F.count_if(F.col("email").isNull())
            + F.count_if(sha.isNull())
        ).alias("nulls"),
        F.count_if(F.coalesce(F.col("email").rlike(MASKED_EMAIL), F.lit(False))).alias("masked"),
        (F.count_distinct(sha) + F.max(F.when(sha.isNull(), 1).otherwise(0))).alias("hashes"),
    )
    rows, hashes = F.col("rows"), F.coalesce(F.col("hashes"), F.lit(0))
    checks = [
        single_check("check_name", "row_count", rows, doc_count, rows > 0),
        single_check("check_name", "null_check", F.col("nulls"), rows, F.col("nulls") == 0),
        single_check("check_name", "email_masking", F.col("masked"), rows, F.col("masked") == rows),
        single_check("check_name", "hash_uniqueness", hashes, rows, hashes == rows, fail="WARNING"),
    ]
    return expand_rows(a, checks)


def email_format_check(flat: DataFrame) -> DataFrame:
    """Raw emails that are NULL or not well formed, before masking."""
    e = F.col("email")
    a = flat.agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(e.isNull()).alias("null_emails"),
        F.count_if(e.isNotNull() & ~e.rlike(WELL_FORMED_EMAIL)).alias("malformed"),
    )
    return a.withColumn("status", status((F.col("malformed") == 0) & (F.col("null_emails") == 0)))


def masking_check(flat: DataFrame) -> DataFrame:
    """Every secure email must look masked; NULL and dotless domains fail."""
    m = mask_email("email")
    a = flat.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.coalesce(m.rlike(MASKED_EMAIL), F.lit(False))).alias("properly_masked"),
    )
    return a.withColumn("status", status(F.col("properly_masked") == F.col("total")))


def plaintext_check(secure: DataFrame) -> DataFrame:
    """Per text column, values that contain '@' and do not start with '*'."""
    rules = {
        c: F.col(c).contains("@") & ~F.col(c).startswith("*") for c in SECURE_TEXT_COLUMNS
    }
    return rule_counts(secure, rules, name="column_name", count="flagged")


def hash_shape_check(flat: DataFrame) -> DataFrame:
    """SHA-256 and MD5 digests must be lowercase hex of length 64 and 32."""
    digests = (("email_sha256", hash_sha256("email"), 64), ("email_md5", hash_md5("email"), 32))
    counts = flat.agg(*[
        count.alias(f"{name}_{what}")
        for name, digest, length in digests
        for what, count in (
            ("checked", F.count(digest)),
            ("bad", F.count_if(digest.isNotNull() & ~is_hex_digest(digest, length))),
            ("nulls", F.count_if(digest.isNull())),
        )
    ])
    return expand_rows(counts, [
        [
            F.lit(name).alias("hash_column"),
            F.lit(length).cast("int").alias("expected_length"),
            *[F.col(f"{name}_{what}").alias(what) for what in ("checked", "bad", "nulls")],
            status(F.col(f"{name}_bad") == 0).alias("status"),
        ]
        for name, _, length in digests
    ])


def age_range_check(flat: DataFrame, as_of: dt.date, low: int = 20, high: int = 100) -> DataFrame:
    """Ages outside the open range (low, high), and rows with no age."""
    aged = with_age(flat, as_of)
    age = F.col("age")
    a = aged.agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(age.isNotNull() & ~((age > low) & (age < high))).alias("out_of_range"),
        F.count_if(age.isNull()).alias("null_ages"),
    )
    return a.withColumn("status", status((F.col("out_of_range") == 0) & (F.col("null_ages") == 0)))


def repeated_email_hashes(flat: DataFrame) -> DataFrame:
    """SHA-256 values (NULL as one value) on more than one customer row."""
    hashed = flat.select(hash_sha256("email").alias("email_sha256"))
    return duplicate_groups(hashed, ["email_sha256"])


def row_count_check(docs: DataFrame, flat: DataFrame) -> DataFrame:
    """Documents before and customers after flattening; PASS when any customer results."""
    after = flat.agg(F.count(F.lit(1))).scalar()
    a = docs.agg(F.count(F.lit(1)).alias("before")).select("before", after.alias("after"))
    return a.withColumn("status", status(F.col("after") >= 1))


def schema_check(spark: SparkSession, secure: DataFrame) -> DataFrame:
    """Every required secure column with its type; extra columns fail."""
    return schema_report(spark, secure.schema, SECURE_TYPES, extra_columns_fail=True)


def reordered_copy(docs: DataFrame, partitions: int | None = None) -> DataFrame:
    """The same documents in another order and another split.

    Round-robin repartitioning spreads even a heavily repeated document over
    all partitions, and Spark sorts rows before assigning them so a retried
    task places every row where the first attempt did. Within a partition the
    rows are then put in the order of a hash of the whole row.
    """
    n = partitions or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    h = F.xxhash64(F.to_json(F.struct(*[F.col(f"`{c}`") for c in docs.columns])))
    return docs.repartition(n).sortWithinPartitions(h.desc())


def rerun_diff(first: DataFrame, second: DataFrame) -> DataFrame:
    """Surplus rows of either secure run, over and with every column but the id; equal runs give no rows."""
    return compare_runs(first, second, [c for c in SECURE_COLUMNS if c != "customer_id"])

