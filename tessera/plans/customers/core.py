"""Customer restructuring and protection.

Nested company documents (company, then company entries, then customers)
are flattened with two ``explode`` steps, which are narrow: every row is
produced in the task that read its document, with no shuffle. Emails are
split into a shareable secure table (mask and SHA-256 only) and a restricted
reference table that maps each hash back to its address.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import (
    age_years,
    bucketize,
    email_domain,
    hash_md5,
    hash_sha256,
    mask_email,
    parse_date,
    timestamp_literal,
)
from tessera.operators.relational import add_audit_timestamp, add_surrogate_id, group_share, keyed_hash
from tessera.sources.landed import LANDED_SCHEMAS

# Customer struct field -> flat column, in output order.
CUSTOMER_FIELDS = {
    "Name": "customer_name",
    "Email": "email",
    "Birth": "date_of_birth",
    "Place of Birth": "place_of_birth",
    "Phone": "phone_number",
    "Role": "role",
}

SECURE_COLUMNS = [
    "customer_id",
    "company_id",
    "company_name",
    "customer_name",
    "email",
    "email_sha256",
    "date_of_birth",
    "age",
    "place_of_birth",
    "phone_number",
    "role",
    "load_timestamp",
]

# Age bands of the customer summary: (label, lowest age, highest age), inclusive.
AGE_BANDS = [("Under 30", None, 29), ("30-50", 30, 50), ("Over 50", 51, None)]

HEX64 = r"^[0-9a-f]{64}\z"


# The nested company documents, declared so readers need not infer them.
COMPANY_DOCS_SCHEMA = LANDED_SCHEMAS["company_docs"]


def _field(struct: Column, dtype: T.DataType, name: str) -> Column:
    """A struct field, or NULL text when the (inferred) struct lacks it."""
    if isinstance(dtype, T.StructType) and name in dtype.fieldNames():
        return struct.getField(name)
    return F.lit(None).cast("string")


def _element_type(schema: T.StructType, *path: str) -> T.DataType:
    dtype: T.DataType = schema
    for name in path:
        if not isinstance(dtype, T.StructType) or name not in dtype.fieldNames():
            return T.NullType()
        dtype = dtype[name].dataType
        if isinstance(dtype, T.ArrayType):
            dtype = dtype.elementType
    return dtype


def flatten_customers(docs: DataFrame) -> DataFrame:
    """One row per customer of each entry of each document, as raw text.

    NULL or empty entry and customer lists give no rows, and a repeated
    document repeats its rows. Company id and entry name are carried down.
    Fields missing from an inferred schema come out as NULL.
    """
    entry_type = _element_type(docs.schema, "CompanyInfo")
    customer_type = _element_type(docs.schema, "CompanyInfo", "Customers")
    entries = docs.select(F.col("CompanyID").alias("company_id"), F.explode("CompanyInfo").alias("entry"))
    people = entries.select(
        "company_id",
        _field(F.col("entry"), entry_type, "Name").alias("company_name"),
        F.explode(F.col("entry").getField("Customers")).alias("c"),
    )
    return people.select(
        "company_id",
        "company_name",
        *[_field(F.col("c"), customer_type, field).alias(name) for field, name in CUSTOMER_FIELDS.items()],
    )


def enrich_customers(flat: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Typed birth date, age at ``as_of``, one load time and a unique 64-bit id."""
    dob = parse_date("date_of_birth")
    typed = flat.withColumns({"date_of_birth": dob})
    typed = typed.withColumn("age", age_years("date_of_birth", as_of))
    typed = add_audit_timestamp(typed, "load_timestamp", as_of)
    typed = add_surrogate_id(typed, "customer_id")
    return typed.select(
        "customer_id",
        "company_id",
        "company_name",
        "customer_name",
        "email",
        "date_of_birth",
        "age",
        "place_of_birth",
        "phone_number",
        "role",
        "load_timestamp",
    )


def protect_emails(flat: DataFrame) -> DataFrame:
    """Domain, display mask, SHA-256 and MD5 of every raw email."""
    return flat.select(
        "company_id",
        "customer_name",
        "email",
        email_domain("email").alias("email_domain"),
        mask_email("email").alias("email_masked"),
        hash_sha256("email").alias("email_sha256"),
        hash_md5("email").alias("email_md5"),
    )


def secure_customers(flat: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The shareable table: an allow-list of columns, the email as mask and hash.

    No column holds the raw address or its MD5.
    """
    enriched = enrich_customers(flat, as_of)
    return enriched.withColumns(
        {"email_sha256": hash_sha256("email"), "email": mask_email("email")}
    ).select(*SECURE_COLUMNS)


def email_reference(flat: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Restricted map from each distinct raw email to its hash, mask and domain.

    Emails are compared exactly; NULL emails give one all-NULL row.
    """
    emails = flat.select("email").distinct()
    return emails.select(
        hash_sha256("email").alias("email_hash"),
        F.col("email").alias("original_email"),
        mask_email("email").alias("email_masked"),
        email_domain("email").alias("email_domain"),
        timestamp_literal(as_of).alias("created_at"),
    )


def known_hashes(flat: DataFrame) -> DataFrame:
    """SHA-256 of every distinct non-NULL raw email, one row each."""
    return flat.select("email").filter(F.col("email").isNotNull()).distinct().select(
        hash_sha256("email").alias("email_hash")
    )


def lookup_by_hash(reference: DataFrame, requests: DataFrame) -> DataFrame:
    """Reference rows whose hash some request asks for, each address once."""
    asked = requests.select("email_hash").filter(F.col("email_hash").isNotNull()).distinct()
    return (
        reference.filter(F.col("original_email").isNotNull())
        .join(asked, "email_hash", "left_semi")
        .select("email_hash", "original_email")
    )


def _valid_hash(c: Column) -> Column:
    return c.isNotNull() & c.rlike(HEX64)


def audit_lookups(requests: DataFrame, flat: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One audit row per access request with its outcome; never the address.

    ``invalid`` for a NULL or malformed hash, ``found`` when it is the
    SHA-256 of a known address, else ``not_found``. Request columns named in
    ``keep`` are carried after the outcome.
    """
    known = known_hashes(flat).withColumn("__known", F.lit(True))
    j = requests.join(known, "email_hash", "left")
    outcome = (
        F.when(~_valid_hash(F.col("email_hash")), F.lit("invalid"))
        .when(F.col("__known"), F.lit("found"))
        .otherwise(F.lit("not_found"))
    )
    return j.select("request_id", "requester", "requested_at", "email_hash", outcome.alias("outcome"), *keep)


def apply_retention(log: DataFrame, column: str, as_of: dt.datetime, days: int = 90) -> DataFrame:
    """Rows whose time lies in ``[as_of - days, as_of]``; the rest drop."""
    start = as_of - dt.timedelta(days=days)
    t = F.col(column)
    return log.filter((t >= timestamp_literal(start)) & (t <= timestamp_literal(as_of)))


def keyed_ids(flat: DataFrame) -> DataFrame:
    """A stable 64-bit id from (company_id, customer_name, email), NULL included."""
    key = ["company_id", "customer_name", "email"]
    return flat.select(keyed_hash(key).alias("customer_id"), *key)


def customers_by_role(flat: DataFrame) -> DataFrame:
    """Customers per role as stored (NULL a group)."""
    return flat.groupBy("role").agg(F.count(F.lit(1)).alias("customer_count"))


def domain_distribution(flat: DataFrame) -> DataFrame:
    """Customers per domain of the masked address, with percentages."""
    masked = flat.select(email_domain(mask_email("email")).alias("domain"))
    return group_share(masked, "domain", "customer_count", "percentage")


def with_age(flat: DataFrame, as_of: dt.date) -> DataFrame:
    """Flattened customers with the typed birth date ``dob`` and ``age`` at ``as_of``."""
    return flat.withColumn("dob", parse_date("date_of_birth")).withColumn("age", age_years("dob", as_of))


def age_statistics(flat: DataFrame, as_of: dt.date) -> DataFrame:
    """Customer total and minimum, maximum and unrounded mean age."""
    aged = with_age(flat, as_of)
    return aged.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
        F.avg("age").cast("double").alias("avg_age"),
    )


def role_demographics(flat: DataFrame, as_of: dt.date) -> DataFrame:
    """Per role: customers, mean age, earliest and latest birth date."""
    aged = with_age(flat, as_of)
    return aged.groupBy("role").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.avg("age").cast("double").alias("avg_age"),
        F.min("dob").alias("oldest_dob"),
        F.max("dob").alias("youngest_dob"),
    )


def age_distribution(flat: DataFrame, as_of: dt.date) -> DataFrame:
    """Customers per age band; a missing age gets the ``Unknown`` band."""
    aged = with_age(flat, as_of)
    band = bucketize("age", AGE_BANDS, default="Unknown")
    return aged.groupBy(band.alias("age_group")).agg(F.count(F.lit(1)).alias("customer_count"))


def customer_company_summary(docs: DataFrame) -> DataFrame:
    """Per document id: customers, distinct entry names and emails, unusable emails."""
    flat = flatten_customers(docs)
    e = F.col("email")
    return flat.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_distinct("company_name").alias("company_names"),
        F.count_distinct("email").alias("distinct_emails"),
        F.count_if(e.isNull() | ~e.contains("@")).alias("unusable_emails"),
    )


def requester_activity(requests: DataFrame, flat: DataFrame) -> DataFrame:
    """Per requester: lookups, distinct hashes asked, lookups that found an address."""
    known = known_hashes(flat).withColumn("__known", F.lit(True))
    j = requests.join(known, "email_hash", "left")
    return j.groupBy("requester").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("email_hash").alias("distinct_hashes"),
        F.count_if(F.coalesce(F.col("__known"), F.lit(False))).alias("found"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
    )


def lookup_outcomes_by_purpose(requests: DataFrame, flat: DataFrame) -> DataFrame:
    """Audit summary: lookups per stated purpose and outcome (found, not_found, invalid)."""
    audited = audit_lookups(requests, flat, keep=["purpose"])
    return audited.groupBy("purpose", "outcome").agg(F.count(F.lit(1)).alias("lookups"))
