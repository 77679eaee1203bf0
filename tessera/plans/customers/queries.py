"""Customer queries over a folder of landed tables (``company_docs``,
``lookup_requests``).

Ages and load times are fixed once per run (``as_of``) instead of reading
the clock in every action, so every output of a run agrees.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import sinks
from tessera.plans.customers import access_log, anonymity, erasure
from tessera.plans.customers import checks as C
from tessera.plans.customers import core as K
from tessera.plans.customers import privacy as P
from tessera.plans.customers import people
from tessera.session import run_folder
from tessera.sources.tables import read_named

AS_OF = dt.datetime(2025, 1, 1)
RETENTION_AS_OF = dt.datetime(2024, 12, 31)
RETENTION_DAYS = 90


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "company_docs")


def _flat(spark: SparkSession, folder: str) -> DataFrame:
    return K.flatten_customers(_docs(spark, folder))


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "lookup_requests")


def _secure(spark: SparkSession, folder: str) -> DataFrame:
    return K.secure_customers(_flat(spark, folder), AS_OF)


def flatten_customers(spark: SparkSession, folder: str) -> DataFrame:
    """One flat row per customer of every company document."""
    return _flat(spark, folder)


def enrich_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Flattened customers with typed birth date, age, load time and a unique id."""
    return K.enrich_customers(_flat(spark, folder), AS_OF)


def protect_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer email with its domain, mask, SHA-256 and MD5."""
    return K.protect_emails(_flat(spark, folder))


def secure_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The shareable customer table: masked email and its hash, no raw address."""
    return _secure(spark, folder)


def email_reference(spark: SparkSession, folder: str) -> DataFrame:
    """The restricted email reference, written to restricted storage and read back."""
    out = f"{run_folder(spark, 'email-reference')}/restricted/email_reference"
    sinks.write_parquet(K.email_reference(_flat(spark, folder), AS_OF), out)
    return spark.read.parquet(out)


def lookup_by_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Original addresses for the hashes that lookup requests ask for."""
    ref = K.email_reference(_flat(spark, folder), AS_OF)
    return K.lookup_by_hash(ref, _requests(spark, folder))


def append_to_audit_log(spark: SparkSession, requests: DataFrame, flat: DataFrame, log: str) -> DataFrame:
    """Append one audit row per request to the log table ``log`` and return the whole log.

    The table is created when the first run writes to it. Requests that the log
    already holds are left out, so a repeated run changes nothing.
    """
    audited = K.audit_lookups(requests, flat)
    if spark.catalog.tableExists(log):
        audited = audited.join(spark.table(log).select("request_id"), "request_id", "left_anti")
    audited.write.mode("append").saveAsTable(log)
    return spark.table(log)


def audit_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Audit rows of all requests, appended to a new audit log table and returned from it."""
    log = "lookup_audit_" + run_folder(spark, "audit-log").rsplit("-", 1)[-1]
    return append_to_audit_log(spark, _requests(spark, folder), _flat(spark, folder), log)


def access_log_job(spark: SparkSession, folder: str) -> DataFrame:
    """The audit log after one run for each month of lookup requests, in order."""
    run = run_folder(spark, "access-log")
    log = "access_log_" + run.rsplit("-", 1)[-1]
    reference = f"{run}/restricted/email_reference"
    sinks.write_parquet(K.email_reference(_flat(spark, folder), AS_OF), reference)
    requests = _requests(spark, folder)
    # Addresses that no request asks for are left out once, not again in every run.
    asked = f"{run}/restricted/asked"
    sinks.write_parquet(K.lookup_by_hash(spark.read.parquet(reference), requests), asked)
    addresses, by_month = spark.read.parquet(asked), access_log.split_by_month(requests, f"{run}/requests")
    for month in access_log.months_of(requests):
        own = by_month.filter(F.col("run_month") == F.lit(month))
        access_log.serve_month(spark, month, own, addresses, log, f"{run}/restricted/found")
    return spark.table(log).select("request_id", "run_month", "requester", "requested_at", "email_hash", "purpose", "outcome")


def apply_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Access-log rows inside the retention period, written to a new location."""
    out = f"{run_folder(spark, 'retention')}/lookup_requests_retained"
    sinks.write_parquet(K.apply_retention(_requests(spark, folder), "requested_at", RETENTION_AS_OF, RETENTION_DAYS), out)
    return spark.read.parquet(out)


def customer_keyed_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Stable ids from each customer's business key, with id collisions flagged."""
    from tessera.operators.quality import id_collisions

    ids = K.keyed_ids(_flat(spark, folder))
    return id_collisions(ids, "customer_id", ["company_id", "customer_name", "email"]).select(
        "customer_id", "company_id", "customer_name", "email", "collision"
    )


def lookup_outcomes_by_purpose(spark: SparkSession, folder: str) -> DataFrame:
    """Lookups per stated purpose and outcome."""
    return K.lookup_outcomes_by_purpose(_requests(spark, folder), _flat(spark, folder))


def customers_by_role(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per role as stored."""
    return K.customers_by_role(_flat(spark, folder))


def domain_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per email domain (from the masked address), with percentages."""
    return K.domain_distribution(_flat(spark, folder))


def age_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Customer total and minimum, maximum and mean age."""
    return K.age_statistics(_flat(spark, folder), AS_OF.date())


def role_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Per role: customers, mean age, earliest and latest birth date."""
    return K.role_demographics(_flat(spark, folder), AS_OF.date())


def age_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per age band, with unknown ages in their own band."""
    return K.age_distribution(_flat(spark, folder), AS_OF.date())


def customer_company_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per company document id: customers, entry names, distinct and unusable emails."""
    return K.customer_company_summary(_docs(spark, folder))


def requester_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per requester: lookups, distinct hashes asked and lookups that found an address."""
    return K.requester_activity(_requests(spark, folder), _flat(spark, folder))


def customer_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, required NULLs, masking and hash uniqueness of the secure table."""
    return C.validation_report(_secure(spark, folder), _docs(spark, folder))


def email_format_check(spark: SparkSession, folder: str) -> DataFrame:
    """Raw emails that are missing or not well formed."""
    return C.email_format_check(_flat(spark, folder))


def masking_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every secure email looks masked."""
    return C.masking_check(_flat(spark, folder))


def plaintext_check(spark: SparkSession, folder: str) -> DataFrame:
    """Secure text values that look like readable email addresses, per column."""
    return C.plaintext_check(_secure(spark, folder))


def hash_shape_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the email digests are lowercase hex of the right length."""
    return C.hash_shape_check(_flat(spark, folder))


def age_range_check(spark: SparkSession, folder: str) -> DataFrame:
    """Ages outside the plausible open range 20 to 100, and missing ages."""
    return C.age_range_check(_flat(spark, folder), AS_OF.date())


def repeated_email_hashes(spark: SparkSession, folder: str) -> DataFrame:
    """Email hashes held by more than one customer row."""
    return C.repeated_email_hashes(_flat(spark, folder))


def customer_row_count_check(spark: SparkSession, folder: str) -> DataFrame:
    """Documents before and customers after flattening."""
    docs = _docs(spark, folder)
    return C.row_count_check(docs, K.flatten_customers(docs))


def customer_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the secure table, as written, has exactly the required columns and types."""
    out = f"{run_folder(spark, 'schema-check')}/secure_customers"
    sinks.write_parquet(_secure(spark, folder), out)
    return C.schema_check(spark, spark.read.parquet(out))


def customer_rerun_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that differ between two secure runs over reordered input (none when stable)."""
    docs = _docs(spark, folder)
    first = K.secure_customers(K.flatten_customers(docs), AS_OF)
    second = K.secure_customers(K.flatten_customers(C.reordered_copy(docs)), AS_OF)
    return C.rerun_diff(first, second)


def publish_secure(spark: SparkSession, secure: DataFrame, out: str, table: str) -> DataFrame:
    """Write the secure table once as Parquet, then CSV and a catalog table from it.

    Rows are counted while the Parquet copy is written; the other targets are
    written from that copy, so the table is computed once and every target
    holds the same ids. Each target is read back and its count compared.
    """
    parquet_path = f"{out}/parquet"
    written = sinks.observed_write(secure, lambda d: sinks.write_parquet(d, parquet_path))
    landed = spark.read.parquet(parquet_path)
    sinks.write_csv(landed, f"{out}/csv")
    sinks.save_table(landed, table, path=f"{out}/table")
    schema = landed.schema
    checks = [
        sinks.verification_row("parquet", written, spark.read.parquet(parquet_path).count()),
        sinks.verification_row("csv", written, sinks.read_csv(spark, f"{out}/csv", schema).count()),
        sinks.verification_row("table", written, spark.table(table).count()),
    ]
    return spark.createDataFrame(checks, "target string, rows_written bigint, rows_read bigint, status string")


def customer_publish(spark: SparkSession, folder: str) -> DataFrame:
    """The secure table published to Parquet, CSV and a catalog table, each verified."""
    out = run_folder(spark, "customer-publish")
    name = "secure_customers_" + out.rsplit("-", 1)[-1]
    return publish_secure(spark, _secure(spark, folder), out, name)


def run_customer_job(spark: SparkSession, docs: DataFrame, out: str, restricted: str, as_of: dt.datetime) -> DataFrame:
    """The whole customer run; returns the published secure table.

    Flatten, type and enrich, protect emails, publish the secure table
    (Parquet and CSV) and the restricted reference (Parquet and CSV, under
    ``restricted``), then validate and summarise. A failing validation is
    written to the report but never blocks the writes. No step prints data.
    """
    flat = K.flatten_customers(docs)
    secure_path = f"{out}/secure_customers"
    reference_path = f"{restricted}/email_reference"

    def publish_secure_table() -> None:
        sinks.write_parquet(K.secure_customers(flat, as_of), f"{secure_path}/parquet")
        landed = spark.read.parquet(f"{secure_path}/parquet")
        sinks.run_together(
            lambda: sinks.write_csv(landed, f"{secure_path}/csv"),
            lambda: sinks.write_parquet(C.validation_report(landed, docs), f"{out}/validation_report", files=1),
        )

    def publish_reference() -> None:
        sinks.write_parquet(K.email_reference(flat, as_of), f"{reference_path}/parquet")
        sinks.write_csv(spark.read.parquet(f"{reference_path}/parquet"), f"{reference_path}/csv")

    sinks.run_together(
        publish_secure_table,
        publish_reference,
        # Roles and domains grow with the data, so they are written in parallel;
        # the age summary has at most four bands.
        lambda: sinks.write_parquet(K.customers_by_role(flat), f"{out}/summary/by_role"),
        lambda: sinks.write_parquet(K.domain_distribution(flat), f"{out}/summary/by_domain"),
        lambda: sinks.write_parquet(K.age_distribution(flat, as_of.date()), f"{out}/summary/by_age", files=1),
    )
    return spark.read.parquet(f"{secure_path}/parquet")


def customer_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole customer run into a fresh run folder; returns the secure table."""
    out = run_folder(spark, "customer-job")
    return run_customer_job(spark, _docs(spark, folder), out, f"{out}/restricted", AS_OF)


def quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per quality dimension and overall: checks run, checks passed, score."""
    from tessera.plans.scorecard import quality_scorecard as score
    from tessera.plans.scorecard import run_checks

    return score(run_checks(_docs(spark, folder), read_named(spark, folder, "txn_lines"), AS_OF))


def reidentification_risk(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers each combination of quasi-identifiers singles out."""
    return P.reidentification_risk(_flat(spark, folder))


def subject_access_report(spark: SparkSession, folder: str) -> DataFrame:
    """Records held on everyone who asked for access, written to restricted storage and read back."""
    out = f"{run_folder(spark, 'subject-access')}/restricted/subject_access_report"
    sinks.write_parquet(P.subject_access_report(_requests(spark, folder), _flat(spark, folder)), out)
    return spark.read.parquet(out)


ERASURE_PURPOSE = "marketing opt-out"


def erasure_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole erasure run: publish both customer tables, then erase everyone who opted out; one row per request."""
    run = run_folder(spark, "erasure")
    suffix = run.rsplit("-", 1)[-1]
    secure, reference = f"secure_customers_{suffix}", f"email_reference_{suffix}"
    flat = _flat(spark, folder)
    sinks.save_table(K.secure_customers(flat, AS_OF), secure, path=f"{run}/secure_customers")
    sinks.save_table(K.email_reference(flat, AS_OF), reference, path=f"{run}/restricted/email_reference")
    asked = _requests(spark, folder).filter(F.col("purpose") == ERASURE_PURPOSE).select("request_id", "email_hash")
    return erasure.run_erasure(spark, asked, flat, secure, reference, f"{run}/restricted/erasure")


def anonymized_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer counts in which every published combination of details stands for at least five people."""
    return anonymity.anonymized_customers(spark, _flat(spark, folder), f"{run_folder(spark, 'anonymized-customers')}/restricted")


def person_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer record with the person it belongs to, in restricted storage."""
    return people.person_index(spark, _flat(spark, folder), f"{run_folder(spark, 'person-index')}/restricted")
