"""Reports for data protection: access requests, and how far the shareable table singles people out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import hash_sha256, parse_date

ACCESS_PURPOSE = "subject access request"
QUASI_IDENTIFIERS = ["company_id", "date_of_birth", "place_of_birth", "role"]
RECORD_FIELDS = ["customer_name", "email", "date_of_birth", "phone_number", "place_of_birth", "role"]
SMALL_GROUP = 5


def reidentification_risk(flat: DataFrame) -> DataFrame:
    """For every set of quasi-identifiers: groups of customers who share its values, customers alone in theirs, and
    customers in groups of fewer than five.

    One cube counts all groups; a second aggregation over group sizes gives one row per set.
    """
    people = flat.select("company_id", *RECORD_FIELDS).distinct().withColumn("date_of_birth", parse_date("date_of_birth"))
    groups = people.cube(*QUASI_IDENTIFIERS).agg(F.grouping_id().alias("left_out"), F.count("*").alias("size"))
    # A set bit in left_out means the column, counted from the right, is not in the set.
    names = [F.when(F.col("left_out").bitwiseAND(1 << k) == 0, F.lit(c)) for k, c in enumerate(reversed(QUASI_IDENTIFIERS))]
    return (
        groups.filter(F.col("left_out") < (1 << len(QUASI_IDENTIFIERS)) - 1).groupBy("left_out").agg(
            F.count("*").alias("group_count"),
            F.count_if(F.col("size") == 1).alias("unique_customers"),
            F.coalesce(F.sum(F.when(F.col("size") < SMALL_GROUP, F.col("size"))), F.lit(0)).alias("exposed_customers"),
        )
        .select(F.concat_ws(",", *reversed(names)).alias("column_set"), "group_count", "unique_customers", "exposed_customers")
    )


def subject_access_report(requests: DataFrame, flat: DataFrame) -> DataFrame:
    """Every customer record held on the person behind each access request; a request without records gives one row."""
    asked = requests.filter(F.col("purpose") == ACCESS_PURPOSE).select("request_id", "email_hash")
    looked_up = requests.filter("email_hash is not null").groupBy("email_hash").agg(F.count("*").alias("lookups"))
    records = flat.select("company_id", "company_name", *RECORD_FIELDS).distinct().withColumn("email_hash", hash_sha256("email"))
    return asked.join(looked_up, "email_hash", "left").join(records, "email_hash", "left").select(
        "request_id", "company_id", "company_name", "customer_name", "email", F.col("date_of_birth").alias("birth"),
        "phone_number", "place_of_birth", "role", F.coalesce("lookups", F.lit(0)).alias("times_looked_up"),
    )
