"""Customer counts that single nobody out.

Customers are grouped by company, birth, birthplace and role. Groups that are
large enough are published as they are; the others give up one detail at a time
until they are. Each level starts from the small groups left by the one before,
so after the first level no single customer is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import sinks
from tessera.functions import parse_date

DESCRIBED = ["company_id", "birth", "place_of_birth", "role"]

#: What each level after the first changes, on top of the levels before it.
NEXT_LEVELS = [
    ("birth", "left(birth, 4)"),  # 1987-05-02 becomes 1987
    ("birth", "left(birth, 3) || '0s'"),  # and then 1980s
    ("place_of_birth", "cast(NULL AS string)"),
    ("company_id", "cast(NULL AS string)"),
    ("role", "cast(NULL AS string)"),
    ("birth", "cast(NULL AS string)"),
]


def described_customers(flat: DataFrame) -> DataFrame:
    """Groups of customers with equal details, and how many they are; a customer listed again in a company counts once."""
    people = flat.drop("company_name").distinct()
    dated = F.col("date_of_birth").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & parse_date("date_of_birth").isNotNull()
    return people.select(
        "company_id", F.when(dated, F.col("date_of_birth")).alias("birth"), "place_of_birth", "role"
    ).groupBy(*DESCRIBED).agg(F.count("*").alias("customers"))


def anonymized_customers(spark: SparkSession, flat: DataFrame, restricted: str, least: int = 5) -> DataFrame:
    """Published groups of at least ``least`` customers: ``level``, their details (removed ones NULL) and ``customers``.

    Fewer than ``least`` customers can be left after the last level; they are withheld. Every other customer is counted
    once. The folder ``restricted`` takes the groups of every level, small ones included, so keep it from readers.
    """
    sinks.write_parquet(described_customers(flat), f"{restricted}/level=1")
    for level, (column, coarser) in enumerate(NEXT_LEVELS, start=2):
        small = spark.read.parquet(f"{restricted}/level={level - 1}").filter(F.col("customers") < least)
        groups = small.withColumn(column, F.expr(coarser)).groupBy(*DESCRIBED)
        sinks.write_parquet(groups.agg(F.sum("customers").alias("customers")), f"{restricted}/level={level}")
    return spark.read.parquet(restricted).filter(F.col("customers") >= least).select("level", *DESCRIBED, "customers")
