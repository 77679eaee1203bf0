"""The customer records of one person, found across companies.

Records belong together if they share an email, or both name and birth date,
directly or over other records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import sinks
from tessera.functions import is_blank, parse_date
from tessera.operators.components import linked_groups

RECORD = ["company_id", "customer_name", "email", "date_of_birth", "phone_number", "place_of_birth", "role"]


def record_links(records: DataFrame, *key: Column) -> DataFrame:
    """Each record's link to the first one with the same key; keys with a NULL link nothing."""
    keyed = records.select("record_id", *[k.alias(f"k{n}") for n, k in enumerate(key)]).dropna()
    names = keyed.columns[1:]
    first = keyed.groupBy(*names).agg(F.min("record_id").alias("low"), F.count("*").alias("records")).filter("records > 1")
    return keyed.join(first, names).filter("record_id > low").select("low", F.col("record_id").alias("high"))


def person_index(spark: SparkSession, flat: DataFrame, restricted: str) -> DataFrame:
    """One row per different customer record, with its ``person_id`` and ``person_records``, how many that person has.

    Emails match without regard to letter case and outer spaces, names and births exactly; blank ones and births that are
    no ISO date match nothing. Everything is written below ``restricted``, as it holds raw addresses. Ids hold for one run.
    """
    numbered = flat.select(*RECORD).distinct().withColumn("record_id", F.monotonically_increasing_id())
    sinks.write_parquet(numbered, f"{restricted}/records")
    records = spark.read.parquet(f"{restricted}/records")
    email, name, birth = F.lower(F.trim("email")), F.col("customer_name"), F.col("date_of_birth")
    dated = birth.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & parse_date(birth).isNotNull()
    links = record_links(records, F.when(email != "", email)).unionAll(
        record_links(records, F.when(~is_blank(name), name), F.when(dated, birth))
    )
    groups = linked_groups(links, f"{restricted}/links").withColumnRenamed("id", "record_id")
    persons = records.join(groups, "record_id", "left").withColumn("person_id", F.coalesce("group", "record_id"))
    sizes = groups.groupBy(F.col("group").alias("person_id")).agg(F.count("*").alias("person_records"))
    index = persons.join(sizes, "person_id", "left").select(
        "company_id", "customer_name", "email", F.col("date_of_birth").alias("birth"), "phone_number", "place_of_birth", "role",
        "person_id", F.coalesce("person_records", F.lit(1)).cast("long").alias("person_records"),
    )
    sinks.write_parquet(index, f"{restricted}/person_index")
    return spark.read.parquet(f"{restricted}/person_index")
