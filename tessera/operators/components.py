"""Groups of rows joined by chains of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera import sinks


def linked_groups(links: DataFrame, work: str) -> DataFrame:
    """``id`` and ``group``, the smallest id that it is joined with, for every id in ``links`` (columns ``low`` < ``high``).

    Each round turns links towards the smallest id around: first those to larger neighbours, then those to smaller ones.
    When a round changes nothing, every id is linked to its group alone. The number of rounds grows with the logarithm of
    the longest chain, and an id with very many links is never gathered in one task. Rounds are written below ``work``.
    """
    spark = links.sparkSession
    sinks.write_parquet(links.distinct(), f"{work}/0")
    turn, before = 0, None
    while True:
        now = spark.read.parquet(f"{work}/{turn}")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("high").alias("id"), F.col("low").alias("group")).unionAll(
                now.select(F.col("low").alias("id"), F.col("low").alias("group")).distinct()
            )
        # Larger neighbours of an id are linked to the smallest id among itself and its neighbours.
        smallest = now.groupBy("high").agg(F.min("low").alias("smallest")).withColumnRenamed("high", "low")
        turned = now.join(smallest, "low", "left").select(F.coalesce("smallest", "low").alias("low"), "high").distinct()
        # Smaller neighbours of an id, and the id itself, are linked to the smallest of them.
        smallest = turned.groupBy("high").agg(F.min("low").alias("smallest"))
        across = turned.join(smallest, "high").filter("low > smallest").select(F.col("smallest").alias("low"), F.col("low").alias("high"))
        own = smallest.select(F.col("smallest").alias("low"), "high")
        turn, before = turn + 1, state
        sinks.write_parquet(across.unionAll(own).distinct(), f"{work}/{turn}")
