"""Exact numbers of different customers per calendar period, from one bitmap of buyers per day.

Bitmaps of several days merge into that of any period, so new periods need no
new pass over the sales lines. A bitmap covers a stretch of 32,768 customer
keys; keys that are dealt out in order keep them few and full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import parse_timestamp

PERIODS = ["day", "week", "month", "quarter", "year"]


def daily_buyers(raw: DataFrame) -> DataFrame:
    """The buyers of each day: ``sale_date``, ``bucket`` (stretch of customer keys) and ``buyers`` (bitmap of the stretch).

    Lines without a customer or a valid sale time do not count.
    """
    sold = raw.select(F.to_date(parse_timestamp("date")).alias("sale_date"), "cust_key").dropna()
    return sold.groupBy("sale_date", F.bitmap_bucket_number("cust_key").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("cust_key")).alias("buyers")
    )


def buyers_by_period(days: DataFrame, periods: list[str] = PERIODS) -> DataFrame:
    """Different buyers in each period that has one: ``period``, ``period_start`` (weeks start on Monday), ``buyers``."""
    starts = F.array(*[F.struct(F.lit(p).alias("period"), F.to_date(F.date_trunc(p, "sale_date")).alias("period_start")) for p in periods])
    spread = days.select(F.explode(starts).alias("p"), "bucket", "buyers").select("p.*", "bucket", "buyers")
    merged = spread.groupBy("period", "period_start", "bucket").agg(F.bitmap_or_agg("buyers").alias("buyers"))
    return merged.groupBy("period", "period_start").agg(F.sum(F.bitmap_count("buyers")).alias("buyers"))
