"""Groups of stores that sell a similar mix of products, as a basis for their assortments."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def product_mix(sales: DataFrame) -> DataFrame:
    """``store_key``, ``sku_number``, ``units`` and ``share`` of the store's units, from rows that sold something."""
    sold = sales.filter("quantity > 0 and store_key is not null and sku_number is not null")
    units = sold.groupBy("store_key", "sku_number").agg(F.sum("quantity").alias("units"))
    totals = units.groupBy("store_key").agg(F.sum("units").alias("total"))
    return units.join(totals, "store_key").select("store_key", "sku_number", "units", (F.col("units") / F.col("total")).alias("share"))


def sparse_vector(entries: str, size: int) -> Column:
    """A sparse vector from a column of (``place``, ``share``) entries in order of place.

    Spark has no function for this, but it reads vectors from JSON.
    """
    parts = F.struct(
        F.lit(0).alias("type"), F.lit(size).alias("size"), F.transform(entries, lambda e: e["place"].cast("int")).alias("indices"),
        F.transform(entries, lambda e: e["share"]).alias("values"),
    )
    return F.from_json(F.to_json(F.struct(parts.alias("vector"))), T.StructType([T.StructField("vector", VectorUDT())]))["vector"]


def grouped_stores(mix: DataFrame, groups: int = 4, tries: int = 12) -> DataFrame:
    """``store_key`` and its ``cluster``, so that stores lie close to the mean mix of their cluster.

    K-means finds a good split, not always the best one, from where it starts. It starts ``tries`` times, and the split
    with the least squared distance stays. A store's mix is a sparse vector, with one entry for each product it sells.
    """
    places = StringIndexer(inputCol="sku_number", outputCol="place", stringOrderType="alphabetAsc").fit(mix)
    stores = places.transform(mix).groupBy("store_key").agg(F.sort_array(F.collect_list(F.struct("place", "share"))).alias("entries"))
    features = stores.select("store_key", sparse_vector("entries", len(places.labels)).alias("features"))
    models = [KMeans(k=groups, seed=seed, maxIter=50, tol=1e-9).fit(features) for seed in range(tries)]
    best = min(models, key=lambda m: m.summary.trainingCost)
    return best.transform(features).select("store_key", F.col("prediction").alias("cluster"))


def store_clusters(mix: DataFrame, clusters: DataFrame) -> DataFrame:
    """``store_key``, ``group_id`` (lowest store of the group), ``units`` and ``distance`` from the group's mean mix."""
    groups = clusters.groupBy("cluster").agg(F.min("store_key").alias("group_id"), F.count("*").alias("stores"))
    placed = mix.join(clusters, "store_key").join(groups, "cluster")
    means = placed.groupBy("group_id", "sku_number").agg((F.sum("share") / F.first("stores")).alias("mean"))
    squares = means.groupBy("group_id").agg(F.sum(F.col("mean") ** 2).alias("mean_square"))
    # Products that a store doesn't sell add their squared mean: all of them, less those it sells.
    apart = placed.join(means, ["group_id", "sku_number"]).groupBy("group_id", "store_key").agg(
        F.sum("units").alias("units"), F.sum((F.col("share") - F.col("mean")) ** 2 - F.col("mean") ** 2).alias("gap")
    )
    distance = F.sqrt(F.greatest(F.col("gap") + F.col("mean_square"), F.lit(0.0)))
    return apart.join(squares, "group_id").select("store_key", "group_id", "units", distance.alias("distance"))


def group_assortments(mix: DataFrame, clustered: DataFrame) -> DataFrame:
    """Units of each product per group."""
    return mix.join(clustered.select("store_key", "group_id"), "store_key").groupBy("group_id", "sku_number").agg(F.sum("units").alias("units"))
