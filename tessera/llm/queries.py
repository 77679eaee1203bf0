"""Queries of (spark, folder) that apply the corpus operators to whole landed tables."""

from __future__ import annotations

import hashlib
import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    centroids, decontamination, html_text, license_scan, line_dedup, near_dedup, packing, pseudonyms, quality_rules,
    substring_dedup, url_filter, whitening,
)
from tessera.sources.tables import read_named


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text measures and whether the quality rules keep it."""
    docs = read_named(spark, folder, "documents")
    rules = quality_rules.order_rules(quality_rules.DEFAULT_RULES, quality_rules.estimate_rules(docs))
    judged = quality_rules.apply_rules(
        docs, rules, measures=("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    )
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (F.col("kept") & ~base_failed).alias("kept"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with their places in the training sequences and a checksum of their ids."""
    docs = read_named(spark, folder, "documents")
    pieces = packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's licence labels, with the places of the phrases that name a licence."""
    found = license_scan.scan_licenses(read_named(spark, folder, "documents"))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places").alias("first_word"), F.array_max("places").alias("last_word"),
        F.array_join("named", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )


PSEUDONYM_KEY_CONF = "spark.tessera.pseudonymKey"


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced under the key in ``spark.tessera.pseudonymKey``.

    Without that setting each run draws a key that it keeps to itself: its pseudonyms link the documents of that run
    alone, and nobody can reverse them.
    """
    key = (spark.conf.get(PSEUDONYM_KEY_CONF, None) or secrets.token_hex(32)).encode()
    return pseudonyms.pseudonymise(read_named(spark, folder, "documents"), key)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a document and a benchmark item of which it holds a passage."""
    return decontamination.find_leaks(read_named(spark, folder, "documents"), read_named(spark, folder, "benchmark"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies and whether it is the one to keep."""
    return near_dedup.near_copies(read_named(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one holds too."""
    docs = line_dedup.drop_repeated_passages(read_named(spark, folder, "documents"))
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's article text and its length."""
    return html_text.extract_articles(read_named(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


URL_RULES = (
    url_filter.UrlRule("org", "/", "allow"),
    url_filter.UrlRule("example.org", "/es/", "block"),
    url_filter.UrlRule("example.org", "/en/1", "block"),
    url_filter.UrlRule("com", "/fr/", "allow"),
    url_filter.UrlRule("com", "/de/", "block"),
)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path and deciding rule, and whether its URL is allowed or blocked."""
    judged = url_filter.judge_urls(read_named(spark, folder, "pages"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's places along the eight main axes of all embeddings, whitened, with the figures of the fit.

    Entries become whole numbers first, so that each vector's ``deviation`` (squared distance from the mean, times the
    squared number of vectors) is exact; it is NULL where it exceeds 64 bits.
    """
    whole = F.transform("embedding", lambda c: F.try_add(F.floor(1024 * c.cast("double")), F.lit(100_000)))
    vectors = read_named(spark, folder, "embeddings").filter(whitening.all_finite(F.col("embedding")))
    rows, fit = whitening.whiten(vectors.select("vec_id", whole.alias("embedding")))
    squares = F.transform(
        F.zip_with("vector", F.lit(fit.sums).cast("array<bigint>"), lambda x, s: F.try_subtract(F.try_multiply(F.lit(fit.n), x), s)),
        lambda gap: F.try_multiply(gap, gap),
    )
    deviation = F.aggregate(squares, F.lit(0).cast("bigint"), lambda total, square: F.try_add(total, square))
    explained = F.element_at(F.lit(fit.explained).cast("array<double>"), F.col("component"))
    places = rows.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("axis", "whitened"))
    return places.withColumn("component", F.col("axis") + 1).crossJoin(whitening.identity_error(rows, len(fit.variances))).select(
        "vec_id", "component", F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"), "identity_error"
    )


CLUSTER_DIMENSIONS = 64


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's cluster and distance, with the figures of the cluster and a checksum of its centroid."""
    vectors = read_named(spark, folder, "embeddings").filter(
        (F.size("embedding") == CLUSTER_DIMENSIONS) & whitening.all_finite(F.col("embedding"))
    )
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    found = centroids.cluster(vectors.select("vec_id", whole.alias("vector")), k=40, rounds=5, seed=2)
    inertia = {r["cluster"]: r["total"] for r in found.members.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids]
    clusters = spark.createDataFrame(
        [(k, inertia.get(k), sum(inertia.values()), digest) for k, digest in enumerate(digests)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return found.members.join(clusters, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def documents_without_recurring_words(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words, how many of them repeat an earlier passage, and a checksum of the others."""
    left = substring_dedup.drop_recurring_words(read_named(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
