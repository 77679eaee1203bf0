"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of (spark, docs, folder): the documents that the stage
before it kept, and the folder with the landed tables. Its result is written
and read again, so a stage starts from files and not from the work before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontamination import drop_leaked
from tessera.llm.line_dedup import drop_repeated_passages
from tessera.llm.near_dedup import drop_near_copies
from tessera.llm.packing import pack
from tessera.llm.quality_rules import DEFAULT_RULES, estimate_rules, keep_good, order_rules
from tessera.session import run_folder
from tessera.sources.tables import read_named

NEAR_PERCENT = 80


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return keep_good(docs, order_rules(DEFAULT_RULES, estimate_rules(docs)))


def drop_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds too; documents of which nothing is left go."""
    left = drop_repeated_passages(docs).filter("text is null or text <> ''")
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return drop_near_copies(docs, percent=NEAR_PERCENT)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_leaked(docs, read_named(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and place their pieces in training sequences."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeats),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; the packed pieces of the documents that remain."""
    docs = read_named(spark, folder, "documents")
    out = run_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{k}")
        docs = spark.read.parquet(f"{out}/{k}")
    return docs
