"""Incremental versions of the retail and directory loads.

Each run reads only input files that arrived since the previous run, types
or parses them, and appends to a table; the result after any number of
stopped and resumed runs equals one full load of all input. Late rows are
loaded like any other: there is no watermark, because nothing is aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.plans.directory.core import institutions_from_responses
from tessera.plans.retail.analytics import TYPED_COLUMNS, typed_lines
from tessera.session import run_folder
from tessera.sources.tables import table_path
from tessera.streaming import IncrementalLoad, run_load


def typed_lines_landed(raw: DataFrame) -> DataFrame:
    """Typed retail lines that keep the time each line landed."""
    return typed_lines(raw, keep=["ingested_at"]).select(*TYPED_COLUMNS, "ingested_at")


def load_new_retail_lines(spark: SparkSession, load: IncrementalLoad, schema: T.StructType | None = None) -> None:
    """Append the typed lines of every retail file that arrived since the last run.

    ``schema`` is the landed files' schema; without it, it is read from the
    files already present.
    """
    run_load(spark, load, schema or _present_schema(spark, load), typed_lines_landed)


def load_new_responses(spark: SparkSession, load: IncrementalLoad, schema: T.StructType | None = None) -> None:
    """Append the institution records of every response file that arrived since the last run."""
    run_load(spark, load, schema or _present_schema(spark, load), institutions_from_responses)


def _present_schema(spark: SparkSession, load: IncrementalLoad) -> T.StructType:
    reader = spark.read.option("pathGlobFilter", load.file_glob) if load.file_glob else spark.read
    return reader.parquet(load.source).schema


def _load_twice(spark: SparkSession, folder: str, table: str, job: str, loader) -> DataFrame:
    run = run_folder(spark, job)
    source = table_path(folder, table)
    if not _is_folder(spark, source):
        # A stream reads folders, so a table that is a single file is picked from the folder around it.
        load = IncrementalLoad(folder, f"{run}/{table}", f"{run}/_checkpoint", file_glob=source.rsplit("/", 1)[-1])
    else:
        load = IncrementalLoad(source, f"{run}/{table}", f"{run}/_checkpoint")
    # A second run over the same checkpoint finds nothing new and adds nothing.
    loader(spark, load)
    loader(spark, load)
    return spark.read.parquet(load.target)


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a table's path is a folder of files, in whatever file system Spark reads it from."""
    files = spark.read.parquet(path).select("_metadata.file_path").limit(1).first()
    return files is None or not files["file_path"].endswith(path.rsplit("/", 1)[-1])


def retail_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Typed retail lines loaded incrementally from the folder's line files."""
    return _load_twice(spark, folder, "txn_lines", "retail-incremental", load_new_retail_lines)


def directory_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Institution records loaded incrementally from the folder's response files."""
    return _load_twice(spark, folder, "directory_responses", "directory-incremental", load_new_responses)
