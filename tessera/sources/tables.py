"""Named Parquet tables in a folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.landed import LANDED_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_named(spark: SparkSession, folder: str, name: str, infer: bool = False) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``.

    Landed tables are read with their declared schema unless ``infer`` asks
    for the files' own schema (as a schema check must).
    """
    schema = None if infer else LANDED_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(folder, name))
