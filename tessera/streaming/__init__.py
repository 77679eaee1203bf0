"""Incremental loads with Structured Streaming.

A load reads only files that are new since the last run, applies a stateless
transformation, and appends to a Parquet table. Progress lives in a
checkpoint folder, and the file sink commits each batch through its own log,
so a run that stops part-way resumes without losing or duplicating rows. The
``availableNow`` trigger processes everything present and then stops, which
suits scheduled runs; the same query with a processing-time trigger runs
continuously.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class IncrementalLoad:
    """Where a load reads, writes and keeps its progress."""

    source: str
    target: str
    checkpoint: str
    file_glob: str | None = None
    max_files_per_trigger: int | None = None


def start_load(
    spark: SparkSession,
    load: IncrementalLoad,
    schema: T.StructType,
    transform: Callable[[DataFrame], DataFrame],
    fmt: str = "parquet",
):
    """Start the stream for one run and return the running query."""
    reader = spark.readStream.schema(schema).format(fmt)
    if load.file_glob:
        reader = reader.option("pathGlobFilter", load.file_glob)
    if load.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", load.max_files_per_trigger)
    stream = transform(reader.load(load.source))
    return (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", load.checkpoint)
        .option("path", load.target)
        .trigger(availableNow=True)
        .start()
    )


def run_load(
    spark: SparkSession,
    load: IncrementalLoad,
    schema: T.StructType,
    transform: Callable[[DataFrame], DataFrame],
    fmt: str = "parquet",
) -> None:
    """Process every new input file once, then stop; errors are raised."""
    query = start_load(spark, load, schema, transform, fmt)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_batches(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    schema: T.StructType | str,
    handle: Callable[[DataFrame, int], None],
    max_files_per_batch: int | None = None,
) -> None:
    """Hand every new Parquet file in ``source`` to ``handle``, batch by batch in order of arrival, then stop.

    ``handle`` gets the batch's rows and number. A batch that fails is handed over again, with the same rows and
    number, by the next run; so ``handle`` must replace what it wrote for a number, not add to it.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", "*.parquet")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    query = (
        reader.parquet(source)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
