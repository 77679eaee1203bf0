"""Arrow batches in and out of Python tasks."""

from __future__ import annotations

import ctypes
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id (``id``) and the text's UTF-8 bytes (``raw``), so other columns are neither read nor clash."""
    return docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("binary").alias("raw"))


def packed_texts(texts: DataFrame) -> DataFrame:
    """Ids and compressed texts, for the shuffles in which most of the data is text."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            small = [zlib.compress(raw.as_py(), 1) if raw.is_valid else None for raw in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(small, pa.binary())], names=["id", "packed"])

    return texts.mapInArrow(packed, "id long, packed binary")


def tidied(rows: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``rows``, after which memory that the task has freed goes back to the system.

    Spark keeps Python workers for later tasks. Without this, each would hold on to the most it ever needed.
    """

    def then_tidy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from rows(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
        if trim:
            trim(0)

    return then_tidy


def batched(schema: pa.Schema, rows: Iterable[Sequence], most: int = 4096, most_bytes: int = 32 << 20,
            weight: Callable[[Sequence], int] | None = None) -> Iterator[pa.RecordBatch]:
    """Record batches of at most ``most`` rows; with ``weight``, a batch also ends once its rows weigh ``most_bytes``."""
    held, held_bytes = [], 0
    for row in rows:
        held.append(row)
        held_bytes += weight(row) if weight else 0
        if len(held) >= most or held_bytes >= most_bytes:
            yield _batch(schema, held)
            held, held_bytes = [], 0
    if held:
        yield _batch(schema, held)


def _batch(schema: pa.Schema, rows: list[Sequence]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
