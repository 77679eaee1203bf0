"""Passages that repeat across documents, removed from all but the earliest.

A line here is a run of eight words. Every run of ``LEAST_WORDS`` words has a
smallest line by hash, the same wherever the run stands, so documents are first
compared by those lines. Neighbouring runs with the same smallest line form a
span. Where all holders of a line have the same span, its runs repeat as a whole;
elsewhere the runs themselves are compared. So each run that an earlier document
holds too is found, however often its lines stand in other places. The earliest
copy of a passage always stays.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.hashing import MIX, RADIX, runs_hashed, spans_hashed, word_places
from tessera.llm.lineage import written
from tessera.llm.rows import keyed_texts, tidied

LINE_WORDS = 8
LEAST_WORDS = 50
BATCH_ROWS = 1 << 16


def lines_of(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of the line at each word, and the words' start and end bytes."""
    starts, ends = word_places(raw)
    return runs_hashed(spans_hashed(np.frombuffer(raw, np.uint8), starts, ends), LINE_WORDS), starts, ends


def runs_of(lines: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """A hash of each run of ``least`` words, from the lines that cover it."""
    n = len(lines) - least + LINE_WORDS
    if n <= 0:
        return lines[:0]
    codes = lines[:n].copy()
    for k in (*range(LINE_WORDS, least - LINE_WORDS, LINE_WORDS), least - LINE_WORDS):
        codes *= np.uint64(RADIX)
        codes += lines[k : k + n]
        codes ^= codes >> np.uint64(32)
    return codes * MIX


def spans_of(lines: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Smallest line, hash and first run of each span of runs that have the same smallest line."""
    if not len(runs):
        return runs, runs, np.empty(0, np.int64)
    smallest, width, have = lines, len(lines) - len(runs) + 1, 1
    while have < width:  # each step joins two windows, which may overlap
        step = min(have, width - have)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        have += step
    starts = np.flatnonzero(np.concatenate([[True], smallest[1:] != smallest[:-1]]))
    return smallest[starts], np.add.reduceat(runs, starts), starts


def longest_rise(values: list[int]) -> list[int]:
    """Places of a longest strictly rising part of ``values``."""
    tops: list[int] = []
    top_places: list[int] = []
    before = [-1] * len(values)
    for i, v in enumerate(values):
        k = bisect_left(tops, v)
        if k:
            before[i] = top_places[k - 1]
        tops[k : k + 1] = [v]
        top_places[k : k + 1] = [i]
    chain, i = [], top_places[-1] if top_places else -1
    while i >= 0:
        chain.append(i)
        i = before[i]
    return chain[::-1]


def blocks_of(repeated: np.ndarray, least: int = LEAST_WORDS) -> list[tuple[int, int]]:
    """First word and word after the last of each block of neighbouring runs that are marked as repeated."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], repeated, [False]])))
    return [(a, b + least - 1) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]


def common_blocks(later: np.ndarray, earlier: np.ndarray, least: int = LEAST_WORDS) -> list[tuple[int, int]]:
    """Blocks of at least ``least`` words of the later document (given as its lines) that also stand in the earlier one."""
    return blocks_of(np.isin(runs_of(later, least), runs_of(earlier, least)), least)


def cut(raw: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without these byte ranges and the white space after each."""
    parts, at = [], 0
    for start, end in sorted(spans):
        if start > at:
            parts.append(raw[at:start])
        at = max(at, end)
        at += len(raw[at:]) - len(raw[at:].lstrip()) if at < len(raw) else 0
    parts.append(raw[at:])
    return b"".join(parts) if parts[-1] else b"".join(parts).rstrip()


def repeated_runs(texts: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """``id`` and ``codes``: hashes of the runs, or of the whole span of runs, that documents with smaller ids hold too."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, raw in zip(*batch.columns):
                if key.is_valid and raw.is_valid:
                    lines = lines_of(raw.as_py())[0]
                    smallest, spans, _ = spans_of(lines, runs_of(lines, least))
                    yield coded(key.as_py(), line=smallest, span=spans)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, raw, wanted in zip(*batch.columns):
                lines = lines_of(raw.as_py())[0]
                runs = runs_of(lines, least)
                _, spans, starts = spans_of(lines, runs)
                of_run = np.repeat(spans, np.diff(np.append(starts, len(runs))))
                chosen = np.isin(of_run, codes_in(wanted))
                yield coded(key.as_py(), span=of_run[chosen], run=runs[chosen])

    places = written(texts.mapInArrow(merged(pick), "id long, line long, span long"), "picked-lines")
    shared = places.groupBy("line").agg(
        F.min("id").alias("first"), F.max("id").alias("last"), (F.min("span") < F.max("span")).alias("mixed")
    ).filter("first < last")
    held = written(places.join(shared, "line").select("id", "span", "first", "mixed"), "shared-lines")
    mixed = held.filter("mixed").select("id", "span")
    holders = mixed.groupBy("span").agg(F.min("id").alias("id")).groupBy("id").agg(F.collect_list("span").alias("spans"))
    runs = written(
        texts.join(holders, "id").select("id", "raw", "spans").mapInArrow(merged(spread), "id long, span long, run long"), "runs"
    )
    firsts = runs.join(runs.groupBy("run").agg(F.min("id").alias("first")), "run").groupBy("span").agg(
        F.max("first").alias("last_first"), F.collect_list(F.struct("first", "run")).alias("parts")
    )
    held_before = F.expr("if(last_first < id, array(span), transform(filter(parts, p -> p.first < id), p -> p.run))")
    return held.filter("not mixed and first < id").select("id", F.array("span").alias("codes")).unionAll(
        mixed.join(firsts, "span").select("id", held_before.alias("codes")).filter("size(codes) > 0")
    )


def coded(key: int, **codes: np.ndarray) -> pa.RecordBatch:
    """Rows of one document, each pair of codes once."""
    one, other = codes.values()
    rows = np.unique(one * np.uint64(RADIX) + other, return_index=True)[1]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(rows), key, np.int64)), *(pa.array(c[rows].view(np.int64)) for c in codes.values())], names=["id", *codes]
    )


def codes_in(found: pa.ListScalar) -> np.ndarray:
    return found.values.to_numpy(zero_copy_only=False).view(np.uint64)


def merged(rows: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """Small batches put together to batches of about BATCH_ROWS rows."""

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in rows(batches):
            held.append(batch)
            size += batch.num_rows
            if size >= BATCH_ROWS:
                yield pa.concat_batches(held)
                held, size = [], 0
        if size:
            yield pa.concat_batches(held)

    return together


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           least: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with all its columns, where passages of at least ``least`` words that a document with a smaller id
    holds too are gone from the text.

    A text that consists of such passages becomes empty. NULL texts and rows without id stay as they are; rows that
    repeat as a whole are one document and get the same text; an empty table gives no rows.

    Only hashes travel between documents, and what a document gathers is bounded by its own length.
    """
    codes = repeated_runs(keyed_texts(docs, id_col, text_col), least)
    held = next(c for c in ("held_before", *(f"held_before_{k}" for k in range(len(docs.columns)))) if c not in docs.columns)
    before = codes.groupBy(F.col("id").alias(f"{held}_by")).agg(F.flatten(F.collect_list("codes")).alias(held))
    joined = docs.join(before, F.col(f"`{id_col}`") == F.col(f"{held}_by"), "left").drop(f"{held}_by")
    names, place = docs.columns, docs.columns.index(text_col)

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raws = batch.column(place).cast(pa.binary()).to_pylist()
            for k, earlier in enumerate(batch.column(batch.num_columns - 1)):
                if earlier.is_valid and raws[k] is not None:
                    lines, starts, ends = lines_of(raws[k])
                    runs, repeated = runs_of(lines, least), codes_in(earlier)
                    _, spans, firsts = spans_of(lines, runs)
                    whole = np.repeat(np.isin(spans, repeated), np.diff(np.append(firsts, len(runs))))
                    blocks = blocks_of(whole | np.isin(runs, repeated), least)
                    raws[k] = cut(raws[k], [(int(starts[a]), int(ends[b - 1])) for a, b in blocks])
            columns = batch.columns[:-1]
            columns[place] = pa.array(raws, pa.binary()).cast(batch.schema.field(place).type)
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return joined.mapInArrow(tidied(shorten), docs.schema)
