"""Benchmark passages found in documents by q-gram counting.

A passage of a benchmark item may start at any of its characters. A text region
within ``edits`` changes of a passage of n characters shares at least
``n - q + 1 - q * edits`` of its q-grams (the q-gram lemma), all of them on
nearby diagonals. So the q-grams that a text shares with whole items are grouped
in overlapping bands of diagonals, passages that reach the bound in one are kept,
and a banded alignment decides those. Items too short for that are found as exact
sequences of whole words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.rows import batched, keyed_texts, tidied
from tessera.llm.words import words_of

Q = 12
PASSAGE_CHARS = 80
MOST_EDITS = 5
BLOCK_CHARS = 4 << 20
FILTER_BITS = 22
STARTS_AT_ONCE = 4096
MARGIN = 2 * PASSAGE_CHARS
MIX = np.uint64(0x9E3779B97F4A7C15)


def normal(raw: bytes | None) -> bytes:
    """Small letters and digits with one space between words."""
    return b" ".join(words_of(raw))


def grams(text: bytes) -> np.ndarray:
    """A 64-bit code for each run of Q bytes."""
    if len(text) < Q:
        return np.empty(0, np.uint64)
    one = np.frombuffer(text, np.uint8)
    two = one[:-1].astype(np.uint16) | one[1:].astype(np.uint16) << 8
    four = two[:-2].astype(np.uint32) | two[2:].astype(np.uint32) << 16
    eight = four[:-4].astype(np.uint64) | four[4:].astype(np.uint64) << np.uint64(32)
    n = len(text) - Q + 1
    codes = eight[:n] * MIX
    codes ^= four[8 : 8 + n]
    codes *= MIX
    return codes


def edits_allowed(length: int) -> int:
    """Changes a passage of this length may have; short ones fewer, so that the q-gram bound stays above 0."""
    return max(0, min(MOST_EDITS, (length - 2 * Q) // Q))


def fewest_edits(item: np.ndarray, starts: np.ndarray, length: int, text: np.ndarray, low: int, width: int,
                 most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the passages of ``length`` characters at ``starts`` in the item, those that the text holds within ``most``
    edits: their starts, places in the text (give or take the edits) and edits.

    Only alignments on the ``width`` diagonals from ``low`` count; ``text`` has MARGIN zeros at either end.
    """
    diagonals = np.arange(width)
    at = starts[:, None] + (low + MARGIN) + diagonals
    edits = np.zeros(at.shape, np.int64)  # a passage may start on any diagonal
    for k in range(length):
        new = edits + (text[at + k] != item[starts + k][:, None])
        np.minimum(new[:, :-1], edits[:, 1:] + 1, out=new[:, :-1])
        edits = np.minimum.accumulate(new - diagonals, axis=1) + diagonals
        if k % 8 == 7 or k == length - 1:
            alive = edits.min(axis=1) <= most
            starts, at, edits = starts[alive], at[alive], edits[alive]
            if not len(starts):
                break
    return starts, starts + low + edits.argmin(axis=1), edits.min(axis=1)


class PassageIndex:
    """Q-grams of benchmark items with their places, and the words of items shorter than two q-grams."""

    def __init__(self, items: Sequence[tuple[int, bytes | None]]):
        texts = [(item, normal(raw)) for item, raw in items]
        self.short: dict[bytes, dict[int, dict[tuple[bytes, ...], list[int]]]] = {}
        for item, text in texts:
            if 0 < len(text) < 2 * Q:
                words = tuple(text.split(b" "))
                self.short.setdefault(words[0], {}).setdefault(len(words), {}).setdefault(words, []).append(item)
        texts = [(item, text) for item, text in texts if len(text) >= 2 * Q]
        self.items = [item for item, _ in texts]
        self.texts = [np.frombuffer(text, np.uint8) for _, text in texts]
        codes = [grams(text) for _, text in texts]
        sizes = [len(c) for c in codes]
        every = np.concatenate(codes) if codes else np.empty(0, np.uint64)
        owner = np.repeat(np.arange(len(codes), dtype=np.int64), sizes)
        place = np.concatenate([np.arange(n, dtype=np.int64) for n in sizes]) if codes else np.empty(0, np.int64)
        order = np.argsort(every, kind="stable")
        self.codes, self.owner, self.place = every[order], owner[order], place[order]
        self.maybe = np.zeros(1 << FILTER_BITS, bool)
        self.maybe[self.codes >> np.uint64(64 - FILTER_BITS)] = True
        self.longest = max(sizes, default=0)
        self.lengths = np.array([min(len(t), PASSAGE_CHARS) for t in self.texts], np.int64)
        self.edits = np.array([edits_allowed(n) for n in self.lengths], np.int64)
        self.bound = self.lengths - Q + 1 - Q * self.edits

    def search(self, text: bytes) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Item number with the starts of its passages that the text holds, their places there and edits; an item comes
        once for each band of diagonals."""
        codes = grams(text)
        at = np.flatnonzero(self.maybe[codes >> np.uint64(64 - FILTER_BITS)])
        first = np.searchsorted(self.codes, codes[at], "left")
        many = np.searchsorted(self.codes, codes[at], "right") - first
        at, first, many = at[many > 0], first[many > 0], many[many > 0]
        if not len(at):
            return
        hit = np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())
        owner, place = self.owner[hit], self.place[hit]
        diagonal = np.repeat(at, many) - place + self.longest  # never below 0
        band = (owner << 40) | diagonal // (self.edits[owner] + 1)
        band = np.concatenate([band, band + 1])  # band b holds the diagonals of steps b - 1 and b, so any run of edits lies whole in one
        place = np.concatenate([place, place])
        order = np.lexsort((place, band))
        band, place = band[order], place[order]
        owner = band >> 40
        last = np.arange(len(band)) + self.bound[owner] - 1
        within = np.minimum(last, len(band) - 1)
        reach = self.lengths[owner] - Q
        enough = np.flatnonzero((last == within) & (band[within] == band) & (place[within] - place <= reach))
        if not len(enough):
            return
        low, high, band = (place[within] - reach)[enough], place[enough], band[enough]
        padded = np.frombuffer(bytes(MARGIN) + text + bytes(MARGIN), np.uint8)
        edges = [0, *(np.flatnonzero(np.diff(band)) + 1).tolist(), len(band)]
        for a, b in zip(edges, edges[1:]):
            number, step = int(band[a] >> 40), int(band[a] & ((1 << 40) - 1))
            item, length, most = self.texts[number], int(self.lengths[number]), int(self.edits[number])
            ends = len(item) - length + 1
            open_at = np.zeros(ends + 1, np.int64)
            np.add.at(open_at, np.clip(low[a:b], 0, ends), 1)
            np.add.at(open_at, np.clip(high[a:b] + 1, 0, ends), -1)
            starts = np.flatnonzero(np.cumsum(open_at)[:ends] > 0)
            diagonal = (step - 1) * (most + 1) - self.longest - most
            for k in range(0, len(starts), STARTS_AT_ONCE):
                found = fewest_edits(item, starts[k : k + STARTS_AT_ONCE], length, padded, diagonal, 4 * most + 2, most)
                if len(found[0]):
                    yield number, *found

    def short_items(self, text: bytes) -> Iterator[tuple[int, int]]:
        """Each short item and the word where the text first holds it."""
        words = text.split(b" ")
        if self.short.keys().isdisjoint(words):
            return
        seen = set()
        for k, word in enumerate(words):
            for n, phrases in self.short.get(word, {}).items():
                for item in phrases.get(tuple(words[k : k + n]), ()):
                    if item not in seen:
                        seen.add(item)
                        yield item, k

    def leaks(self, raw: bytes | None) -> dict[int, tuple[int, int, int]]:
        """Per benchmark item found: word where its first passage starts (give or take one), its passages found, and
        the fewest edits in one. Passages that start at different characters of the item count each."""
        text = normal(raw)
        found = {item: (word, 1, 0) for item, word in self.short_items(text)} if self.short else {}
        by_item: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
        for number, *hits in self.search(text):
            by_item.setdefault(self.items[number], []).append(hits)
        for item, hits in by_item.items():
            starts, places, edits = (np.concatenate(part) for part in zip(*hits))
            found[item] = text.count(b" ", 0, max(0, int(places.min()))), len(np.unique(starts)), int(edits.min())
        return found


def benchmark_blocks(benchmark: DataFrame, id_col: str, text_col: str, block_chars: int = BLOCK_CHARS) -> Iterator[PassageIndex]:
    """Indexes over all benchmark items, of about ``block_chars`` characters each, so any benchmark fits."""
    items = benchmark.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").cast("binary").alias("raw"))
    size = items.agg(F.sum(F.length("raw"))).first()[0] or 0
    blocks = -(-size // block_chars) or 1
    for k in range(blocks):
        mine = items.filter(F.pmod(F.xxhash64("id", "raw"), F.lit(blocks)) == k).orderBy("id")
        yield PassageIndex([(r["id"], bytes(r["raw"] or b"")) for r in mine.collect()])


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item it holds a passage of: ``first_word``, ``passages`` found and the
    fewest ``edits`` in one.

    NULL and empty texts hold nothing. Rows that repeat are reported each time; empty tables give no rows.
    """
    schema = pa.schema([("id", pa.int64()), ("item_id", pa.int64()), ("first_word", pa.int64()),
                        ("passages", pa.int64()), ("edits", pa.int64())])

    def found_by(index: PassageIndex):
        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = ((key.as_py(), item, *leak) for key, raw in zip(batch.column(0), batch.column(1))
                        for item, leak in index.leaks(raw.as_py()).items())
                yield from batched(schema, rows)

        return found

    texts, out = keyed_texts(docs, id_col, text_col), None
    for index in benchmark_blocks(benchmark, item_id_col, item_text_col):
        part = texts.mapInArrow(found_by(index), "id long, item_id long, first_word long, passages long, edits long")
        out = part if out is None else out.unionAll(part)
    return out.withColumnRenamed("id", id_col)


def drop_leaked(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, with all their columns, without a shuffle."""
    place = docs.columns.index(text_col)

    def clean_of(index: PassageIndex):
        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                raws = batch.column(place).cast(pa.binary())
                yield batch.filter(pa.array([not index.leaks(raw.as_py()) for raw in raws], pa.bool_()))

        return clean

    for index in benchmark_blocks(benchmark, item_id_col, item_text_col):
        docs = docs.mapInArrow(tidied(clean_of(index)), docs.schema)
    return docs
