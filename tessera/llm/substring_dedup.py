"""Words that stand in a passage which the corpus already holds at an earlier place, removed.

A window is ``WINDOW_WORDS`` consecutive words. Hashes of windows show which
recur and in which document each stands first. That document hands the text of
its recurring passages to the later ones. There the passages are compiled into
Aho-Corasick automata over words, and each document runs through its own: so
every occurrence is found, and by its words, not only by its hash. No automaton
holds more than ``SHARD_WINDOWS`` windows.

One set of automata for the whole corpus would need every document to run
through all of them, and their number grows with the corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.lineage import written
from tessera.llm.line_dedup import coded, lines_of, merged, runs_of, spans_of
from tessera.llm.rows import batched, keyed_texts, packed_texts

WINDOW_WORDS = 20
SHARD_WINDOWS = 50_000
#: Hashes that one row asks a document for, at about.
ASKED_AT_ONCE = 20_000


def recurring(texts: DataFrame) -> DataFrame:
    """``id``, ``first`` and ``code``: windows, or spans of windows, of document ``id`` that ``first`` holds before it.

    Windows that a document repeats itself have ``first`` equal to ``id``. Neighbouring windows with the same smallest
    line (run of eight words) by hash form a span. Where all holders of a line have the same span, it is compared as a
    whole; elsewhere its windows are.
    """

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, raw in zip(*batch.columns):
                if key.is_valid and raw.is_valid:
                    lines = lines_of(raw.as_py())[0]
                    windows = runs_of(lines, WINDOW_WORDS)
                    smallest, spans, _ = spans_of(lines, windows)
                    yield coded(key.as_py(), line=smallest, span=spans)
                    codes, times = np.unique(windows, return_counts=True)
                    if len(codes) < len(windows):
                        own = codes[times > 1].view(np.int64)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(own), key.as_py(), np.int64)), pa.nulls(len(own), pa.int64()), pa.array(own)],
                            names=["id", "line", "span"],
                        )

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, raw, wanted in zip(*batch.columns):
                lines = lines_of(raw.as_py())[0]
                windows = runs_of(lines, WINDOW_WORDS)
                _, spans, starts = spans_of(lines, windows)
                of_window = np.repeat(spans, np.diff(np.append(starts, len(windows))))
                chosen = np.isin(of_window, wanted.values.to_numpy(zero_copy_only=False).view(np.uint64))
                yield coded(key.as_py(), span=of_window[chosen], window=windows[chosen])

    places = written(texts.mapInArrow(merged(pick), "id long, line long, span long"), "picked-lines")
    own = places.filter("line is null").select("id", F.col("id").alias("first"), F.col("span").alias("code"))
    places = places.filter("line is not null")
    shared = places.groupBy("line").agg(
        F.min("id").alias("first"), F.max("id").alias("last"), (F.min("span") < F.max("span")).alias("mixed")
    ).filter("first < last")
    held = written(places.join(shared, "line").select("id", "span", "first", "mixed"), "shared-lines")
    mixed = held.filter("mixed").select("id", "span")
    holders = mixed.groupBy("span").agg(F.min("id").alias("id")).groupBy("id").agg(F.collect_list("span").alias("spans"))
    windows = written(
        texts.join(holders, "id").select("id", "raw", "spans").mapInArrow(merged(spread), "id long, span long, window long"), "windows"
    )
    firsts = windows.join(windows.groupBy("window").agg(F.min("id").alias("first")), "window").groupBy("span", "first").agg(
        F.collect_list("window").alias("codes")
    )
    apart = mixed.join(firsts, "span").filter("first < id").select("id", "first", F.explode("codes").alias("code"))
    return own.unionAll(held.filter("not mixed and first < id").select("id", "first", F.col("span").alias("code"))).unionAll(apart)


def places_of(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Codes of the spans and windows of a text in order of code, their first and last window, and the words' edges."""
    lines, starts, ends = lines_of(raw)
    windows = runs_of(lines, WINDOW_WORDS)
    _, spans, firsts = spans_of(lines, windows)
    each = np.arange(len(windows))
    codes = np.concatenate([spans, windows])
    low, high = np.concatenate([firsts, each]), np.concatenate([np.append(firsts, len(windows))[1:] - 1, each])
    order = np.argsort(codes, kind="stable")
    return codes[order], low[order], high[order], starts, ends


def passages(texts: DataFrame, found: DataFrame) -> DataFrame:
    """``id``, ``own`` and ``passage``: the text of recurring passages, for the later documents that hold them."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batched(schema, rows(batches), weight=lambda r: len(r[2]))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, bytes]]:
        for batch in batches:
            for key, text, asked in zip(*batch.columns):
                key, raw = key.as_py(), zlib.decompress(text.as_py())
                codes, low, high, starts, ends = places_of(raw)
                for one in asked:
                    wanted = one["codes"].values.to_numpy(zero_copy_only=False).view(np.uint64)
                    at = np.minimum(np.searchsorted(codes, wanted), len(codes) - 1)
                    at = at[codes[at] == wanted]
                    at = at[np.argsort(low[at], kind="stable")]
                    reach = np.maximum.accumulate(high[at])
                    breaks = np.flatnonzero(low[at][1:] > reach[:-1] + 1)
                    for a, b in zip([0, *(breaks + 1)], [*breaks, len(at) - 1]):
                        if len(at):
                            yield one["id"].as_py(), one["id"].as_py() == key, raw[starts[low[at[a]]] : ends[reach[b] + WINDOW_WORDS - 1]]

    schema = pa.schema([("id", pa.int64()), ("own", pa.bool_()), ("passage", pa.binary())])
    asked = found.groupBy("first", "id").agg(F.collect_list("code").alias("codes"))
    parts = found.groupBy("first").agg(F.ceil(F.count("*") / ASKED_AT_ONCE).alias("parts"))
    grouped = asked.join(parts, "first").groupBy("first", F.expr("pmod(xxhash64(id), parts)").alias("part")).agg(
        F.collect_list(F.struct("id", "codes")).alias("asked")
    )
    holding = packed_texts(texts).dropDuplicates(["id"]).join(grouped, F.col("id") == F.col("first"))
    return holding.select("id", "packed", "asked").mapInArrow(cut, "id long, own boolean, passage binary")


def covered(words: list[bytes], held: list[tuple[bool, bytes]]) -> np.ndarray:
    """Which words stand in a window of the passages; of windows that only the document itself repeats, the first stays."""
    numbers: dict[bytes, int] = {}
    text = tuple([numbers.setdefault(w, len(numbers)) for w in words])
    known: dict[tuple[int, ...], bool] = {}
    for own, passage in held:
        line = tuple([numbers.setdefault(w, len(numbers)) for w in passage.split()])
        for k in range(len(line) - WINDOW_WORDS + 1):
            window = line[k : k + WINDOW_WORDS]
            known[window] = own and known.get(window, True)
    marks = np.zeros(len(words) + 1, np.int64)
    listed = list(known.items())
    for k in range(0, len(listed), SHARD_WINDOWS):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for n, (window, own) in enumerate(listed[k : k + SHARD_WINDOWS]):
            automaton.add_word(window, (n, own))
        automaton.make_automaton()
        seen = set()
        for end, (n, own) in automaton.iter(text):
            if not own or n in seen:
                marks[end - WINDOW_WORDS + 1] += 1
                marks[end + 1] -= 1
            seen.add(n)
    return np.cumsum(marks[:-1]) > 0


def drop_recurring_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_words``, ``n_removed`` and ``text``: what is left of each document, its words parted by one space.

    A word goes if it stands in a window whose words also start at an earlier place: in a document with a smaller id,
    or further up in the same one. Windows are judged on the documents as they come in. Words are parted by ASCII white
    space and compared as they are. NULL and empty texts have no words; rows without id stay whole; rows that repeat as
    a whole are one document; other columns are not read. An empty table gives no rows.
    """
    texts = keyed_texts(docs, id_col, text_col)
    known = texts.filter("id is not null and raw is not null")
    held = passages(known, recurring(known)).groupBy(F.col("id").alias("holder")).agg(F.collect_list(F.struct("own", "passage")).alias("held"))
    schema = pa.schema([("id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.binary())])

    def left(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batched(schema, rows(batches), weight=lambda r: len(r[3]))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, int, bytes]]:
        for batch in batches:
            for key, raw, found in zip(*batch.columns):
                words = zlib.decompress(raw.as_py()).split() if raw.is_valid else []
                gone = covered(words, [(x["own"], x["passage"]) for x in found.as_py()]) if found.is_valid else None
                kept = words if gone is None else [w for w, g in zip(words, gone.tolist()) if not g]
                yield key.as_py(), len(words), len(words) - len(kept), b" ".join(kept)

    found = packed_texts(texts).join(held, F.col("id") == F.col("holder"), "left").select("id", "packed", "held")
    shown = found.mapInArrow(left, "id long, n_words long, n_removed long, text binary")
    return shown.select(F.col("id").alias(id_col), "n_words", "n_removed", F.col("text").cast("string").alias("text"))
