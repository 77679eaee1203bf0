"""Near-duplicate documents through SetSketch registers.

A document is the set of its distinct five-word shingles. Its sketch keeps, per
register, the exponent of the smallest of exponentially distributed hash values
(spaced by powers of BASE and truncated). Registers of equal sets are equal, and
two sets agree in a register about as often as their Jaccard similarity, so
bands of registers find candidates. The joint likelihood of two sketches then
rules out most pairs, and full shingle sets decide the rest.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.hashing import spans_hashed
from tessera.llm.lineage import checkpointed
from tessera.llm.rows import keyed_texts, packed_texts

WORDS = 5
BANDS, BAND_REGISTERS = 32, 8
REGISTERS = BANDS * BAND_REGISTERS
BASE, LARGEST = 1.001, (1 << 16) - 1
MARGIN = 4.0  # standard deviations by which an estimate may fall short before a pair is ruled out
CELL_ROWS = 1000  # of a bucket, compared with as many others at once

_random = np.random.default_rng(20240229)
FACTORS = _random.integers(0, 1 << 32, REGISTERS, np.uint32) | np.uint32(1)
SHIFTS = _random.integers(0, 1 << 32, REGISTERS, np.uint32)


def shingles(raw: bytes | None, words: int = WORDS) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words; fewer words make one run, none make an empty set."""
    text = np.frombuffer(b" ".join((raw or b"").lower().split()), np.uint8)
    if not len(text):
        return np.empty(0, np.uint64)
    gaps = np.flatnonzero(text == 32)
    starts, ends = np.concatenate([[0], gaps + 1]), np.concatenate([gaps, [len(text)]])
    if len(starts) < words:
        return spans_hashed(text, starts[:1], ends[-1:])
    starts, ends = starts[: len(starts) - words + 1], ends[words - 1 :]
    return np.unique(spans_hashed(text, starts, ends))


def registers(codes: np.ndarray) -> np.ndarray:
    """The SetSketch registers of a non-empty set. The sketch of a union is the larger register in each place."""
    low = np.full(REGISTERS, np.iinfo(np.uint32).max, np.uint32)
    values = (codes >> np.uint64(32)).astype(np.uint32)
    for k in range(0, len(values), 1024):
        hashed = values[k : k + 1024, None] * FACTORS
        hashed += SHIFTS
        np.minimum(low, hashed.min(axis=0), out=low)
    smallest = -np.log1p(-(low + 0.5) / 2.0**32)
    return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, LARGEST).astype(np.uint16)


def likely_similar(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, least: float) -> np.ndarray:
    """Whether the most likely Jaccard similarity of each pair of sketches (rows) is at least ``least``.

    With x and y the sets' shares of both sizes, a register is larger in the first sketch with probability
    x - y J and in the second with y - x J. The log-likelihood is concave in J, so its slope at ``least`` tells.
    """
    more, fewer = (a > b).sum(axis=1), (a < b).sum(axis=1)
    same = a.shape[1] - more - fewer
    x = n_a / (n_a + n_b)
    y = 1 - x
    only_a, only_b = np.maximum(x - y * least, 1e-9), np.maximum(y - x * least, 1e-9)
    both = np.maximum(1 - only_a - only_b, 1e-9)
    return same / both - more * y / only_a - fewer * x / only_b >= 0


def sketched(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per row: id, ``n`` (set size), ``set_key`` (equal for equal sets, NULL for an empty one), registers and bands."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, sketches, bands = [], [], [], []
            for raw in batch.column(1):
                codes = shingles(raw.as_py())
                sizes.append(len(codes))
                if not len(codes):
                    keys.append(None), sketches.append(None), bands.append(None)
                    continue
                keys.append(hashlib.blake2b(codes.tobytes(), digest_size=16).digest())
                found = registers(codes)
                sketches.append(found.tobytes())
                bands.append([
                    int.from_bytes(hashlib.blake2b(part.tobytes(), digest_size=8, salt=b"%d" % k).digest(), "little", signed=True)
                    for k, part in enumerate(found.reshape(BANDS, BAND_REGISTERS))
                ])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(sketches, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                names=["id", "n", "set_key", "registers", "bands"],
            )

    return keyed_texts(docs, id_col, text_col).mapInArrow(
        sketch, "id long, n long, set_key binary, registers binary, bands array<long>"
    )


def least_estimate(percent: int) -> float:
    goal = percent / 100
    return goal - MARGIN * (goal * (1 - goal) / REGISTERS) ** 0.5


def plausible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sketches do not rule out a similarity of ``percent``."""
    least = least_estimate(percent)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                one, other = (
                    np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in (2, 3)
                )
                sizes = [batch.column(c).to_numpy().astype(float) for c in (4, 5)]
                good = pa.array(likely_similar(one, other, *sizes, least))
                yield pa.RecordBatch.from_arrays([batch.column(0).filter(good), batch.column(1).filter(good)], names=["a", "b"])

    one = sets.select(F.col("id").alias("a"), F.col("registers").alias("ra"), F.col("n").alias("na"))
    other = sets.select(F.col("id").alias("b"), F.col("registers").alias("rb"), F.col("n").alias("nb"))
    return pairs.join(one, "a").join(other, "b").select("a", "b", "ra", "rb", "na", "nb").mapInArrow(judged, "a long, b long")


def confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets reach the similarity. ``texts`` has ids and compressed texts."""

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple = (None, None)  # pairs arrive sorted by b, so its set is mostly known
        for batch in batches:
            good = []
            for b, text_a, text_b in zip(*(batch.column(c) for c in (1, 2, 3))):
                if last[0] != b.as_py():
                    last = b.as_py(), shingles(zlib.decompress(text_b.as_py()))
                one, other = shingles(zlib.decompress(text_a.as_py())), last[1]
                shared = len(np.intersect1d(one, other, assume_unique=True))
                good.append(100 * shared >= percent * (len(one) + len(other) - shared))
            mask = pa.array(good, pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(mask), batch.column(1).filter(mask)], names=["a", "b"])

    one, other = (texts.select(F.col("id").alias(x), F.col("packed").alias(f"text_{x}")) for x in "ab")
    return pairs.join(one, "a").join(other, "b").select("a", "b", "text_a", "text_b").mapInArrow(judged, "a long, b long").distinct()


def across_components(placed: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of different components that share a bucket and that their sketches do not rule out.

    ``placed`` has band, size of the bucket, id, n, registers, component and ``main``, the bucket's largest component,
    whose members need no comparison among themselves. Buckets are compared in cells of at most two blocks of about
    CELL_ROWS members, so any bucket spreads over tasks. Only plausible pairs leave a cell, and each pair only from the
    bucket of the first band (``place``) that it shares.
    """
    least = least_estimate(percent)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
        for cell in cells(batches):
            ids, n, component, main, block, place = (
                cell.column(c).to_numpy() for c in ("id", "n", "component", "main", "block", "place")
            )
            found = np.frombuffer(b"".join(cell.column("registers").to_pylist()), np.uint16).reshape(-1, REGISTERS)
            one_block = block[0] == block[-1]
            for k in np.flatnonzero(component != main):
                others = component != component[k]
                others &= (component == main) | (ids < ids[k])
                others &= 100 * np.minimum(n, n[k]) >= percent * np.maximum(n, n[k])
                if not one_block:
                    others &= block != block[k]
                others = np.flatnonzero(others)
                if len(others):
                    good = others[likely_similar(found[k][None], found[others], float(n[k]), n[others].astype(float), least)]
                    shared = (found[good] == found[k]).reshape(-1, BANDS, BAND_REGISTERS).all(axis=2)
                    good = good[shared.argmax(axis=1) == place[0]]
                    if len(good):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.maximum(ids[good], ids[k])), pa.array(np.minimum(ids[good], ids[k]))], schema=schema
                        )

    blocks = F.ceil(F.col("size") / CELL_ROWS).cast("int")
    return (
        placed.withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .repartition("band", "low", "high").sortWithinPartitions("band", "low", "high", "block")
        .select("band", "low", "high", "block", "id", "n", "component", "main", "place", "registers")
        .mapInArrow(compared, "a long, b long")
    )


def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each (band, low, high), which arrive one after the other."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in range(3)], axis=1)
        edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
        for start, end in zip(edges, edges[1:]):
            key = tuple(keys[start])
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85) -> DataFrame:
    """Per row of ``docs``: its id, ``n_shingles``, ``component_id`` (smallest id it is linked with, over any number of
    links, or its own) and ``kept`` (true for that smallest id).

    Documents are linked when their sets share at least ``percent`` of their union. Equal sets are settled first and
    go on as one. In each band bucket, all members are held against the hub, the member with the fullest buckets, which
    is most often the text that the others were copied from. Buckets that then still hold several components compare
    them with each other.

    A NULL or empty text has no shingles and is linked with nothing, and so is a row without id. Rows that repeat an id
    are one document; an empty table gives no rows.
    """
    rows = checkpointed(sketched(docs, id_col, text_col))
    named = rows.filter("set_key is not null and id is not null")
    sets = checkpointed(
        named.groupBy("set_key")
        .agg(F.min("id").alias("id"), F.min_by(F.struct("n", "registers", "bands"), "id").alias("s"))
        .select("set_key", "id", "s.*")
    )
    members = sets.select("id", F.posexplode("bands").alias("place", "band"))
    buckets = members.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1")
    members = checkpointed(members.join(buckets, "band").select("band", "place", "size", "id"))
    candidates = members.select("id").distinct()
    texts = checkpointed(packed_texts(keyed_texts(docs, id_col, text_col)).join(candidates, "id", "left_semi"))
    fullness = members.groupBy("id").agg(F.sum("size").alias("fullness"))
    hubs = members.join(fullness, "id").groupBy("band").agg(F.max_by("id", F.struct("fullness", -F.col("id"))).alias("hub"))
    to_hub = members.join(hubs, "band").filter("id <> hub").select(
        F.greatest("id", "hub").alias("a"), F.least("id", "hub").alias("b")
    ).distinct()
    to_hub = checkpointed(plausible(to_hub, sets, percent))
    links = checkpointed(confirmed(to_hub, texts, percent))
    groups = checkpointed(connected_components(links))

    placed = members.join(groups, "id", "left").select("band", "place", "size", "id", F.coalesce("component", "id").alias("component"))
    largest = (
        placed.groupBy("band", "component").agg(F.count("*").alias("rows"))
        .groupBy("band").agg(F.max_by("component", F.struct("rows", "component")).alias("main"), F.count("*").alias("groups"))
        .filter("groups > 1").drop("groups")
    )
    placed = placed.join(largest, "band").join(sets.select("id", "n", "registers"), "id")
    apart = across_components(placed, percent).join(to_hub, ["a", "b"], "left_anti")
    more = checkpointed(confirmed(apart, texts, percent))
    if not more.isEmpty():
        groups = connected_components(links.unionAll(more))

    of_set = sets.join(groups, "id", "left").select("set_key", F.coalesce("component", "id").alias("component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return rows.join(of_set, "set_key", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85) -> DataFrame:
    """The rows of ``docs``, with all their columns, that are not near copies of a document with a smaller id.

    Rows without an id stay. Rows that repeat an id stay or go together.
    """
    copy = next(c for c in ("copy_id", *(f"copy_id_{k}" for k in range(len(docs.columns)))) if c not in docs.columns)
    copies = near_copies(docs, id_col, text_col, percent).filter("not kept").select(F.col(id_col).alias(copy)).distinct()
    return docs.join(copies, F.col(f"`{id_col}`") == F.col(copy), "left_anti")
