"""Clustering of whole-number vectors around centroids, with bounds that spare most distances.

A vector keeps the two smallest distances of its last full comparison, and the
round that it was made in. The centroids of all rounds are kept too, so a later
round knows how far each centroid now lies from where it then was. That is one
step in a straight line, never longer than the sum of its moves round by round.
If the nearest centroid is still nearest after the distances are loosened by
those steps, nothing is compared; otherwise the vector is compared with all
centroids exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.lineage import checkpointed

BLOCK_ROWS = 4096
#: Whole numbers up to here are exact as doubles.
EXACT = 2**53
MOST = 2**63 - 1


@dataclass
class Clustering:
    """``members``: id, cluster and squared distance of each vector; ``centroids``: those that they were assigned to."""

    members: DataFrame
    centroids: list[list[int]]


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of each vector to each centroid; distances over 64 bits count as the largest number."""
    most = int(np.abs(vectors).max(initial=0)) + int(np.abs(centroids).max(initial=0))
    if vectors.shape[1] * most**2 < EXACT:
        v, c = vectors.astype(float), centroids.astype(float)
        return ((v**2).sum(1)[:, None] - 2 * v @ c.T + (c**2).sum(1)).astype(np.int64)
    v = vectors.astype(object)
    return np.column_stack([np.minimum(((v - c) ** 2).sum(1), MOST).astype(np.int64) for c in centroids.astype(object)])


def steps_since(history: list[np.ndarray]) -> np.ndarray:
    """How far each centroid of each earlier round lies from the present one."""
    now = history[-1].astype(float)
    return np.array([np.sqrt(((now - then) ** 2).sum(1)) for then in history])


@dataclass
class Block:
    """Vectors with their clusters, the round of their last comparison, and the two smallest squared distances then."""

    vectors: np.ndarray
    cluster: np.ndarray
    since: np.ndarray
    near: np.ndarray
    next: np.ndarray

    def reassign(self, history: list[np.ndarray], steps: np.ndarray) -> int:
        """Move every vector to its nearest centroid; the number of vectors that had to be compared."""
        rows = np.arange(len(self.cluster))
        known = self.since >= 0
        step = steps[np.maximum(self.since, 0)]
        upper = np.sqrt(self.near.astype(float)) + step[rows, self.cluster]
        step[rows, self.cluster] = 0
        lower = np.sqrt(self.next.astype(float)) - step.max(1, initial=0)
        slack = 1e-9 * (1 + upper)  # of rounding
        failed = np.flatnonzero(~(known & (upper + slack < lower)))
        if len(failed):
            found = squared_distances(self.vectors[failed], history[-1])
            best = found.argmin(1)  # the first of equal ones
            self.cluster[failed], self.near[failed] = best, found[np.arange(len(failed)), best]
            found[np.arange(len(failed)), best] = MOST
            self.next[failed], self.since[failed] = found.min(1), len(history) - 1
        return len(failed)


SCHEMA = "ids binary, width int, vectors binary, cluster binary, since binary, near binary, next binary, sums array<long>, compared long"


def packed(ids: np.ndarray, block: Block, k: int, compared: int) -> tuple:
    """One row for a block, with the count and the sums of each cluster's vectors."""
    sums = np.zeros((k, 1 + block.vectors.shape[1]), np.int64)
    for c in np.unique(block.cluster):
        chosen = block.vectors[block.cluster == c]
        sums[c, 0], sums[c, 1:] = len(chosen), chosen.sum(0, dtype=np.int64)
    narrow = np.dtype(np.int16 if np.abs(block.vectors).max(initial=0) < 2**15 else np.int64)
    state = (block.cluster.astype(np.int32), block.since.astype(np.int32), block.near, block.next)
    return (ids.tobytes(), narrow.itemsize, block.vectors.astype(narrow).tobytes(),
            *(x.tobytes() for x in state), sums.ravel().tolist(), compared)


def unpacked(row: dict, dims: int) -> tuple[np.ndarray, Block]:
    vectors = np.frombuffer(row["vectors"], f"i{row['width']}").reshape(-1, dims).astype(np.int64)
    state = [np.frombuffer(row[name], kind).copy() for name, kind in (("cluster", "i4"), ("since", "i4"), ("near", "i8"), ("next", "i8"))]
    return np.frombuffer(row["ids"], np.int64), Block(vectors, *state)


def first_centroids(vectors: DataFrame, k: int, seed: int) -> list[list[int]]:
    """The vectors of the ``k`` ids with the smallest SHA-256 of ``seed:id``."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    return [r["vector"] for r in vectors.orderBy(order, "vector").select("vector").limit(k).collect()]


def cluster(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "vector", k: int = 40, rounds: int = 5,
            seed: int = 2) -> Clustering:
    """Clusters of whole-number vectors (``array<long>`` of one length, without NULLs) after ``rounds`` rounds.

    Every round assigns each vector to its nearest centroid, of equally near ones to the first, and then moves every
    centroid that has vectors to their mean, rounded down. At the end vectors are assigned once more. With fewer than
    ``k`` vectors, each is a centroid. Repeated rows count as often as they stand there, rows without id or vector are
    left out, and other columns are not read. No vectors give no clusters.

    Between rounds the vectors lie in the shared checkpoint folder; ``spark.cleaner.referenceTracking.cleanCheckpoints``
    lets Spark delete those of earlier rounds.
    """
    chosen = vectors.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{vector_col}`").alias("vector")).dropna()
    history = [np.array(first_centroids(chosen, k, seed), np.int64)]
    if not len(history[0]):
        return Clustering(chosen.selectExpr(f"id as `{id_col}`", "0 as cluster", "0L as distance").limit(0), [])
    k, dims = history[0].shape

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = steps_since(history)
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                rows = part.column(1).flatten().to_numpy().reshape(-1, dims)
                none = np.zeros(len(rows), np.int64)
                block = Block(rows, none.copy(), none - 1, none.copy(), none.copy())
                yield one_row(packed(part.column(0).to_numpy(), block, k, block.reassign(history, steps)))

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = steps_since(history)
        for batch in batches:
            for row in batch.to_pylist():
                ids, block = unpacked(row, dims)
                yield one_row(packed(ids, block, k, block.reassign(history, steps)))

    blocks = checkpointed(chosen.mapInArrow(gather, SCHEMA))
    for _ in range(rounds):
        history.append(means_of(blocks, history[-1]))
        blocks = checkpointed(blocks.mapInArrow(move, SCHEMA))
    last = history[-1]

    def show(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, block = unpacked(row, dims)
                distance = np.empty(len(ids), np.int64)
                for c in np.unique(block.cluster):
                    chosen = block.cluster == c
                    distance[chosen] = squared_distances(block.vectors[chosen], last[c : c + 1])[:, 0]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(block.cluster, pa.int32()), pa.array(distance)], names=[id_col, "cluster", "distance"]
                )

    return Clustering(blocks.mapInArrow(show, f"`{id_col}` long, cluster int, distance long"), last.tolist())


def one_row(values: tuple) -> pa.RecordBatch:
    kinds = [pa.binary(), pa.int32(), *[pa.binary()] * 5, pa.list_(pa.int64()), pa.int64()]
    names = ["ids", "width", "vectors", "cluster", "since", "near", "next", "sums", "compared"]
    return pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip(values, kinds)], names=names)


def means_of(blocks: DataFrame, before: np.ndarray) -> np.ndarray:
    """Mean of each cluster's vectors, rounded down; a cluster without vectors keeps its centroid."""
    sums = np.zeros((len(before), 1 + before.shape[1]), object)
    for r in blocks.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("s")).collect():
        sums.flat[r["pos"]] = r["s"]
    return np.array([[s // row[0] for s in row[1:]] if row[0] else old for row, old in zip(sums, before.tolist())], np.int64)
