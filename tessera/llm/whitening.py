"""Whitening of embeddings: rows projected on the main axes of their spread, each axis scaled to variance 1.

Rows are gathered in blocks of ``BLOCK_ROWS`` and centred. Spark's BlockMatrix
multiplies the transposed blocks by the blocks, which gives the covariance, a
matrix as wide as one vector; its eigenvectors are worked out on the driver. A
second multiplication projects the blocks.

A product whose result is one small matrix would bring all rows to one task.
So the blocks are laid out on a grid, in which each cell gathers the products
of its own blocks, and the cells are added at the end.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.lineage import written

BLOCK_ROWS = 512


@dataclass(frozen=True)
class Spread:
    """How the fitted vectors lie: their number, sums by dimension, main axes (columns) and variance along each."""

    n: int
    sums: list
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> list[float | None]:
        """Share of the total variance along each axis."""
        return [float(v / self.total_variance) if self.total_variance else None for v in self.variances]


def all_finite(vector: Column) -> Column:
    """Whether a vector has entries, and none of them is NULL, NaN or infinite."""
    return (F.size(vector) > 0) & F.forall(
        vector, lambda x: F.coalesce(F.abs(x.cast("double")) <= sys.float_info.max, F.lit(False))
    )


def usable(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector has only finite entries, and as many as most such vectors have."""
    vector = F.col(f"`{vector_col}`")
    finite = vectors.filter(all_finite(vector))
    lengths = finite.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), "length").first()
    return finite.filter(F.size(vector) == (lengths["length"] if lengths else 0))


def sums_of(vectors: DataFrame) -> tuple[int, list]:
    """Number of vectors and their sum in each dimension, exact for whole numbers."""
    rows = vectors.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col").alias("s"), F.count("*").alias("n"))
    found = sorted(rows.collect())
    return (found[0]["n"], [r["s"] for r in found]) if found else (0, [])


def numbered_blocks(vectors: DataFrame) -> DataFrame:
    """``block``, ``ids`` and ``vectors`` (arrays of up to BLOCK_ROWS rows), written to the shared folder."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                if rows + part.num_rows > BLOCK_ROWS:
                    yield joined(held)
                    held, rows = [], 0
                held.append(part)
                rows += part.num_rows
        if held:
            yield joined(held)

    def joined(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        whole = pa.concat_batches(parts)
        lists = [pa.ListArray.from_arrays(pa.array([0, whole.num_rows], pa.int32()), column) for column in whole.columns]
        return pa.RecordBatch.from_arrays(lists, names=["ids", "vectors"])

    kinds = dict(vectors.dtypes)
    blocks = vectors.select("id", "vector").mapInArrow(gather, f"ids array<{kinds['id']}>, vectors array<{kinds['vector']}>")
    numbered = blocks.rdd.zipWithIndex().map(lambda b: (b[1], *b[0]))
    return written(
        vectors.sparkSession.createDataFrame(
            numbered, f"block long, ids array<{kinds['id']}>, vectors array<{kinds['vector']}>"
        ), "vector-blocks",
    )


def centred(vectors: list, means: np.ndarray) -> np.ndarray:
    """The rows of a block less the means; missing rows of a short block are 0, which adds nothing to a product."""
    rows = np.zeros((BLOCK_ROWS, len(means)))
    rows[: len(vectors)] = np.array(vectors, float) - means
    return rows


def dense(rows: np.ndarray) -> DenseMatrix:
    return DenseMatrix(*rows.shape, rows.ravel(order="F"))


def covariance(blocks: DataFrame, n: int, means: np.ndarray) -> np.ndarray:
    """Covariance of all rows: each block's transpose times the block, added up."""
    dims, count = len(means), blocks.count()
    rows = blocks.select("block", "vectors").rdd
    side = isqrt(max(rows.getNumPartitions(), 1) - 1) + 1
    across = BlockMatrix(
        rows.map(lambda b: ((b[0] % side, b[0]), dense(centred(b[1], means).T))), dims, BLOCK_ROWS, side * dims, count * BLOCK_ROWS
    )
    down = BlockMatrix(
        rows.map(lambda b: ((b[0], b[0] // side % side), dense(centred(b[1], means)))), BLOCK_ROWS, dims, count * BLOCK_ROWS, side * dims
    )
    return across.multiply(down).blocks.map(lambda cell: cell[1].toArray()).treeReduce(np.add) / n


def projected(blocks: DataFrame, means: np.ndarray, onto: np.ndarray) -> DataFrame:
    """``block`` and ``places``: the rows of each block multiplied by the matrix ``onto``."""
    (dims, width), count = onto.shape, blocks.count()
    rows = blocks.select("block", "vectors").rdd
    side = isqrt(max(rows.getNumPartitions(), 1) - 1) + 1
    tall = -(-count // side)
    grid = BlockMatrix(
        rows.map(lambda b: ((b[0] // side, b[0] % side), dense(centred(b[1], means)))), BLOCK_ROWS, dims, tall * BLOCK_ROWS, side * dims
    )
    turn = blocks.sparkSession.sparkContext.range(side).map(lambda k: ((k, k), dense(onto)))
    product = grid.multiply(BlockMatrix(turn, dims, width, side * dims, side * width))
    found = product.blocks.map(lambda cell: (cell[0][0] * side + cell[0][1], cell[1].toArray().tolist()))
    return blocks.sparkSession.createDataFrame(found, "block long, places array<array<double>>")


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 8) -> tuple[DataFrame, Spread]:
    """``id_col``, ``vector`` and ``whitened`` of every usable row, and the spread that was fitted on all of them.

    ``whitened`` has one entry for each of the first ``components`` axes, by falling variance; an entry is NULL where
    the rows do not vary along the axis. Left out are NULL and empty vectors, those with a NULL or non-finite entry,
    and those of another length than most. Repeated rows count as often as they stand there; other columns are not
    read. No usable row gives no rows.
    """
    chosen = usable(vectors, vector_col).select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{vector_col}`").alias("vector"))
    n, sums = sums_of(chosen)
    if not n:
        empty = chosen.withColumn("whitened", F.lit(None).cast("array<double>")).withColumnRenamed("id", id_col)
        return empty.limit(0), Spread(0, [], np.empty((0, 0)), np.empty(0), 0.0)
    means = np.array([s / n for s in sums])
    blocks = numbered_blocks(chosen)
    spread = covariance(blocks, n, means)
    variances, axes = np.linalg.eigh(spread)
    order = np.argsort(-variances, kind="stable")[: min(components, len(means))]
    fit = Spread(n, sums, axes[:, order], np.maximum(variances[order], 0), float(np.trace(spread)))
    varies = fit.variances > 1e-12 * fit.total_variance
    scale = np.divide(1, np.sqrt(fit.variances), where=varies, out=np.zeros(len(order)))
    rows = blocks.join(projected(blocks, means, fit.axes * scale), "block").select(
        F.explode(F.arrays_zip("ids", "vectors", F.slice("places", 1, F.size("ids")).alias("places"))).alias("row")
    )
    shown = F.transform(F.col("row.places"), lambda x, k: F.when(F.element_at(F.lit(varies.tolist()), k + 1), x))
    return written(rows.select(F.col("row.ids").alias(id_col), F.col("row.vectors").alias("vector"), shown.alias("whitened")), "whitened"), fit


def identity_error(whitened: DataFrame, components: int) -> DataFrame:
    """``identity_error``: the largest difference between the covariance of ``whitened`` and the identity matrix."""
    entry = [F.col("whitened")[k] for k in range(components)]
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    gaps = [F.abs(F.covar_pop(entry[i], entry[j]) - float(i == j)) for i, j in pairs]
    return whitened.agg(F.array_max(F.array(*gaps)).alias("identity_error"))
