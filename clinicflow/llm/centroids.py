"""Lloyd's clustering of whole-number vectors, sharded by columns.

Vectors are cut into blocks of columns, and runs of them are stored as one matrix for each block. In
every round a task measures its matrix against the same columns of the centroids only; a shuffle adds
the blocks' partial distances and picks the nearest centroid. The picks go back to the blocks, each of
which sums up its own columns, the new slice of the centroids. Everything is whole numbers, so results
do not depend on how the work was split. The driver holds the centroids and nothing that grows with the
number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.storage import stored

#: Vectors in one matrix.
RUN = 4_096
#: Larger components could make distances that do not fit a long.
LARGEST = 1 << 26


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers in as few bytes as hold them all, the first naming their size."""
    kind = next(t for t in (np.int16, np.int32, np.int64) if numbers.size == 0 or (np.iinfo(t).min <= numbers.min() and numbers.max() <= np.iinfo(t).max))
    return bytes([np.dtype(kind).itemsize]) + numbers.astype(kind).tobytes()


def unpacked(data: bytes, columns: int) -> np.ndarray:
    return np.frombuffer(data, f"i{data[0]}", offset=1).astype(np.int64).reshape(-1, columns)


def partial_distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of every row to every centroid in these columns, exactly."""
    largest = max(np.abs(m).max(initial=0) for m in (rows, centroids))
    if 4 * rows.shape[1] * int(largest) ** 2 < 1 << 53:  # every step is exact in doubles, which are faster
        rows, centroids = rows.astype(np.float64), centroids.astype(np.float64)
    apart = (rows**2).sum(axis=1)[:, None] - 2 * (rows @ centroids.T) + (centroids**2).sum(axis=1)
    return apart.astype(np.int64)


def column_blocks(vectors: DataFrame, width: int, blocks: int) -> DataFrame:
    """``run``, ``block``, ``ids`` (in the first block only) and ``numbers`` (a packed matrix)."""
    edges = np.linspace(0, width, blocks + 1).astype(int)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, batch.num_rows, RUN):
                part = batch.slice(start, RUN)
                matrix = part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
                ids = [part.column(0).to_pylist()] + [None] * (blocks - 1)
                numbers = [packed(matrix[:, a:b]) for a, b in zip(edges, edges[1:])]
                yield pa.record_batch([pa.array([run] * blocks), pa.array(range(blocks), pa.int32()), pa.array(ids, pa.list_(pa.int64())), pa.array(numbers, pa.binary())], ["run", "block", "ids", "numbers"])
                run += 1

    return vectors.mapInArrow(cut, "run long, block int, ids array<long>, numbers binary")


def nearest_centroids(matrices: DataFrame, slices: list[np.ndarray]) -> DataFrame:
    """``run``, ``picks`` and ``distances`` (both packed): the nearest centroid of every vector, the one
    with the smallest number among equals."""
    count = len(slices[0])

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run, block, numbers in zip(*(c.to_pylist() for c in batch.columns)):
                near = slices[block]
                apart = packed(partial_distances(unpacked(numbers, near.shape[1]), near))
                yield pa.record_batch([pa.array([run]), pa.array([apart], pa.binary())], ["run", "apart"])

    def added(table: pa.Table) -> pa.Table:
        apart = sum(unpacked(a, count) for a in table.column("apart").to_pylist())
        picks = apart.argmin(axis=1)
        return pa.table({"run": table.column("run")[:1], "picks": pa.array([packed(picks)], pa.binary()), "distances": pa.array([packed(apart.min(axis=1))], pa.binary())})

    partial = matrices.select("run", "block", "numbers").mapInArrow(measured, "run long, apart binary")
    return partial.groupBy("run").applyInArrow(added, "run long, picks binary, distances binary")


def moved(matrices: DataFrame, found: DataFrame, slices: list[np.ndarray]) -> list[np.ndarray]:
    """The centroids' slices after each became the mean of its vectors, rounded down; one without
    vectors stays."""
    count = len(slices[0])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for block, numbers, picks in zip(*(c.to_pylist() for c in batch.columns)):
                rows, picks = unpacked(numbers, slices[block].shape[1]), unpacked(picks, 1)[:, 0]
                order = np.argsort(picks, kind="stable")
                chosen, first = np.unique(picks[order], return_index=True)
                total = totals.setdefault(block, np.zeros((count, rows.shape[1] + 1), np.int64))
                total[chosen, :-1] += np.add.reduceat(rows[order], first)
                total[:, -1] += np.bincount(picks, minlength=count)
        yield pa.record_batch([pa.array(list(totals), pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())], ["block", "total"])

    def added(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(t, np.int64) for t in table.column("total").to_pylist())
        return pa.table({"block": table.column("block")[:1], "total": pa.array([total.tobytes()], pa.binary())})

    parts = matrices.join(found, "run").select("block", "numbers", "picks").mapInArrow(summed, "block int, total binary")
    new = list(slices)
    for block, total in parts.groupBy("block").applyInArrow(added, "block int, total binary").collect():
        total = np.frombuffer(total, np.int64).reshape(count, -1)
        full = total[:, -1] > 0
        new[block] = slices[block].copy()
        new[block][full] = total[full, :-1] // total[full, -1:]
    return new


def clustered(vectors: DataFrame, centroids: np.ndarray, rounds: int = 5, blocks: int = 4) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``cluster`` and ``distance`` (squared) for every row of ``vectors`` (``vec_id``,
    ``vector``: array of long), and the final centroids, after ``rounds`` rounds from ``centroids``.

    Each vector must have as many components as a centroid, none null or beyond ``LARGEST``. Repeated
    rows and null ids are vectors like any other. Without centroids there are no clusters and no rows."""
    if not len(centroids):
        return vectors.selectExpr("cast(vec_id AS long) AS vec_id", "0 AS cluster", "0L AS distance").limit(0), centroids
    width = centroids.shape[1]
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector"))
    matrices = stored(column_blocks(rows, width, min(blocks, width)), "column-blocks")
    slices = np.array_split(centroids.astype(np.int64), np.linspace(0, width, min(blocks, width) + 1).astype(int)[1:-1], axis=1)
    for _ in range(rounds):
        slices = moved(matrices, nearest_centroids(matrices, slices), slices)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, picks, distances in zip(*(c.to_pylist() for c in batch.columns)):
                yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(unpacked(picks, 1)[:, 0], pa.int32()), pa.array(unpacked(distances, 1)[:, 0])], ["vec_id", "cluster", "distance"])

    ids = matrices.where("block = 0").select("run", "ids")
    found = ids.join(nearest_centroids(matrices, slices), "run").select("ids", "picks", "distances")
    return found.mapInArrow(listed, "vec_id long, cluster int, distance long"), np.hstack(slices)
