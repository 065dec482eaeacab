"""Nearest vectors by inner product, with shifted space-filling curves.

Vectors are projected to a few dimensions in several random ways and ordered along a shifted
Hilbert curve each time; near vectors tend to be near on some curve. Spark range-partitions
the vectors along each curve, every query is compared with its neighbours there, and the
windows of all curves merge. That leaves a bar for each query: the score of its last result.
An exact check then goes through blocks of the first curve and skips those that, by their
centre and radius, can't hold a vector above the bar.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.llm.storage import stored

CURVES, AXES, BITS = 4, 8, 7
#: Neighbours on each side that a query is compared with on a curve.
REACH = 64
#: Vectors of one partition of a curve, and of one block of the exact check.
PARTITION_ROWS, BLOCK_ROWS = 20_000, 4_096


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The place of each cell (a row of coordinates below ``2 ** bits``) on the Hilbert curve, by
    Skilling's transform."""
    x = cells.T.astype(np.int64).copy()
    for level in range(bits - 1, 0, -1):
        top, low = 1 << level, (1 << level) - 1
        for i in range(len(x)):
            high = (x[i] & top) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | axis >> level & 1
    return key


def curve_keys(vectors: np.ndarray, curve: int, scale: float) -> np.ndarray:
    """Keys on one of the curves: its own projection and its own shift."""
    rng = np.random.default_rng(curve)
    axes = np.linalg.qr(rng.normal(size=(vectors.shape[1], min(AXES, vectors.shape[1]))))[0]
    place = vectors @ axes / (6 * scale) + 0.5 + rng.uniform(-0.125, 0.125, axes.shape[1])
    return hilbert_keys(np.clip(place * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64))


def top(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` largest scores, ties to smaller ids."""
    if len(scores) > k:
        close = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        close = np.arange(len(scores))
    return close[np.lexsort((ids[close], -scores[close]))[:k]]


def exact(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products in double precision; equal vectors get equal bits."""
    return (vectors * query).sum(1)


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


RESULT = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def answers(found: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """``found``: for each query, its id and the ids and scores of others."""
    ids = np.repeat(np.array([q for q, *_ in found], np.int64), [len(v) for _, v, _ in found])
    joined = [np.concatenate([x[i] for x in found] + [np.zeros(0, t)]) for i, t in ((1, np.int64), (2, np.float64))]
    return pa.record_batch([pa.array(ids), *map(pa.array, joined)], schema=RESULT)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``v`` (doubles, all of one length) of the vectors that take part."""
    fit = "vec_id IS NOT NULL AND forall(v, x -> x IS NOT NULL AND abs(x) < double('infinity')) AND exists(v, x -> x <> 0)"
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v")).where(fit)
    return rows


def nearest(vectors: DataFrame, every: int, k: int = 20) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: for each query, the ``k`` other rows of
    ``vectors`` (``vec_id``, ``embedding``; other columns are ignored) with the largest inner
    product, nearest first, ties to smaller ids. Queries are the rows whose id is divisible by
    ``every``.

    Vectors that are null, zero, or hold a null or non-finite number take no part; neither do
    rows without an id. Shorter vectors count as filled up with zeros. A repeated id counts once,
    with the first of its vectors in order."""
    rows = usable(vectors).groupBy("vec_id").agg(F.min("v").alias("v"))
    width, count, square = rows.agg(F.max(F.size("v")), F.count("*"), F.avg(F.expr("aggregate(v, 0D, (s, x) -> s + x * x)"))).first()
    if not count:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.select("vec_id", F.expr(f"concat(v, array_repeat(0D, {width} - size(v)))").alias("v"))
    scale = math.sqrt(square / width)
    keyed_type = "curve int, key long, vec_id long, v array<double>"

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for curve in range(CURVES if len(batch) else 0):
                key = curve_keys(matrix(batch.column(1)), curve, scale)
                yield pa.record_batch([pa.array(np.full(len(key), curve, np.int32)), pa.array(key), *batch.columns], names=["curve", "key", "vec_id", "v"])

    parts = math.ceil(count * CURVES / PARTITION_ROWS)
    curves = stored(rows.mapInArrow(keyed, keyed_type).repartitionByRange(max(2, parts), "curve", "key", "vec_id").sortWithinPartitions("curve", "key", "vec_id"), "curves")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:  # the end of one batch is the beginning of the next one's windows
            parts = [batch.column(i).to_numpy() for i in (0, 2)] + [matrix(batch.column(3))]
            fresh = 0 if held is None else len(held[0])
            curve, ids, v = parts if held is None else (np.concatenate(x) for x in zip(held, parts))
            found = []
            for i in np.flatnonzero(ids % every == 0):
                near = np.arange(max(0, i - REACH), min(len(ids), i + REACH + 1))
                near = near[(curve[near] == curve[i]) & (near != i) & ((near >= fresh) | (i >= fresh))]
                score = exact(v[i], v[near])
                best = top(score, ids[near], k)
                found.append((ids[i], ids[near][best], score[best]))
            yield answers(found)
            held = curve[-REACH:], ids[-REACH:], v[-REACH:]

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    close = curves.mapInArrow(windows, "query_id long, vec_id long, score double").distinct()
    close = stored(close.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k), "windows")
    # A query with fewer results than it may have has no bar.
    bars = close.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("least")).select("query_id", F.expr(f"CASE WHEN n = {k} THEN least END").alias("bar"))

    packed = "block string, ids array<long>, v array<double>, bars array<double>, centre array<double>, radius double, low double"

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(i, BLOCK_ROWS)
                v, bar = matrix(part.column(1)), part.column(2).to_numpy(zero_copy_only=False).astype(float)
                centre, ids = v.mean(0), part.column(0).to_pylist()
                radius = float(np.sqrt(((v - centre) ** 2).sum(1).max()))
                bar = np.where(np.isnan(bar), -np.inf, bar)
                values = [f"{ids[0]}-{len(ids)}", ids, v.ravel(), bar, centre, radius, float(bar.min())]
                yield pa.record_batch([pa.array([x]) for x in values], names=["block", "ids", "v", "bars", "centre", "radius", "low"])

    first = curves.where("curve = 0").select("vec_id", "v", "key")
    data = stored(first.select("vec_id", "v", F.lit(None).cast("double").alias("bar")).mapInArrow(blocks, packed), "blocks")
    asked = first.where(f"vec_id % {every} = 0").join(bars, F.expr("vec_id = query_id"), "left")
    asked = asked.repartitionByRange(max(1, math.ceil(count / every / BLOCK_ROWS)), "key", "vec_id").sortWithinPartitions("key", "vec_id")
    asked = stored(asked.select("vec_id", "v", "bar").mapInArrow(blocks, packed), "queries")
    dot = lambda a, b: f"aggregate(zip_with({a}, {b}, (x, y) -> x * y), 0D, (s, x) -> s + x)"
    # No vector of one block has a larger product with one of the other than this.
    most = f"{dot('q.centre', 'd.centre')} + sqrt({dot('q.centre', 'q.centre')}) * d.radius + q.radius * (sqrt({dot('d.centre', 'd.centre')}) + d.radius)"
    summary = ["block", "centre", "radius", "low"]
    pairs = asked.select(summary).alias("q").join(data.select(summary).alias("d"), F.expr(f"{most} >= q.low - 1e-9")).selectExpr("q.block AS asked", "d.block AS block")
    both = pairs.join(asked.selectExpr("block AS asked", "ids AS query_ids", "v AS q", "bars"), "asked").join(data.select("block", "ids", "v"), "block")

    def above(table: pa.Table) -> pa.Table:
        found = []
        for row in table.to_batches():
            for i in range(len(row)):
                query_ids, bar, ids = (row.column(c)[i].values.to_numpy() for c in ("query_ids", "bars", "ids"))
                q, v = (row.column(c)[i].values.to_numpy().reshape(-1, width) for c in ("q", "v"))
                for part in range(0, len(q), 256):
                    rough = q[part : part + 256] @ v.T
                    for j, line in enumerate(rough, part):
                        near = np.flatnonzero((line >= bar[j] - 1e-9 * (1 + abs(bar[j]))) & (ids != query_ids[j]))
                        score = exact(q[j], v[near])
                        best = top(score, ids[near], k)
                        found.append((query_ids[j], ids[near][best], score[best]))
        return pa.Table.from_batches([answers(found)])

    more = both.groupBy("asked", "block").applyInArrow(above, "query_id long, vec_id long, score double")
    merged = close.drop("rank").union(more).distinct()
    return merged.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
