"""Mixes sources to target weights by Pfair scheduling.

Documents of a source are dealt into blocks. The k-th block of a source with weight w may
be placed from slot ``floor((k - 1) / w)`` on and must be placed before slot
``ceil(k / w)``; of the blocks that may be placed, each slot takes the one whose deadline
comes first. After every slot, each source is then less than one block away from its
share, however long the mix: weights are exact fractions, so no error adds up. The order is
worked out once to note how far each source is at regular slots; from there, tasks list the
slots of all blocks side by side.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.llm.storage import free_name

#: Slots listed together by one task, or as many as there are sources.
STRETCH = 10_000
#: Documents numbered together by one task.
RUN = 5_000


def whole_weights(weights: list[float]) -> list[int]:
    """The weights as whole numbers in exactly the same proportions."""
    if weights and not 0 < min(weights) <= max(weights) < math.inf:
        raise ValueError("weights must be positive")
    exact = [Fraction(w) for w in weights]
    common = math.lcm(*(w.denominator for w in exact))
    return [int(w * common) for w in exact]


def pfair_order(weights: list[int], placed: list[int], slot: int = 0) -> Iterator[int]:
    """The source (its index) of each slot from ``slot`` on, without end, when ``placed`` blocks of each
    source lie before it: earliest deadline first among the released."""
    total, placed = sum(weights), list(placed)
    waiting = [(k * total // w, i) for i, (k, w) in enumerate(zip(placed, weights))]
    heapq.heapify(waiting)
    ready: list[tuple[int, int]] = []
    while True:
        while waiting and waiting[0][0] <= slot:
            i = heapq.heappop(waiting)[1]
            heapq.heappush(ready, (-(-(placed[i] + 1) * total // weights[i]), i))
        deadline, i = heapq.heappop(ready)
        assert slot < deadline
        yield i
        placed[i] += 1
        slot += 1
        heapq.heappush(waiting, (placed[i] * total // weights[i], i))


def stretches(weights: list[int], full: list[int]) -> tuple[list[tuple[int, int, list[int]]], list[int]]:
    """The mix until a source has no full block left for its slot: ``(first slot, end, blocks placed
    before)`` for each stretch, and the blocks of each source placed in all."""
    placed, out, first = [0] * len(full), [], 0
    if not full:
        return out, placed
    before = list(placed)
    for slot, i in enumerate(pfair_order(weights, placed)):
        if placed[i] == full[i]:
            return [*out, (first, slot, before)], placed
        placed[i] += 1
        if slot + 1 - first == max(STRETCH, len(full)):
            out.append((first, slot + 1, before))
            first, before = slot + 1, list(placed)


def tempered_weights(docs: DataFrame, power: float = 0.7) -> dict[str | None, float]:
    """Target weights that even sources out: their numbers of documents to the given power."""
    return {r[0]: r[1] ** power for r in docs.groupBy(F.col("source").cast("string")).count().collect()}


def mixed(docs: DataFrame, weights: dict[str | None, float], block: int = 16, seed: int = 0) -> DataFrame:
    """``docs`` with ``block_slot`` (long), the place of the document's block in the mixed order,
    and ``surplus`` (boolean). Sort by ``block_slot`` to read the mix.

    ``docs`` has ``doc_id`` and ``source``; all columns stay, and a new column whose name is
    taken gets underscores. Every row is placed once: until the first source runs out, the mix
    keeps to the weights within one block; blocks from there on are marked ``surplus``. Rows of
    one source are shuffled by ``seed``. A null source is a source of its own; sources without a
    weight raise an error, since they have no place in the mix. No rows, no result."""
    slot, surplus = free_name(docs, "block_slot"), free_name(docs, "surplus")
    rows = docs.select(F.struct("*").alias("doc"), F.col("source").cast("string").alias("source"), F.xxhash64(F.lit(seed), "doc_id").alias("salt"))
    sizes = {r[0]: r[1] for r in rows.groupBy("source").count().collect()}
    if missing := sizes.keys() - weights.keys():
        raise ValueError(f"no weight for sources: {sorted(map(str, missing))[:5]}")
    names = sorted(sizes, key=str)
    exact = whole_weights([weights[s] for s in names])
    parts, placed = stretches(exact, [sizes[s] // block for s in names])
    end = sum(placed)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, before in zip(*(c.to_pylist() for c in batch.columns)):
                of, nth = [], []
                for _, i in zip(range(first, last), pfair_order(exact, before, first)):
                    of.append(i)
                    nth.append(before[i])
                    before[i] += 1
                yield pa.record_batch([pa.array(of, pa.int32()), pa.array(nth, pa.int64()), pa.array(range(first, last), pa.int64())], names=["i", "b", "at"])

    spark = docs.sparkSession
    slots = spark.createDataFrame(parts, "first long, last long, before array<long>").repartition(max(1, len(parts))).mapInArrow(listed, "i int, b long, at long")
    # Blocks after the end keep their order by weight, with gaps where a source has run out.
    known = spark.createDataFrame([(s, i, placed[i], max(exact) / exact[i]) for i, s in enumerate(names)], "t string, i int, placed long, step double")
    # A source is numbered in runs of bounded size, so that a large one is spread over many tasks.
    rows = rows.withColumn("run", F.expr(f"pmod(salt, {math.ceil(max(sizes.values(), default=1) / RUN)})"))
    earlier = Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("source", "run").count().withColumn("start", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    blocks = starts.join(F.broadcast(known), F.expr("source <=> t")).withColumn("b", F.explode(F.expr(f"sequence(start div {block}, (start + count - 1) div {block})")))
    later = F.expr(f"{end} + cast(floor((b - placed) * step) AS long) * {len(names)} + i")
    places = blocks.join(slots, ["i", "b"], "left").withColumn("at", F.coalesce("at", later))
    lists = places.groupBy(F.col("source").alias("s"), F.col("run").alias("r"), "start").agg(F.sort_array(F.collect_list(F.struct("b", "at"))).alias("places"))
    numbered = rows.withColumn("nth", F.row_number().over(Window.partitionBy("source", "run").orderBy("salt")) - 1).join(lists, F.expr("source <=> s AND run = r"))
    placed_rows = numbered.withColumn("at", F.expr(f"places[cast((start + nth) div {block} - start div {block} AS int)].at"))
    return placed_rows.select("doc.*", F.col("at").alias(slot), (F.col("at") >= end).alias(surplus))
