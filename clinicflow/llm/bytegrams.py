"""Counts of short byte sequences over a corpus, and models that look them up.

A gram of length k is a byte and the k - 1 bytes before it, held as a number with the last
byte lowest. Byte 0 stands before the start of a text and ends it. A model keeps costs for
the grams it knows and, for each context, the cost of falling back to a shorter one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.text import text_slices

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def gram_stream(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The gram that ends at every byte of each text and at its end, and where each text's
    grams begin."""
    sizes = np.diff(offsets)
    padded = np.zeros(len(data) + len(sizes) * length, np.uint8)
    keep = np.ones(len(padded), bool)
    rows = offsets + np.arange(len(offsets))
    begins = offsets[:-1] + length * np.arange(len(sizes))  # each text: length - 1 zeros, its bytes, one zero
    for j in range(length - 1):
        keep[begins + j] = False
    text = keep.copy()
    text[begins + length - 1 + sizes] = False
    padded[text] = data
    grams = padded.astype(np.uint64)
    for j in range(1, length):
        grams[j:] |= padded[:-j].astype(np.uint64) << np.uint64(8 * j)
    return grams[keep], rows


def gram_counts(texts: DataFrame, length: int, fold: np.ndarray) -> DataFrame:
    """``(kind, size, gram, n)``: how often each gram of 1 to ``length`` bytes occurs in the rows
    of each ``kind`` (string) of ``texts`` (``kind``, ``text``). ``fold`` maps bytes first; it must
    map nothing to 0. Every text counts in full."""
    schema = pa.schema([("kind", pa.string()), ("gram", pa.int64()), ("n", pa.int64())])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

        def merge(kind: str) -> None:
            grams, counts = (np.concatenate(x) for x in zip(*held[kind]))
            order = np.argsort(grams)
            grams, counts = grams[order], counts[order]
            first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
            held[kind] = [(grams[first], np.add.reduceat(counts, first))]

        for batch in batches:
            kinds = batch.column(0).dictionary_encode()
            for code, kind in enumerate(kinds.dictionary.to_pylist()):
                chosen = batch.column(1).filter(pa.compute.equal(kinds.indices, code))
                for _, _, data, offsets in text_slices(chosen):
                    grams, counts = np.unique(gram_stream(fold[data], offsets, length)[0], return_counts=True)
                    held.setdefault(kind, []).append((grams, counts))
                    if len(held[kind]) > 8:
                        merge(kind)
        for kind in held:
            merge(kind)
            (grams, counts), = held[kind]
            for i in range(0, len(grams), 100_000):
                part = slice(i, i + 100_000)
                yield pa.record_batch([pa.array([kind] * len(grams[part])), pa.array(grams[part].view(np.int64)), pa.array(counts[part])], schema=schema)

    whole = texts.select("kind", "text").where("kind IS NOT NULL").mapInArrow(counted, "kind string, gram long, n long").groupBy("kind", "gram").agg(F.sum("n").alias("n"))
    sizes = F.explode(F.sequence(F.lit(1), F.lit(length))).alias("size")
    masked = F.expr(f"CASE WHEN size = 8 THEN gram ELSE gram & (shiftleft(1L, 8 * size) - 1) END")
    return whole.select("kind", "gram", "n", sizes).groupBy("kind", "size", masked.alias("gram")).agg(F.sum("n").alias("n"))


class GramTable:
    """Finds grams among known ones: an open hash table, probed for all of them at once."""

    def __init__(self, grams: np.ndarray):
        bits = max(4, int(2 * len(grams)).bit_length())
        self.shift, self.last = np.uint64(64 - bits), np.int64((1 << bits) - 1)
        self.slots = np.full(1 << bits, -1, np.int32)
        self.grams = np.append(grams.astype(np.uint64), np.uint64(0))
        left = np.arange(len(grams), dtype=np.int32)
        at = (self.grams[left] * MULTIPLIER >> self.shift).astype(np.int64)
        while len(left):
            free = self.slots[at] < 0
            self.slots[at[free]] = left[free]
            out = self.slots[at] != left
            left, at = left[out], (at[out] + 1) & self.last

    def find(self, grams: np.ndarray) -> np.ndarray:
        """The index of each gram, -1 if it isn't known."""
        at = (grams * MULTIPLIER >> self.shift).astype(np.int64)
        out = self.slots[at]
        miss = np.flatnonzero((out >= 0) & (self.grams[out] != grams))
        while len(miss):
            at[miss] = (at[miss] + 1) & self.last
            out[miss] = self.slots[at[miss]]
            miss = miss[(out[miss] >= 0) & (self.grams[out[miss]] != grams[miss])]
        return out


def uses_beyond(contexts: np.ndarray, total: np.ndarray, grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How much oftener each context occurs (as one of ``grams``) than ``total``, the number of its
    continuations that were kept."""
    at = GramTable(grams).find(contexts)
    return np.where(at[:, None] < 0, 0, np.maximum(0, np.concatenate([counts, counts[:1] * 0])[at] - total))


class BackoffModel:
    """Costs of grams under one or more models (columns). For each length there are the costs
    of the last byte of known grams, and those of leaving a known context for the next shorter
    one. ``floor`` is the cost of a byte that no table knows."""

    def __init__(self, floor: float, models: int):
        self.floor, self.models = floor, models
        self.levels: list[tuple[GramTable, np.ndarray, GramTable, np.ndarray]] = []

    def add(self, grams: np.ndarray, costs: np.ndarray, contexts: np.ndarray, falls: np.ndarray) -> None:
        """The next length: a row of costs for each gram, and of falls for each context. Each gets
        a last row of zeros, which index -1 finds for what isn't known."""
        padded = [np.concatenate([x, np.zeros((1, self.models))]).astype(np.float32) for x in (costs, falls)]
        self.levels.append((GramTable(grams), padded[0], GramTable(contexts), padded[1]))

    def cost(self, grams: np.ndarray, size: int | None = None) -> np.ndarray:
        """The cost of the last byte of each gram, from the longest context that has it."""
        size = len(self.levels) if size is None else size
        if not size:
            return np.full((len(grams), self.models), self.floor, np.float32)
        if size < 8:
            grams = grams & np.uint64((1 << 8 * size) - 1)
        table, costs, contexts, falls = self.levels[size - 1]
        found = table.find(grams)
        out = costs[found]
        miss = np.flatnonzero(found < 0)
        if len(miss):
            out[miss] = self.cost(grams[miss], size - 1) + falls[contexts.find(grams[miss] >> np.uint64(8))]
        return out
