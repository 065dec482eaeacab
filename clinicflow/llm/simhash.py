"""SimHash near-duplicates, found with BK-trees.

Texts become 64-bit fingerprints of their word shingles; fingerprints that differ in few
bits are linked, and linked documents form groups. Equal fingerprints are reduced to one
before the search. Two fingerprints within the radius agree in at least one of
``radius + 1`` bit blocks, so each is put into one shard per block and every shard is
searched with a BK-tree: children are keyed by their Hamming distance to the parent, and a
search follows only the edges whose key is within the radius of the distance just
measured. Trees stay with their shard: fingerprints grow with the corpus, so they are
never broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.components import connected_components
from clinicflow.llm.storage import free_name, stored
from clinicflow.llm.text import LOWER, text_slices, word_spans

#: For each byte, its eight bits as the eight bytes of a word, to count 255 hashes at once.
SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]
#: Fingerprints that one tree holds on average, and at most in one task.
TREE_SIZE, TILE_SIZE = 2_000, 20_000


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 (seed 42) of the shingles of ``length`` words, joined by one space, and where
    each row's hashes begin. A row with fewer words has one shingle of all its words."""
    starts, ends, rows = word_spans(data, offsets)
    sizes = ends - starts
    begins = np.cumsum(sizes + 1) - sizes - 1  # of each word when joined by single spaces
    joined = np.full(int(sizes.sum() + len(sizes)), 32, np.uint8)
    keep = np.zeros(len(data) + 1, np.int8)
    np.add.at(keep, starts, 1)
    np.add.at(keep, ends, -1)
    kept = np.cumsum(keep[:-1], dtype=np.int8).astype(bool)
    filled = np.ones(len(joined), bool)
    filled[begins + sizes] = False
    joined[filled] = LOWER[data[kept]]
    text, stops = joined.tobytes(), begins + sizes
    count = np.diff(rows)
    shingles = np.where(count > 0, np.maximum(1, count - length + 1), 0)
    to = np.concatenate([[0], np.cumsum(shingles)])
    first = np.arange(to[-1]) - np.repeat(to[:-1] - rows[:-1], shingles)
    last = np.minimum(first + length, np.repeat(rows[1:], shingles)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = [digest(text[a:b], 42) for a, b in zip(begins[first].tolist(), stops[last].tolist())]
    return np.array(hashes, np.uint64), to


def fingerprints(hashes: np.ndarray, to: np.ndarray) -> np.ndarray:
    """For each row, the bits that are set in over half of its hashes."""
    count = np.diff(to)
    out = np.zeros(len(count), np.uint64)
    full = np.flatnonzero(count)
    if len(full):
        pieces = -(-count[full] // 255)
        piece_row = np.repeat(np.arange(len(full)), pieces)
        piece = np.arange(len(piece_row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        lanes = SPREAD[hashes.view(np.uint8).reshape(-1, 8)]
        part = np.add.reduceat(lanes, to[full][piece_row] + 255 * piece, axis=0).view(np.uint8).reshape(-1, 64)
        bits = np.add.reduceat(part.astype(np.int64), np.cumsum(pieces) - pieces, axis=0)
        out[full] = np.packbits(2 * bits > count[full][:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]
    return out


def with_fingerprint(docs: DataFrame, length: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long, the 64 bits as a signed number) of every row.
    Null texts and texts without words get 0."""
    schema = pa.schema([("doc_id", pa.int64()), ("fingerprint", pa.int64())])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                bits = fingerprints(*shingle_hashes(data, offsets, length)).view(np.int64)
                yield pa.record_batch([batch.column(0).slice(first, end - first), pa.array(bits)], schema=schema)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(hashed, "doc_id long, fingerprint long")


class BKTree:
    """A Burkhard-Keller tree over distinct 64-bit numbers, built level by level: the first
    of each group becomes a node, the others go on to its child for their distance."""

    def __init__(self, values: np.ndarray):
        self.values = values
        n = len(values)
        self.parent_key = np.full(n, -1, np.int64)  # parent * 65 + distance to it
        rest, group = np.arange(1, n), np.zeros(max(0, n - 1), np.int64)
        while len(rest):
            key = group * 65 + np.bitwise_count(values[rest] ^ values[group])
            order = np.argsort(key, kind="stable")
            rest, key = rest[order], key[order]
            first = np.concatenate([[True], key[1:] != key[:-1]])
            self.parent_key[rest[first]] = key[first]
            node = rest[first][np.cumsum(first) - 1]
            rest, group = rest[~first], node[~first]
        self.children = np.argsort(self.parent_key, kind="stable")
        self.keys = self.parent_key[self.children]

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """All pairs ``(index of query, index of value)`` at most ``radius`` apart."""
        query, node = np.arange(len(queries)), np.zeros(len(queries), np.int64)
        found = []
        while len(query):
            apart = np.bitwise_count(queries[query] ^ self.values[node]).astype(np.int64)
            near = apart <= radius
            found.append((query[near], node[near]))
            low = np.searchsorted(self.keys, node * 65 + np.maximum(apart - radius, 0))
            times = np.searchsorted(self.keys, node * 65 + np.minimum(apart + radius, 64), "right") - low
            query = np.repeat(query, times)
            node = self.children[np.repeat(low - np.cumsum(times) + times, times) + np.arange(len(query))]
        return tuple(np.concatenate(x) for x in zip(*found))


def merged(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the groups of ``a[i]`` and ``b[i]``; a label is the smallest member."""
    while True:
        x, y = label[a], label[b]
        differ = x != y
        if not differ.any():
            return label
        a, b, x, y = a[differ], b[differ], x[differ], y[differ]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label != (up := label[label])).any():
            label = up


def shard_links(values: np.ndarray, radius: int, step: int = 512) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever lies within the radius, at most one for each value: a
    large group of close values gives a star, not all its pairs."""
    values = np.unique(values)
    tree, label = BKTree(values), np.arange(len(values))
    for i in range(0, len(values), step):
        query, node = tree.within(values[i : i + step], radius)
        label = merged(label, query + i, node)
    linked = np.flatnonzero(label != np.arange(len(values)))
    return values[linked], values[label[linked]]


def fingerprint_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """``(a, b)``: links between distinct fingerprints that connect exactly those within
    ``radius`` bits of each other, directly or over others."""
    blocks = radius + 1
    width = 64 // blocks
    size = prints.count()
    bits = min(width, max(0, math.ceil(math.log2(max(1, size / TREE_SIZE)))))
    shards = prints.select("fingerprint", F.explode(F.array(*[F.struct(F.lit(i).alias("block"), F.expr(f"shiftrightunsigned(fingerprint, {i * width}) & {(1 << bits) - 1}L").alias("value")) for i in range(blocks)])).alias("s")).select("fingerprint", "s.*")
    # A shard above TILE_SIZE is cut into parts, and each pair of parts becomes a task of its own.
    large = shards.groupBy("block", "value").count().where(F.col("count") > TILE_SIZE).select("block", "value", F.ceil(F.col("count") / (TILE_SIZE // 2)).cast("int").alias("parts"))
    tiles = (
        shards.join(large, ["block", "value"], "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("part", F.expr("pmod(xxhash64(fingerprint), parts)"))
        .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
        .select("block", "value", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "fingerprint")
    )

    def linked(table: pa.Table) -> pa.Table:
        values = table.column("fingerprint").to_numpy().view(np.uint64)
        a, b = shard_links(values, radius)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return tiles.groupBy("block", "value", "low", "high").applyInArrow(linked, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, length: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest ``doc_id`` that
    can be reached over links, for every row of ``docs`` (``doc_id``, ``text``; other columns
    are ignored).

    Repeated rows and equal texts share a group; texts without words, null among them, have
    fingerprint 0 and link like any other. A null ``doc_id`` keeps its row and never names a
    group unless no member has an id."""
    prints = stored(with_fingerprint(docs, length), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = connected_components(fingerprint_links(distinct, radius))
    named = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    ids = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return prints.join(named.join(ids, "component").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, length: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with only the first document (smallest ``doc_id``) of each group; repeated
    rows of that id stay as they are, and so do rows without an id."""
    name = free_name(docs, "extra_id")
    extra = near_duplicates(docs, length, radius).where("doc_id <> component_id").select(F.col("doc_id").alias(name)).distinct()
    return docs.join(extra, F.col(name) == docs["doc_id"], "left_anti")
