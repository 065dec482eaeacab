"""Groups spelling variants: words one edit apart, the rare one pointing to the frequent one.

Words become vectors of letter counts. One inserted or deleted letter changes one count by one, and a
replaced letter one count up and one down, so near words lie in a small box around each other. K-d trees
over these vectors, one set for each word length, are searched for the word's own length and the two
beside it; what lies in the box is compared letter by letter.

A length with more words than one tree should hold is divided by the upper levels of a k-d tree of its
own, fitted on a sample. A word is stored in one of the resulting cells and searched for in every cell that
its box reaches, which is few of them, so no cell is compared with all words and none is left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.storage import stored

#: Runs of Latin letters, accented ones among them.
LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Counters of a vector; the letters a to z have one each, others share them.
COUNTERS = 32
#: Words in a tree on average, words in a leaf, and words of a length that its cells are fitted on.
TREE_WORDS, LEAF_WORDS, SAMPLE_WORDS = 5_000, 16, 50_000


def codes(words: list[str], length: int) -> np.ndarray:
    """The code points of words of one length, one row each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), length)


def letter_counts(points: np.ndarray) -> np.ndarray:
    """A vector for each word. Counts stop at 255, which keeps near words near."""
    row = np.repeat(np.arange(len(points)) * COUNTERS, points.shape[1])
    counts = np.bincount(row + points.ravel() % COUNTERS, minlength=len(points) * COUNTERS)
    return np.minimum(counts, 255).astype(np.uint8).reshape(-1, COUNTERS)


class LetterTree:
    """A k-d tree over letter counts. Each node halves its words as evenly as one letter can; leaves are
    numbered from 0."""

    def __init__(self, vectors: np.ndarray, leaf_size: int):
        self.letter, self.cut, self.child, self.leaves = [], [], [], []
        todo = [(np.arange(len(vectors)), None)]
        while todo:
            rows, place = todo.pop()
            node = len(self.letter)
            if place:
                self.child[place[0]][place[1]] = node
            letter, cut = self._split(vectors[rows]) if len(rows) > leaf_size else (-1, 0)
            self.letter.append(letter)
            self.cut.append(cut)
            self.child.append([len(self.leaves), 0] if letter < 0 else [0, 0])
            if letter < 0:
                self.leaves.append(rows)
            else:
                low = vectors[rows, letter] <= cut
                todo += [(rows[low], (node, 0)), (rows[~low], (node, 1))]
        self.letter, self.cut, self.child = np.array(self.letter), np.array(self.cut), np.array(self.child)

    @staticmethod
    def _split(vectors: np.ndarray) -> tuple[int, int]:
        cuts = np.floor(vectors.mean(axis=0)).astype(np.int64)
        low = (vectors <= cuts).sum(axis=0)
        letter = int(np.abs(2 * low - len(vectors)).argmin())
        return (letter, int(cuts[letter])) if 0 < low[letter] < len(vectors) else (-1, 0)

    def reached(self, vectors: np.ndarray, removed: int, added: int) -> tuple[np.ndarray, np.ndarray]:
        """``(index of vector, leaf)``: all leaves that may hold a vector with at most ``removed`` (0 or 1)
        letters fewer and ``added`` (0 or 1) others more."""
        row, node = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
        # The letter already taken away or put in on the way to the node; -1 while none is, -2 if none may be.
        minus, plus = np.full(len(row), removed - 2), np.full(len(row), added - 2)
        rows, leaves = [], []
        while len(row):
            letter, cut = self.letter[node], self.cut[node]
            ends = letter < 0
            rows.append(row[ends])
            leaves.append(self.child[node[ends], 0])
            row, node, minus, plus, letter, cut = (a[~ends] for a in (row, node, minus, plus, letter, cut))
            count = vectors[row, letter].astype(np.int64) - (minus == letter) + (plus == letter)
            right = (count > cut).astype(np.int64)
            fewer, more = (count == cut + 1) & (minus == -1), (count == cut) & (plus == -1)
            other = fewer | more
            children = self.child[node]
            node = np.concatenate([children[np.arange(len(row)), right], children[other, 1 - right[other]]])
            minus = np.concatenate([minus, np.where(fewer, letter, minus)[other]])
            plus = np.concatenate([plus, np.where(more, letter, plus)[other]])
            row = np.concatenate([row, row[other]])
        return np.concatenate(rows), np.concatenate(leaves)


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows differ by exactly one inserted, deleted or replaced letter."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    short, long = (a, b) if a.shape[1] < b.shape[1] else (b, a)
    size = short.shape[1]
    before = np.c_[short == long[:, :-1], np.zeros(len(a), bool)].argmin(axis=1)
    after = np.c_[(short == long[:, 1:])[:, ::-1], np.zeros(len(a), bool)].argmin(axis=1)
    return before + after >= size


def near_words(home: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs ``(index in asked, index in home)`` of words one edit apart (code points)."""
    tree = LetterTree(letter_counts(home), LEAF_WORDS)
    longer = asked.shape[1] - home.shape[1]
    row, leaf = tree.reached(letter_counts(asked), int(longer >= 0), int(longer <= 0))
    sizes = np.array([len(words) for words in tree.leaves])
    starts, words = np.cumsum(sizes) - sizes, np.concatenate(tree.leaves)
    pairs, step = [], max(1, (1 << 22) // (max(1, int(sizes.max(initial=1))) * asked.shape[1]))
    for i in range(0, len(row), step):
        r, f = row[i : i + step], leaf[i : i + step]
        times = sizes[f]
        a = np.repeat(r, times)
        b = words[np.repeat(starts[f] - np.cumsum(times) + times, times) + np.arange(len(a))]
        near = one_edit(asked[a], home[b])
        pairs.append((a[near], b[near]))
    return tuple(np.concatenate(x) for x in zip(*pairs)) if pairs else (row[:0], row[:0])


def fitted_cells(words: DataFrame) -> dict[int, LetterTree]:
    """For each length with many words, the tree whose leaves are its cells."""
    sizes = dict(words.groupBy(F.length("word").alias("length")).count().where(F.col("count") > TREE_WORDS).collect())
    share = F.lit(0.0)
    for length, count in sizes.items():
        share = F.when(F.length("word") == length, SAMPLE_WORDS / count).otherwise(share)
    sample = {length: [] for length in sizes}
    if sizes:
        for (word,) in words.where(F.xxhash64("word") / 2.0**64 + 0.5 < share).select("word").collect():
            sample[len(word)].append(word)
    return {length: LetterTree(letter_counts(codes(found, length)), max(1, len(found) * TREE_WORDS // sizes[length])) for length, found in sample.items()}


def nearest_forms(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and ``best`` (``form_n``, ``form``) for each of ``words`` (``word``, ``n``;
    distinct) that has a near word: how many there are, and the most frequent, the first in code-point
    order among equals."""
    cells = fitted_cells(words)

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, n = batch.column(0).to_pylist(), batch.column(1).to_numpy()
            lengths = np.array([len(w) for w in word], np.int64)
            for length in np.unique(lengths).tolist():
                own = np.flatnonzero(lengths == length)
                vectors = letter_counts(codes([word[i] for i in own], length))
                for target in (length - 1, length, length + 1):
                    row = np.arange(len(own))
                    cell = home = np.zeros(len(own), np.int64)
                    if target in cells:
                        row, cell = cells[target].reached(vectors, int(length >= target), int(length <= target))
                        home = cells[target].reached(vectors, 0, 0)
                        home = home[1][np.argsort(home[0])]
                    at_home = (cell == home[row]) & (target == length)
                    yield pa.record_batch([pa.array([target] * len(row), pa.int32()), pa.array(cell, pa.int32()), pa.array(at_home), pa.array([word[i] for i in own[row]], pa.string()), pa.array(n[own[row]])], ["length", "cell", "home", "word", "n"])

    def searched(table: pa.Table) -> pa.Table:
        table = table.sort_by("word")
        word, n, home = table.column("word").to_pylist(), table.column("n").to_numpy(), np.flatnonzero(table.column("home"))
        lengths = np.array([len(w) for w in word])
        found = []
        for length in np.unique(lengths).tolist() if len(home) else []:
            own = np.flatnonzero(lengths == length)
            a, b = near_words(codes([word[i] for i in home], len(word[home[0]])), codes([word[i] for i in own], length))
            found.append((own[a], home[b]))
        a, b = (np.concatenate(x) for x in zip(*found)) if found else (home[:0], home[:0])
        order = np.lexsort([b, -n[b], a])
        a, b = a[order], b[order]
        asked, first, count = np.unique(a, return_index=True, return_counts=True)
        best = b[first]
        return pa.table({"word": pa.array([word[i] for i in asked], pa.string()), "n_near": pa.array(count, pa.int64()), "form": pa.array([word[i] for i in best], pa.string()), "form_n": pa.array(n[best], pa.int64())})

    rows = words.select("word", F.col("n").cast("long").alias("n")).mapInArrow(sent, "length int, cell int, home boolean, word string, n long")
    near = rows.groupBy("length", "cell").applyInArrow(searched, "word string, n_near long, form string, form_n long")
    return near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("order"), "form", "form_n")).alias("best"))


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every run of letters, A to Z in lower case; repeats are kept. Null and
    empty texts have none."""
    return docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word")).withColumn("word", F.translate("word", UPPER, LOWER))


def spelling_variants(words: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for every distinct word of at least
    ``min_length`` letters that occurs at least ``min_count`` times in ``words`` (``word``, one row for each
    occurrence; other columns are ignored, null is no word).

    Words are near if one letter is inserted, deleted or replaced. ``form`` is the most frequent near
    word, if it occurs ``ratio`` times as often or more, else null; ``root`` is where following the forms
    ends, the word itself if it has none."""
    counts = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)
    counts = stored(counts, "words")
    best, known = F.col("best"), F.col("best.form_n") >= ratio * F.col("n")
    rows = counts.join(nearest_forms(counts), "word", "left").select("word", F.when(known, best["form"]).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(known, best["form_n"]).alias("form_n"))
    rows = stored(rows, "forms")
    # Each form is at least `ratio` times as frequent, which bounds the chains; every step doubles what is followed.
    most = rows.agg(F.max("n")).first()[0] or 1
    roots = rows.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1.0, math.log(most, ratio)))) if most > 1 else 0):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
