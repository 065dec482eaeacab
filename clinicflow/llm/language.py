"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts of up to three bytes with frozen counts. A byte
seen after the longest context costs its share there; one not seen costs an escape and is
looked for after the next shorter context. The language with the shortest exact code
length for the whole text wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.bytegrams import BackoffModel, gram_counts, gram_stream, uses_beyond
from clinicflow.llm.text import text_slices

LENGTH = 4
#: A gram is kept if it makes up this share of its language's bytes, so that a language never
#: has more than ``LENGTH / LEAST_SHARE`` of them, however large the corpus is.
LEAST_SHARE = 5e-6
UNKNOWN = "und"
#: Letters of any script stay; all other ASCII bytes become a space.
FOLD = np.where((np.arange(256) >= 97) & (np.arange(256) <= 122) | (np.arange(256) >= 128), np.arange(256), 32).astype(np.uint8)


class LanguageTrees:
    """The context trees of all languages, with code lengths in bits."""

    def __init__(self, languages: list[str], grams: list[tuple[np.ndarray, np.ndarray]]):
        """``grams``: for each length from 1 on, the known grams and their counts, a column for
        each language."""
        self.languages = languages
        self.model = BackoffModel(8.0, len(languages))
        with np.errstate(divide="ignore", invalid="ignore"):
            for size, (known, counts) in enumerate(grams, 1):
                contexts, inverse = np.unique(known >> np.uint64(8), return_inverse=True)
                total, kinds = np.zeros((len(contexts), len(languages))), np.zeros((len(contexts), len(languages)))
                np.add.at(total, inverse, counts)
                np.add.at(kinds, inverse, counts > 0)
                # What was seen after a context, but too rarely to be kept, is left to the escape.
                rare = uses_beyond(contexts, total, *grams[size - 2]) if size > 1 else 0
                whole = total + rare + kinds
                escape = np.where(whole > 0, -np.log2((kinds + rare) / whole), 0)
                seen = -np.log2(counts / whole[inverse])
                costs = np.where(counts > 0, seen, escape[inverse] + self.model.cost(known, size - 1))
                self.model.add(known, costs, contexts, escape)

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits of each text (rows) in each language (columns)."""
        grams, rows = gram_stream(FOLD[data], offsets, LENGTH)
        costs = self.model.cost(grams)
        return np.add.reduceat(costs, rows[:-1], axis=0, dtype=np.float64)


def train(texts: DataFrame) -> LanguageTrees:
    """Trees from all of ``texts`` (``lang``, ``text``); rows without a language are left out."""
    counts = gram_counts(texts.select(F.col("lang").alias("kind"), F.lower("text").alias("text")), LENGTH, FOLD)
    sizes = counts.where("size = 1").groupBy("kind").agg(F.sum("n").alias("bytes"))
    kept = counts.join(F.broadcast(sizes), "kind").where(F.col("n") >= F.col("bytes") * LEAST_SHARE)
    rows = kept.select("kind", "size", "gram", "n").toArrow()
    kinds, sizes, counted, n = (rows.column(c).to_numpy() for c in ("kind", "size", "gram", "n"))
    languages = sorted(set(kinds))
    column = np.array([languages.index(x) for x in kinds], np.int64)
    grams = []
    for size in range(1, LENGTH + 1):
        part = sizes == size
        known, place = np.unique(counted[part].view(np.uint64), return_inverse=True)
        table = np.zeros((len(known), len(languages)))
        table[place, column[part]] = n[part]
        grams.append((known, table))
    return LanguageTrees(languages, grams)


def identified(docs: DataFrame, trees: LanguageTrees) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row of ``docs`` (``doc_id``, ``text``; other
    columns are ignored). The score is the language's probability, all learned ones being equally
    likely beforehand. Texts without a letter, null and empty ones among them, are ``und`` with
    score 0; so is everything if no language was learned. Equal code lengths go to the first
    language in the alphabet."""
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        names = np.array([*trees.languages, UNKNOWN], object)
        for batch in batches:
            lettered = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            for first, end, data, offsets in text_slices(batch.column(1)):
                best, score = np.full(end - first, -1), np.zeros(end - first)
                if trees.languages:
                    bits = trees.code_lengths(data, offsets)
                    best = bits.argmin(1)
                    score = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
                has = lettered[first:end]
                yield pa.record_batch([batch.column(0).slice(first, end - first), pa.array(names[np.where(has, best, -1)], pa.string()), pa.array(np.where(has, score, 0.0))], schema=schema)

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower("text").alias("text"), letters.alias("lettered")).mapInArrow(judged, "doc_id long, lang_pred string, score double")
