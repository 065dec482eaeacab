"""Language-model scores from a probabilistic suffix tree over bytes.

Contexts are the last bytes before a symbol, of variable length. A longer context stays in
the tree only if its next-symbol distribution diverges from that of its shorter suffix by
more bits, over all its uses, than its counts take to store. Each distribution is smoothed
with that of the suffix, and a symbol is scored in the longest context the tree has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.bytegrams import BackoffModel, GramTable, gram_counts, gram_stream, uses_beyond
from clinicflow.llm.storage import stored
from clinicflow.llm.text import IS_SPACE, LOWER, row_sums, span_hashes, text_slices, word_spans

#: The longest context has one byte less.
LENGTH = 6
#: A gram is kept if it makes up this share of all bytes; so many different ones at most fit.
LEAST_SHARE = 1e-7
#: Bits that one count of a context takes to store.
COUNT_BITS = 4
#: Taken off each count for symbols that a context has not met yet.
DISCOUNT = 0.75
#: Letters in lower case, white space as spaces; byte 0 is the model's own mark.
FOLD = np.where(IS_SPACE | (np.arange(256) == 0), 32, LOWER).astype(np.uint8)
#: Words with this share of all tokens are looked up where the text is; others are joined.
FREQUENT_SHARE = 1e-6
END = 0


def suffix_tree(grams: list[tuple[np.ndarray, np.ndarray]]) -> BackoffModel:
    """The tree as costs in log10. ``grams``: for each length from 1 on, the grams and counts."""
    model, levels, smoothed = BackoffModel(-np.log10(256), 1), [], None
    for known, counts in grams:
        contexts, inverse = np.unique(known >> np.uint64(8), return_inverse=True)
        total, seen = np.bincount(inverse, counts, len(contexts)), np.bincount(inverse, minlength=len(contexts)).astype(float)
        # What was seen after a context, but too rarely to be kept, goes to the shorter one.
        rare = uses_beyond(contexts, total[:, None], levels[-1][0], levels[-1][1][:, None])[:, 0] if levels else np.zeros(1)
        levels.append((known, counts, contexts, inverse, total + rare, DISCOUNT * seen + rare, seen))
    keep, needed = [None] * len(levels), np.zeros(0, np.uint64)
    for size in range(len(levels), 0, -1):
        known, counts, contexts, inverse, total, left, seen = levels[size - 1]
        keep[size - 1] = np.isin(contexts, needed)
        if size > 1:
            shorter = levels[size - 2]
            at = GramTable(shorter[0]).find(known & np.uint64((1 << 8 * (size - 1)) - 1))
            below = shorter[1][at] / shorter[4][shorter[3][at]]
            saved = np.bincount(inverse, counts * np.log2(counts / total[inverse] / np.where(at < 0, 1, below)), len(contexts))
            keep[size - 1] |= saved >= COUNT_BITS * seen
            # What a longer context falls back to stays, too.
            needed = np.unique(contexts[keep[size - 1]] & np.uint64((1 << 8 * (size - 2)) - 1))
        else:
            keep[0][:] = True
    for size, (known, counts, contexts, inverse, total, left, seen) in enumerate(levels, 1):
        stays = keep[size - 1][inverse]
        smoothed = 10.0 ** model.cost(known, size - 1)[:, 0].astype(np.float64)
        chance = (counts - DISCOUNT + left[inverse] * smoothed) / total[inverse]
        fall = np.log10(left / total)
        model.add(known[stays], np.log10(chance[stays])[:, None], contexts[keep[size - 1]], fall[keep[size - 1]][:, None])
    return model


def train(texts: DataFrame) -> BackoffModel:
    """The tree of all of ``texts`` (``text``), counted over every byte."""
    counts = stored(gram_counts(texts.select(F.lit("").alias("kind"), F.coalesce("text", F.lit("")).alias("text")), LENGTH, FOLD), "grams")
    size = counts.where("size = 1").agg(F.sum("n")).first()[0] or 0
    rows = counts.where(F.col("n") >= size * LEAST_SHARE).select("size", "gram", "n").toArrow()
    sizes, grams, n = (rows.column(c).to_numpy() for c in ("size", "gram", "n"))
    return suffix_tree([(grams[sizes == k].view(np.uint64), n[sizes == k].astype(np.float64)) for k in range(1, LENGTH + 1)])


def word_counts(texts: DataFrame) -> DataFrame:
    """``(word, n)``: the hash of each word (A to Z in lower case) and how often it occurs; ``END``
    stands for the end of a text."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(0)):
                words, n = np.unique(span_hashes(LOWER[data], *word_spans(data, offsets)[:2]), return_counts=True)
                words, n = np.append(words.view(np.int64), END), np.append(n, end - first)
                yield pa.record_batch([pa.array(words), pa.array(n.astype(np.int64))], names=["word", "n"])

    return texts.select("text").mapInArrow(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def scored(docs: DataFrame, training: DataFrame) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``; other columns are ignored): ``doc_id``,
    ``n_tokens`` (its words and its end), ``n_known`` (those that occur in ``training``),
    ``train_tokens``, ``base_score`` (log10 probability by single words, one added to each count)
    and ``score`` (log10 probability by the suffix tree).

    Null texts are empty: they have one token, the end. Repeated rows each get a row. Without
    training texts nothing is known and all bytes are equally likely.

    Words with a large share of all tokens are few, whatever the size of the corpus, so they are
    looked up in place; only the others are joined with their counts."""
    spark = docs.sparkSession
    model = train(training)
    counts = stored(word_counts(training), "words")
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = counts.where(F.col("n") >= max(1, total * FREQUENT_SHARE)).toArrow()
    shared = spark.sparkContext.broadcast((model, GramTable(frequent["word"].to_numpy().view(np.uint64)), np.append(frequent["n"].to_numpy().astype(np.float64), 0)))
    schema = pa.schema([("doc_id", pa.int64()), ("row", pa.int64()), ("n_tokens", pa.int64()), ("known", pa.int64()), ("part", pa.float64()), ("score", pa.float64()), ("rare", pa.list_(pa.int64()))])

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, table, often = shared.value
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                starts, ends, rows = word_spans(data, offsets)
                words = np.insert(span_hashes(LOWER[data], starts, ends), rows[1:], np.uint64(END))
                rows = rows + np.arange(len(rows))
                found = table.find(words)
                rare = found < 0
                grams, begins = gram_stream(FOLD[data], offsets, LENGTH)
                rare_rows = np.searchsorted(np.flatnonzero(rare), rows)
                yield pa.record_batch(
                    [
                        batch.column(0).slice(first, end - first),
                        pa.array(np.random.default_rng().integers(1 << 63, size=end - first)),
                        pa.array(np.diff(rows)),
                        pa.array(row_sums(~rare, rows).astype(np.int64)),
                        pa.array(row_sums(np.log10(often[found] + 1), rows)),
                        pa.array(row_sums(model.cost(grams)[:, 0], begins)),
                        pa.ListArray.from_arrays(pa.array(rare_rows, pa.int32()), pa.array(words[rare].view(np.int64))),
                    ],
                    schema=schema,
                )

    fields = "doc_id long, row long, n_tokens long, known long, part double, score double, rare array<long>"
    rows = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(judged, fields), "scores")
    met = rows.select("row", F.explode("rare").alias("word")).join(counts.hint("shuffle_hash"), "word")
    more = met.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("rest"))
    joined = rows.drop("rare").join(more, "row", "left")
    base = F.expr(f"part + coalesce(rest, 0) - n_tokens * log10({total}D + {kinds} + 1)")
    return joined.select("doc_id", "n_tokens", F.expr("known + coalesce(more, 0)").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), "score")
