"""Text quality by a linear-chain conditional random field over lines.

Every line is good or bad. The field sees the line's own features, those of the lines next
to it, and how labels follow each other. Forward and backward sums give each line's
probability of being good; a document's score is their mean, weighted by line length.
Labels are known for documents only, so in training each line has its document's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.text import IS_SPACE, LOWER, row_sums, span_hashes, text_slices, word_spans

FEATURES = 9
_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _UPPER | (_BYTES >= 97) & (_BYTES <= 122) | (_BYTES >= 128)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_POINT = np.isin(_BYTES, [*b".,;:?'\"-()"])
_KINDS = np.select([_UPPER, _LETTER, _DIGIT, _POINT, IS_SPACE], range(5), 5).astype(np.uint8)


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(features, lengths, rows)``: one line of features for each line of text, its length
    in bytes, and where each row's lines begin. An empty text is one empty line."""
    breaks = np.flatnonzero(data == 10) + 1
    begins = np.sort(np.concatenate([offsets[:-1], breaks]), kind="stable")
    # A break that ends a row opens one more, empty line of it; it sorts before the next row's first.
    per_row = 1 + np.searchsorted(breaks, offsets[1:], "right") - np.searchsorted(breaks, offsets[:-1], "right")
    rows = np.concatenate([[0], np.cumsum(per_row)])
    edges = np.concatenate([begins, [len(data)]])
    lengths = np.diff(edges).astype(np.float64)
    kinds = _KINDS[data]
    share = [row_sums(kinds == k, edges) / np.maximum(lengths, 1) for k in (0, 2, 3, 5)]
    starts, ends, _ = word_spans(data, offsets)
    first = np.searchsorted(starts, edges)
    count = np.diff(first).astype(np.float64)
    hashes = span_hashes(LOWER[data], starts, ends)
    same = np.zeros(len(hashes), bool)
    same[1:] = hashes[1:] == hashes[:-1]
    odd_end = kinds[ends - 1] == 5 if len(ends) else np.zeros(0, bool)
    word = np.maximum(count, 1)
    features = np.stack([np.ones(len(count)), *share, row_sums(same, first) / word, row_sums(odd_end, first) / word, np.minimum(np.log1p(count), 8) / 4, np.minimum(row_sums(ends - starts, first) / word, 40) / 10], 1)
    return features, lengths, rows


def with_neighbours(features: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Each line's features beside those of the line before and after it; 0 past the ends."""
    before, after = np.zeros_like(features), np.zeros_like(features)
    before[1:], after[:-1] = features[:-1], features[1:]
    before[rows[:-1]], after[rows[1:] - 1] = 0, 0
    return np.concatenate([features, before, after], 1)


def marginals(scores: np.ndarray, follow: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all rows at once: each line's probability of being good, and each
    row's expected number of label pairs ``[row, before, after]``.

    ``scores`` is how much better good fits each line than bad, ``follow`` the 2 x 2 scores of
    neighbouring labels."""
    count = np.diff(rows)
    order = np.argsort(-count, kind="stable")
    begin, size = rows[:-1][order], count[order]
    local = np.stack([np.zeros_like(scores), scores], 1)
    local = np.exp(local - local.max(1, keepdims=True))
    pair = np.exp(follow - follow.max())
    forward, backward = np.empty_like(local), np.ones_like(local)
    longest = int(size[0]) if len(size) else 0
    live = np.searchsorted(-size, -np.arange(longest), "left")  # rows with more than t lines
    for t in range(longest):
        at = begin[: live[t]] + t
        now = local[at] if t == 0 else (forward[at - 1] @ pair) * local[at]
        forward[at] = now / now.sum(1, keepdims=True)
    for t in range(longest - 2, -1, -1):
        at = begin[: live[t + 1]] + t
        now = (backward[at + 1] * local[at + 1]) @ pair.T
        backward[at] = now / now.sum(1, keepdims=True)
    both = forward * backward
    good = both[:, 1] / both.sum(1)
    inner = np.ones(len(scores), bool)
    inner[rows[:-1]] = False
    at = np.flatnonzero(inner)
    joint = forward[at - 1][:, :, None] * pair * (backward[at] * local[at])[:, None, :]
    return good, (joint / joint.sum((1, 2), keepdims=True)).sum(0)


class LineField:
    """The trained field: weights of the features, and scores of neighbouring labels."""

    def __init__(self, weights: np.ndarray, follow: np.ndarray):
        self.weights, self.follow = weights, follow

    @classmethod
    def fit(cls, documents: list[tuple[np.ndarray, int]], steps: int = 500, rate: float = 0.1, penalty: float = 1e-4) -> "LineField":
        """Maximum likelihood by Adam. ``documents``: line features and the label, 0 or 1. If
        a label is missing, every line is as likely good as bad."""
        width = 3 * FEATURES
        field = cls(np.zeros(width), np.zeros((2, 2)))
        if len({y for _, y in documents}) < 2:
            return field
        rows = np.concatenate([[0], np.cumsum([len(x) for x, _ in documents])])
        x = with_neighbours(np.concatenate([x for x, _ in documents]), rows)
        y = np.array([y for _, y in documents])
        # Every document weighs the same, however many lines it has.
        line_y, weight = np.repeat(y, np.diff(rows)), np.repeat(1 / len(y) / np.diff(rows), np.diff(rows))
        pairs = np.zeros((2, 2))
        for k in (0, 1):
            pairs[k, k] = (np.diff(rows)[y == k] - 1).sum()
        point, mean, square = np.zeros(width + 4), 0.0, 0.0
        for step in range(1, steps + 1):
            good, expected = marginals(x @ point[:width], point[width:].reshape(2, 2), rows)
            slope = np.concatenate([x.T @ (weight * (line_y - good)), ((pairs - expected) / max(1, pairs.sum())).ravel()]) - penalty * point
            mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
            point = point + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        return cls(point[:width], point[width:].reshape(2, 2))

    def scores(self, features: np.ndarray, lengths: np.ndarray, rows: np.ndarray) -> np.ndarray:
        good, _ = marginals(with_neighbours(features, rows) @ self.weights, self.follow, rows)
        weight = lengths + 1
        return np.clip(row_sums(good * weight, rows) / row_sums(weight, rows), 0, 1)


def train(docs: DataFrame, labels: DataFrame, documents: int = 6_000, lines: int = 200) -> LineField:
    """Fits the field to at most ``documents`` texts of ``docs`` (``doc_id``, ``text``) that
    ``labels`` (``doc_id``, ``label``) marks 0 or 1: chosen by the hash of their id. Texts of more than ``lines`` lines give ten stretches from
    all over the text. Other labels, and labels without a document, are not used."""
    schema = pa.schema([("label", pa.int32()), ("features", pa.list_(pa.float64()))])

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, out = batch.column(0), []
            for first, _, data, offsets in text_slices(batch.column(1)):
                found, _, rows = line_features(data, offsets)
                for i, (a, b) in enumerate(zip(rows[:-1], rows[1:])):
                    keep = found[a:b] if b - a <= lines else np.concatenate([found[s : s + lines // 10] for s in np.linspace(a, b - lines // 10, 10).astype(int)])
                    out.append((labels[first + i].as_py(), keep.ravel()))
            yield pa.record_batch([pa.array([x for x, _ in out], pa.int32()), pa.array([x for _, x in out], pa.list_(pa.float64()))], schema=schema)

    known = labels.select(F.col("doc_id").alias("labelled_id"), F.col("label").cast("int").alias("label"))
    chosen = known.where("label IN (0, 1)").orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(documents)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), F.expr("doc_id = labelled_id"))
    found = texts.select("label", "text").limit(documents).mapInArrow(features, "label int, features array<double>").collect()
    return LineField.fit([(np.array(x["features"]).reshape(-1, FEATURES), x["label"]) for x in found])


def quality_scores(docs: DataFrame, field: LineField, keep: float = 0.7) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``keep`` on) for
    every row of ``docs`` (``doc_id``, ``text``; other columns are ignored). Null and empty texts
    are one empty line and get its score; repeated rows get the same one each."""
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64()), ("predicted", pa.int32())])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                score = field.scores(*line_features(data, offsets))
                yield pa.record_batch([batch.column(0).slice(first, end - first), pa.array(score), pa.array((score >= keep).astype(np.int32))], schema=schema)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scored, "doc_id long, score double, predicted int")


def without_bad_documents(docs: DataFrame, field: LineField, keep: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose ``text`` scores ``keep`` or more, with all their columns. They
    are judged where they lie, without a shuffle."""
    place = docs.columns.index("text")

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [field.scores(*line_features(data, offsets)) for _, _, data, offsets in text_slices(batch.column(place))]
            if scores:
                yield batch.filter(pa.array(np.concatenate(scores) >= keep))

    return docs.mapInArrow(good, docs.schema)
