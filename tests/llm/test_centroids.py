"""Column-sharded clustering against a plain one."""

from __future__ import annotations

import numpy as np
import pytest

from clinicflow.llm import centroids

SCHEMA = "vec_id long, cluster string, vector array<long>"


def plainly_clustered(vectors: np.ndarray, start: np.ndarray, rounds: int):
    middle = start.copy()
    for last in [False] * rounds + [True]:
        apart = np.stack([((vectors - m) ** 2).sum(axis=1) for m in middle], axis=1)
        picks = apart.argmin(axis=1)
        if not last:
            for i in np.unique(picks):
                middle[i] = vectors[picks == i].sum(axis=0) // (picks == i).sum()
    return picks, apart.min(axis=1), middle


@pytest.mark.parametrize("width, blocks, largest", [(10, 4, 50), (3, 8, 5), (1, 1, 2), (64, 4, centroids.LARGEST)])
def test_equals_plain_clustering(spark, monkeypatch, width, blocks, largest):
    monkeypatch.setattr(centroids, "RUN", 37)
    rng = np.random.default_rng(51)
    vectors = rng.integers(-largest, largest + 1, (300, width))
    vectors[200:] = vectors[0]  # a third of all rows are equal
    start = np.concatenate([vectors[:6], vectors[:1], np.full((1, width), largest)])  # a repeated and a far centroid
    rows = [(i if i % 50 else None, "taken", v.tolist()) for i, v in enumerate(vectors)]
    found, middle = centroids.clustered(spark.createDataFrame(rows, SCHEMA), start, rounds=3, blocks=blocks)
    picks, apart, expected = plainly_clustered(vectors, start, 3)
    assert (middle == expected).all()
    order = lambda rows: sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1:]))
    want = [(r[0], int(p), int(d)) for r, p, d in zip(rows, picks, apart)]
    assert order(tuple(r) for r in found.collect()) == order(want)


def test_nothing_to_cluster(spark):
    empty = spark.createDataFrame([], SCHEMA)
    start = np.arange(6).reshape(2, 3)
    found, middle = centroids.clustered(empty, start)
    assert not found.count() and (middle == start).all()
    found, middle = centroids.clustered(empty, np.zeros((0, 3), np.int64))
    assert found.columns == ["vec_id", "cluster", "distance"] and not found.count() and not len(middle)
