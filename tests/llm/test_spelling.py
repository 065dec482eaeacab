"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from clinicflow.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_variants(words: list[str | None], min_length: int, min_count: int, ratio: int) -> set[tuple]:
    n = {w: c for w, c in Counter(w for w in words if w and len(w) >= min_length).items() if c >= min_count}
    near = {w: [v for v in n if one_edit(v, w)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: f for w, f in best.items() if n[f] >= ratio * n[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n[w], len(near[w]), n[form[w]] if w in form else None) for w in n}


def variants(spark, words, **options) -> set[tuple]:
    df = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    return {tuple(row) for row in spelling.spelling_variants(df, **options).collect()}


@pytest.mark.parametrize("tree, leaf, sample", [(5_000, 16, 50_000), (20, 2, 40), (1, 1, 1)])
def test_equals_a_comparison_of_all_pairs(spark, monkeypatch, tree, leaf, sample):
    for name, size in {"TREE_WORDS": tree, "LEAF_WORDS": leaf, "SAMPLE_WORDS": sample}.items():
        monkeypatch.setattr(spelling, name, size)
    rng = random.Random(41)
    # Invented words over few letters, so that many are near each other.
    words = ["".join(rng.choices("abcé", k=rng.randint(1, 7))) for _ in range(400)]
    repeated = [w for w in words for _ in range(int(1 / (rng.random() + 0.005)))]
    odd = [None, "", "ÿ" * 300, "ÿ" * 299 + "a", "a" * 400, "a" * 401, "Ünïcode", "ünïcode", "ab", "ba"]
    rows = [*repeated, *odd]
    assert variants(spark, rows, min_length=2, min_count=1, ratio=3) == plain_variants(rows, 2, 1, 3)


def test_forms_are_followed_to_the_last(spark):
    # Made up: each word is one edit from the next, which is five times as frequent.
    chain = ["aaaaaa", "aaaaab", "aaaabb", "aaabbb", "aabbbb"]
    rows = [w for i, w in enumerate(chain) for _ in range(5 ** (i + 1))]
    assert {r[0]: r[2] for r in variants(spark, rows)} == dict.fromkeys(chain, "aabbbb")


def test_nothing_to_group(spark):
    assert variants(spark, []) == set()
    assert variants(spark, ["seldom"] * 4) == set()
    assert variants(spark, ["lonely"] * 5) == {("lonely", None, "lonely", 5, 0, None)}


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "Été d'ÉTÉ2x", 0), (None, "B", 0), (2, None, 0), (3, "", 0)], "doc_id long, text string, word int")
    assert [tuple(r) for r in spelling.letter_runs(docs).collect()] == [(1, "Été"), (1, "d"), (1, "ÉtÉ"), (1, "x"), (None, "b")]
