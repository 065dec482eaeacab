"""Fingerprints against a plain winnowing of the same hashes, and the guarantee for shared passages."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from clinicflow.llm import winnowing
from tests.llm.test_operators import prose

LAST = (1 << 31) - 1


def plainly_winnowed(runs: list[int], window: int) -> list[tuple[int, int]]:
    """The smallest hash (by its upper 33 bits) of every window, rightmost among equals."""
    picked = []
    for i in range(max(1, len(runs) - window + 1) if runs else 0):
        places = range(i, min(i + window, len(runs)))
        best = min(places, key=lambda p: (runs[p] >> 31, -p))
        if best not in picked:
            picked.append(best)
    return [(p, runs[p]) for p in picked]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(31)
    made = [prose(rng, rng.choice([1, 3, 4, 5, 6, 8, 9, 40, 300])) for _ in range(60)]
    odd = [None, "", "  \n\t ", "one", "a b c d e", "same " * 50, "你好世界你好世界再见", "x" * 10_000, "É 😀 ß 😀   end"]
    return [*made, *odd, prose(rng, 20_000)]


@pytest.mark.parametrize("length, window", [(5, 4), (3, 7), (1, 1), (2, 16)])
def test_smallest_hash_of_each_window_is_kept(spark, texts, length, window):
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    text = F.coalesce("text", F.lit(""))
    rows = df.select(winnowing.word_runs(text, length).alias("runs"), winnowing.fingerprint(F.col("text"), length, window).alias("prints")).collect()
    assert [len(r.runs) for r in rows[:3]] == [max(1, len(t.split()) - length + 1) for t in texts[:3]]
    for row in rows:
        assert [tuple(p) for p in row.prints] == plainly_winnowed(row.runs, window)


def test_shared_passages_leave_a_common_hash(spark):
    rng = random.Random(32)
    passages = [prose(rng, 8, longest=6) for _ in range(40)]
    pairs = [(prose(rng, rng.randrange(60)) + " " + p + " " + prose(rng, rng.randrange(60)), prose(rng, rng.randrange(60)) + "\n" + p.upper() + "  " + prose(rng, rng.randrange(60))) for p in passages]
    df = spark.createDataFrame(pairs, "a string, b string").select(winnowing.fingerprint(F.col("a")).alias("a"), winnowing.fingerprint(F.col("b")).alias("b"))
    for row in df.collect():
        hashes = {p.hash: p.position for p in row.b}
        assert any(p.hash in hashes for p in row.a)


def test_likeness_follows_the_common_part(spark):
    rng = random.Random(33)
    text, other = prose(rng, 3_000, longest=6), prose(rng, 3_000, longest=6)
    half = " ".join(text.split()[:1_500] + other.split()[1_500:])
    rows = [(text, text), (text, other), (text, half), (None, ""), ("", text), (" ", None)]
    like = winnowing.likeness(winnowing.fingerprint(F.col("a")), winnowing.fingerprint(F.col("b")))
    got = [r[0] for r in spark.createDataFrame(rows, "a string, b string").select(like).collect()]
    assert got[:2] == [1.0, 0.0] and got[3:] == [1.0, 0.0, 1.0]
    assert abs(got[2] - 0.5) < 0.05


def test_text_form_keeps_positions(spark):
    df = spark.createDataFrame([("a b c d e f",), ("",)], "text string")
    prints = winnowing.fingerprint(F.col("text"))
    first, empty = df.select(prints.alias("prints"), winnowing.as_text(prints).alias("shown")).collect()
    assert first.shown == " ".join(f"{p.position}:{p.hash & (1 << 64) - 1:x}" for p in first.prints)
    assert empty.shown == ""
