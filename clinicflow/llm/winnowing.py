"""Document fingerprints by winnowing, in Spark functions only.

Every run of ``length`` words is hashed, and of each ``window`` neighbouring hashes the smallest is
kept, the rightmost one among equals. Whatever two texts share in ``length + window - 1`` words in a row
therefore leaves at least one equal hash in both, wherever it stands. Hashes keep their positions, so a
match can be traced to the passage.

Runs of words and windows grow by doubling: neighbours are combined into pairs, pairs into fours, and so
on, which takes a few passes over an array instead of one for each word of a run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters that count as a word each: ideographs, kana and Thai letters, which are written without spaces.
UNSPACED = r"\p{IsIdeographic}\u0E00-\u0E7F\u3040-\u30FF"
#: Any other word is a run without white space.
WORD = rf"[{UNSPACED}]|[^\s{UNSPACED}]++"
#: The low 31 bits of a ranked hash hold its position, counted down so that the rightmost is the smallest.
LAST = (1 << 31) - 1


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def spanned(items: Column, length: int, combine: Callable[[Column, Column], Column]) -> Column:
    """For each run of ``length`` neighbouring items, all of them combined; none if there are fewer."""
    size = 1
    while size < length:
        step = min(size, length - size)
        items = bound(items, neighbours(step, combine))
        size += step
    return items


def neighbours(step: int, combine: Callable[[Column, Column], Column]) -> Callable[[Column], Column]:
    """Combines each item of an array with the one ``step`` places on, where there is one."""
    return lambda a: F.zip_with(F.slice(a, 1, F.greatest(F.size(a) - step, F.lit(0))), F.slice(a, step + 1, F.size(a)), combine)


def word_runs(text: Column, length: int) -> Column:
    """The hash of each run of ``length`` words, letter case aside. A text of fewer words is one run."""
    words = F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))
    whole = lambda h: F.when(F.size(h) == 0, h).otherwise(F.array(F.xxhash64(h)))
    runs = lambda h: F.when(F.size(h) < length, whole(h)).otherwise(spanned(h, length, lambda x, y: F.xxhash64(x, y)))
    return bound(F.transform(words, lambda w: F.xxhash64(w)), runs)


def fingerprint(text: Column, length: int = 5, window: int = 4) -> Column:
    """``array<struct<position: int, hash: bigint>>`` in the order of the text; ``position`` is the run's
    first word, from 0. Null, empty and blank texts have an empty fingerprint, shorter texts than
    a window the smallest of their hashes. Equal texts have equal fingerprints."""

    def winnowed(runs: Column) -> Column:
        ranked = F.transform(runs, lambda h, i: h.bitwiseAND(F.lit(~LAST)).bitwiseOR(F.lit(LAST) - i))
        least = lambda r: F.when(F.size(r) == 0, r).when(F.size(r) < window, F.array(F.array_min(r))).otherwise(spanned(r, window, lambda x, y: F.least(x, y)))
        place = lambda r: (F.lit(LAST) - r.bitwiseAND(F.lit(LAST))).cast("int")
        places = F.transform(F.array_distinct(bound(ranked, least)), place)
        return F.transform(places, lambda p: F.struct(p.alias("position"), F.get(runs, p).alias("hash")))

    return bound(word_runs(F.coalesce(text, F.lit("")), length), winnowed)


def as_text(prints: Column) -> Column:
    """A fingerprint as ``position:hash`` (hexadecimal), separated by spaces."""
    return F.array_join(F.transform(prints, lambda p: F.concat_ws(":", p["position"], F.lower(F.hex(p["hash"])))), " ")


def likeness(prints: Column, others: Column) -> Column:
    """The share of two fingerprints' hashes that they have in common, positions aside: 1 for equal
    ones, two empty ones among them, and 0 if they share none. It follows the share of common text."""
    a, b = F.array_distinct(prints["hash"]), F.array_distinct(others["hash"])
    total = lambda x, y: F.size(x) + F.size(y)
    shared = lambda x, y: F.when(total(x, y) == 0, F.lit(1.0)).otherwise(2 * F.size(F.array_intersect(x, y)) / F.greatest(total(x, y), F.lit(1)))
    return bound(F.struct(a.alias("a"), b.alias("b")), lambda s: shared(s["a"], s["b"]))
