"""Comparison helpers for tests."""

from __future__ import annotations

from collections import Counter


def norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def bag(rows) -> Counter:
    """Rows (Spark Rows or tuples) as a multiset of normalized tuples."""
    return Counter(tuple(norm(v) for v in tuple(r)) for r in rows)


def assert_same_bag(actual, expected):
    a, e = bag(actual), bag(expected)
    missing = e - a
    extra = a - e
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
