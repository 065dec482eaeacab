"""Writing several tables at the same time."""

from __future__ import annotations

import threading

import pytest

from clinicflow.sinks.store import TableStore, write_together


def test_tables_are_written_at_the_same_time(spark):
    both = threading.Barrier(2, timeout=30)
    written = []

    def write(name, table):
        both.wait()  # passes only once the other table is being written too
        written.append((name, table))

    write_together(spark, write, {"a": 1, "b": 2})
    assert sorted(written) == [("a", 1), ("b", 2)]


def test_failed_table_is_reported_after_the_others_are_written(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    numbers = spark.range(5)
    with pytest.raises(Exception, match="made up"):
        store.write_all({"bad": numbers.selectExpr("raise_error('made up')"), "good": numbers, "other": numbers.limit(2)})
    assert [store.read(name).count() for name in ("good", "other")] == [5, 2]


def test_counting_looks_up_no_schema(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write_all({"some": spark.range(5), "none": spark.range(0)})
    spark.sparkContext.setJobGroup("counting", "")
    try:
        counts = store.counts(["some", "none"])
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("counting")
        assert [tuple(row) for row in counts.collect()] == [("some", 5), ("none", 0)]
        assert spark.sparkContext.statusTracker().getJobIdsForGroup("counting")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
