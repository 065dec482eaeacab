"""Published tables: readers find one whole release, whatever fails."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from clinicflow.sinks.catalog import publish_tables
from clinicflow.sinks.releases import Releases


def failing(spark):
    return spark.range(3).select(F.raise_error(F.lit("made up for the test")).cast("int").alias("id"))


def test_release_is_seen_whole_or_not_at_all(spark, scratch_dir):
    releases = Releases(spark, tempfile.mkdtemp(dir=scratch_dir))
    with pytest.raises(LookupError):
        releases.current()
    with releases.publication() as store:
        store.write("a", spark.range(1))
        store.write("b", spark.range(0))
        assert releases.published() == []
    held = releases.current()
    with pytest.raises(Exception, match="made up for the test"), releases.publication() as store:
        store.write("a", spark.range(20))
        store.write("b", failing(spark))
    assert releases.current().read("a").count() == 1 and len(releases.published()) == 1
    with releases.publication() as store:
        store.write("a", spark.range(2).withColumn("more", F.lit("x")))
        store.write("b", spark.range(5))
    assert [releases.current().read(n).count() for n in "ab"] == [2, 5]
    assert [held.read(n).count() for n in "ab"] == [1, 0]
    releases.return_to(releases.published()[0])
    assert [releases.current().read(n).count() for n in "ab"] == [1, 0]
    assert releases.current().read("b").columns == ["id"] and len(releases.published()) == 2
    with pytest.raises(LookupError):
        releases.return_to("unknown")


def test_releases_follow_in_order_beyond_one_digit(spark, scratch_dir):
    releases = Releases(spark, tempfile.mkdtemp(dir=scratch_dir))
    for rows in range(12):
        with releases.publication() as store:
            store.write("a", spark.range(rows))
    assert len(releases.published()) == 12 and releases.current().read("a").count() == 11


@pytest.mark.parametrize("located", [True, False])
def test_failed_publishing_leaves_old_tables(spark, scratch_dir, located):
    place = tempfile.mkdtemp(dir=scratch_dir) if located else None
    space = f"cf_safe_{located}".lower()
    publish_tables(spark, {"a": spark.range(4), "b": spark.range(2)}, space, location=place)
    with pytest.raises(Exception, match="made up for the test"):
        publish_tables(spark, {"a": spark.range(9), "b": failing(spark)}, space, location=place)
    assert (spark.table(f"{space}.a").count(), spark.table(f"{space}.b").count()) == (4, 2)
    grown = spark.table(f"{space}.a").withColumn("text", F.lit("x"))  # computed from its earlier version
    publish_tables(spark, {"a": grown.union(grown)}, space, location=place)
    assert spark.table(f"{space}.a").count() == 8 and spark.table(f"{space}.a").columns == ["id", "text"]


def test_published_table_replaces_a_plain_one(spark, scratch_dir):
    spark.sql("CREATE SCHEMA cf_plain")
    spark.range(3).write.saveAsTable("cf_plain.a")
    publish_tables(spark, {"a": spark.table("cf_plain.a").where("id > 0")}, "cf_plain")
    assert spark.table("cf_plain.a").count() == 2
    assert [t.name for t in spark.catalog.listTables("cf_plain")] == ["a"]
