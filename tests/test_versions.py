"""Tables change in one step: whole, by partition, and not at all when a write stops."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shelfcast.sources import tables, versions

SCHEMA = "month string, n long"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_replacement_shows_only_when_complete(spark, scratch, monkeypatch):
    path = os.path.join(scratch, "table")
    assert versions.read(spark, path) is None
    versions.write(spark.createDataFrame([("a", 1)], SCHEMA), path)
    started = versions.read(spark, path)
    with monkeypatch.context() as patched:  # stops after the new copy, before the table follows it
        patched.setattr(versions, "LOG", "not a schema")
        with pytest.raises(Exception):
            versions.write(spark.createDataFrame([("b", 2)], SCHEMA), path)
    assert rows(versions.read(spark, path)) == [("a", 1)]
    versions.write(versions.read(spark, path).union(spark.createDataFrame([("b", 2)], SCHEMA)), path)
    assert rows(versions.read(spark, path)) == [("a", 1), ("b", 2)]
    assert rows(started) == [("a", 1)]


def test_updates_keep_other_partitions(spark, scratch):
    path = os.path.join(scratch, "table")

    def update(data):
        versions.write(spark.createDataFrame(data, SCHEMA), path, ["month"], keep_others=True)

    update([("2025-01", 1), ("2025-02", 2)])
    update([("2025-02", 3), ("2025-02", 4), ("2025-03", 5)])
    update([])
    assert rows(versions.read(spark, path)) == [("2025-01", 1), ("2025-02", 3), ("2025-02", 4), ("2025-03", 5)]
    assert versions.superseded(spark, path) == []
    update([("2025-01", 6)])
    old = versions.superseded(spark, path)
    assert len(old) == 1 and os.path.isdir(old[0])
    with pytest.raises(ValueError, match="was written with"):
        versions.write(spark.createDataFrame([], SCHEMA), path, ["n"], keep_others=True)
    versions.write(spark.createDataFrame([], SCHEMA), path, ["month"])
    assert rows(versions.read(spark, path)) == [] and versions.read(spark, path).columns == ["month", "n"]


def test_staged_copies_are_removed(spark, scratch):
    with tables.staged(spark, spark.range(5), "numbers") as copy:
        folder = copy.inputFiles()[0].removeprefix("file://")
        assert copy.count() == 5 and os.path.exists(folder)
    assert not os.path.exists(os.path.dirname(os.path.dirname(folder)))


def test_large_partition_is_written_by_several_tasks(spark, scratch):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    rows = session.range(0, 200_000, 1, 8).selectExpr("'2025-01' as month", "hash(id) as n")
    versions.write(rows, f"{scratch}/table", ["month"], order=["n"])
    stored = versions.read(session, f"{scratch}/table")
    assert stored.select(F.input_file_name()).distinct().count() > 1
    assert stored.agg(F.count("n"), F.sum("n")).first() == rows.agg(F.count("n"), F.sum("n")).first()
