"""Filters, pages, numbering and totals of the reporting operators."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfcast.operators import reports


@pytest.fixture
def fc(spark):
    # made-up forecasts over three days, three stores and six products
    rows = [
        ("2025-10-0%d" % d, f"T{s}", f"P{p}", ["a", "b", None][p % 3], float(d * s + p))
        for d in range(1, 4)
        for s in range(1, 4)
        for p in range(1, 7)
    ]
    return spark.createDataFrame(rows, "date string, store_id string, product_id string, category string, forecast_units double")


def test_positions_match_a_global_row_number(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 50), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "v int, id int").repartition(7)
    ours = reports.add_position(df, [F.col("v").desc(), F.col("id")]).select("id", "position")
    ref = df.withColumn("position", F.row_number().over(Window.orderBy(F.col("v").desc(), "id"))).select("id", "position")
    assert sorted(ours.collect()) == sorted(ref.collect())


def test_find_filters_and_orders(fc):
    assert fc.transform(lambda d: reports.find(d, store="", limit=1000)).count() == fc.count()
    rows = reports.find(fc, store="T2", category="a", limit=3).collect()
    assert len(rows) == 3 and all(r.store_id == "T2" and r.category == "a" for r in rows)
    assert [(r.date, r.product_id) for r in rows] == sorted((r.date, r.product_id) for r in rows)
    with pytest.raises(ValueError):
        reports.find(fc, limit=0)


def test_product_lookup_and_unknown_product(fc):
    assert reports.for_product(fc, "P1", limit=100).count() == 9
    with pytest.raises(LookupError):
        reports.for_product(fc, "nope")


def test_priority_filter_validates(spark):
    recs = spark.createDataFrame([("T1", "P1", "ALTA"), ("T1", "P2", "BAJA")], "store_id string, product_id string, priority string")
    assert reports.by_priority(recs, "ALTA").count() == 1
    assert reports.by_priority(recs).count() == 2
    with pytest.raises(ValueError):
        reports.by_priority(recs, "alta")


def test_select_in_with_lists_frames_and_empty_sets(spark, fc):
    assert reports.select_in(fc, ["T1"], ["P1", "P2"]).count() == 6
    assert reports.select_in(fc, [], ["P1"]).count() == 0
    stores = spark.createDataFrame([("T3",)], "s string")
    assert reports.select_in(fc, stores, ["P1"], categories=["b"]).count() == 3


def test_category_totals_add_up(fc):
    cats = reports.category_demand(fc).collect()
    assert {r.category for r in cats} == {"a", "b", "Sin categoria"}
    assert [r.rank for r in cats if r.rank] == sorted(r.rank for r in cats)
    total = reports.total(fc, "forecast_units").first().total
    assert abs(sum(r.forecast_units for r in cats) - total) < 1e-6
    assert reports.total(fc.limit(0), "forecast_units").first().total == 0.0
