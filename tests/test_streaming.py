"""Streaming loads end equal to the batch result, across batches and restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import cleaning, features
from shelfcast.sources.feeds import read_feed
from shelfcast.sources import versions
from shelfcast.sources.tables import read_table
from shelfcast.streaming import sales_stream, state
from tests.oracle import rows_of

UPSERT = ["date", "store_id", "product_id", "record_id", "units_sold", "stock", "loaded_at"]


@pytest.fixture(scope="module")
def loads(spark, smallest_dir):
    """The smallest sales feed cut into three loads by load time."""
    sales = read_feed(spark, smallest_dir, "store_sales")
    ordered = sales.withColumn("_t", F.unix_micros("loaded_at"))
    q = ordered.approxQuantile("_t", [0.4, 0.8], 0.0)
    parts = [
        ordered.where(F.col("_t") <= q[0]),
        ordered.where((F.col("_t") > q[0]) & (F.col("_t") <= q[1])),
        ordered.where(F.col("_t") > q[1]),
    ]
    return sales, [p.drop("_t") for p in parts]


def _drop(part, folder, n):
    part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"load_{n}"))


def test_current_sales_stream_resumes_and_matches_batch(spark, loads, scratch):
    sales, parts = loads
    source, table, ckpt = (os.path.join(scratch, x) for x in ("incoming", "table", "ckpt"))
    os.makedirs(source)
    _drop(parts[0], source, 0)
    sales_stream.load_current_sales(spark, f"{source}/*", table, ckpt)
    first = state.state_rows(spark, table)
    assert rows_of(first.select(*UPSERT).collect()) == rows_of(cleaning.current_sales(parts[0]).select(*UPSERT).collect())
    for n, part in enumerate(parts[1:], start=1):
        _drop(part, source, n)
    # the restarted query picks up only the new loads, one file per micro-batch
    sales_stream.load_current_sales(spark, f"{source}/*", table, ckpt, files_per_batch=1)
    sales_stream.load_current_sales(spark, f"{source}/*", table, ckpt)
    want = rows_of(cleaning.current_sales(sales).select(*UPSERT).collect())
    assert rows_of(state.state_rows(spark, table).select(*UPSERT).collect()) == want


def test_merge_is_idempotent_and_order_free(spark, loads, scratch):
    sales, parts = loads
    a, b = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    for p in parts:
        state.merge_into(spark, a, p)
    for p in reversed(parts):
        state.merge_into(spark, b, p)
    state.merge_into(spark, b, parts[1])
    ra = rows_of(state.state_rows(spark, a).select(*UPSERT).collect())
    assert ra == rows_of(state.state_rows(spark, b).select(*UPSERT).collect())
    assert ra == rows_of(cleaning.current_sales(sales).select(*UPSERT).collect())


def test_store_day_totals_apply_corrections(spark, loads, scratch):
    sales, parts = loads
    source = os.path.join(scratch, "incoming")
    os.makedirs(source)
    for n, part in enumerate(parts):
        _drop(part, source, n)
    totals = os.path.join(scratch, "totals")
    sales_stream.load_store_day_totals(
        spark, f"{source}/*", os.path.join(scratch, "state"), totals, os.path.join(scratch, "ckpt"), files_per_batch=1
    )
    got = read_table(spark, totals).select("date", "store_id", "units", "revenue", "products")
    want = sales_stream.store_day_totals(cleaning.current_sales(sales))
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_feature_refresh_equals_rebuild_after_each_load(spark, loads, smallest_dir, scratch):
    sales, parts = loads
    weather = cleaning.latest_weather(read_feed(spark, smallest_dir, "store_weather"))
    promos = cleaning.clean_promotions(read_feed(spark, smallest_dir, "product_promos"))
    events = cleaning.clean_city_events(read_feed(spark, smallest_dir, "city_events"))
    source = os.path.join(scratch, "incoming")
    os.makedirs(source)
    ft = os.path.join(scratch, "features")
    loaded = None
    for n, part in enumerate(parts):
        _drop(part, source, n)
        loaded = part if loaded is None else loaded.unionByName(part)
        sales_stream.refresh_features(
            spark, f"{source}/*", os.path.join(scratch, "state"), ft, os.path.join(scratch, "ckpt"), weather, promos, events
        )
        got = read_table(spark, ft).select(*features.FEATURE_COLUMNS)
        want = features.build_features(
            loaded,
            read_feed(spark, smallest_dir, "store_weather"),
            read_feed(spark, smallest_dir, "product_promos"),
            read_feed(spark, smallest_dir, "city_events"),
        )
        assert rows_of(got.collect()) == rows_of(want.collect())


def test_continuous_load_stops_and_resumes(spark, loads, scratch):
    sales, parts = loads
    source, table, ckpt = (os.path.join(scratch, x) for x in ("incoming", "table", "ckpt"))
    os.makedirs(source)
    _drop(parts[0], source, 0)
    query = sales_stream.load_current_sales(spark, f"{source}/*", table, ckpt, every_seconds=1)
    try:
        query.processAllAvailable()
        _drop(parts[1], source, 1)
        query.processAllAvailable()
    finally:
        query.stop()
    _drop(parts[2], source, 2)
    sales_stream.load_current_sales(spark, f"{source}/*", table, ckpt)
    want = rows_of(cleaning.current_sales(sales).select(*UPSERT).collect())
    assert rows_of(state.state_rows(spark, table).select(*UPSERT).collect()) == want


def test_state_table_keeps_its_number_of_buckets(spark, loads, scratch):
    path, (_, parts) = os.path.join(scratch, "bucketed"), loads
    state.merge_into(spark, path, parts[0])
    with pytest.raises(ValueError, match="buckets"):
        state.merge_into(spark, path, parts[0], buckets=8)


class Stopped(Exception):
    """Stands for a job that is killed."""


@pytest.fixture(params=["before the copies", "after the copies"])
def stop_writes(request, monkeypatch):
    """Makes table writes stop at a point, until undone."""

    def stop(*_args, **_kwargs):
        raise Stopped

    def start():
        if request.param == "before the copies":
            monkeypatch.setattr(versions, "write", stop)
        else:  # the new copies are complete, but not yet part of the table
            monkeypatch.setattr(versions, "LOG", "not a schema")

    return start, monkeypatch.undo


def test_stopped_merge_loses_nothing(spark, loads, scratch, stop_writes):
    table, (sales, parts) = os.path.join(scratch, "table"), loads
    state.merge_into(spark, table, parts[0].unionByName(parts[1]))
    before = rows_of(state.state_rows(spark, table).select(*UPSERT).collect())
    start, undo = stop_writes
    rows = state.state_rows(spark, table)
    start()
    with pytest.raises(Exception):
        state.merge_into(spark, table, parts[2])
    undo()
    assert rows_of(rows.select(*UPSERT).collect()) == before
    assert rows_of(state.state_rows(spark, table).select(*UPSERT).collect()) == before
    state.merge_into(spark, table, parts[2])
    want = rows_of(cleaning.current_sales(sales).select(*UPSERT).collect())
    assert rows_of(state.state_rows(spark, table).select(*UPSERT).collect()) == want


def test_stopped_stream_resumes_with_its_totals(spark, loads, scratch, monkeypatch):
    sales, parts = loads
    source, table, totals, ckpt = (os.path.join(scratch, x) for x in ("incoming", "state", "totals", "ckpt"))
    os.makedirs(source)
    _drop(parts[0], source, 0)
    sales_stream.load_store_day_totals(spark, f"{source}/*", table, totals, ckpt)
    _drop(parts[1].unionByName(parts[2]), source, 1)
    with monkeypatch.context() as patched:  # stops between the sales state and the totals
        patched.setattr(sales_stream, "store_day_totals", lambda _: 1 / 0)
        with pytest.raises(Exception):
            sales_stream.load_store_day_totals(spark, f"{source}/*", table, totals, ckpt)
    sales_stream.load_store_day_totals(spark, f"{source}/*", table, totals, ckpt)
    want = sales_stream.store_day_totals(cleaning.current_sales(sales)).withColumn("revenue", F.round("revenue", 4))
    got = read_table(spark, totals).select("date", "store_id", "units", F.round("revenue", 4).alias("revenue"), "products")
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_empty_feed_gives_an_empty_table(spark, loads, scratch):
    table, (_, parts) = os.path.join(scratch, "table"), loads
    state.merge_into(spark, table, parts[0].limit(0))
    assert state.state_rows(spark, table).count() == 0
    state.merge_into(spark, table, parts[0])
    state.merge_into(spark, table, parts[0].limit(0))
    assert state.state_rows(spark, table).count() == cleaning.current_sales(parts[0]).count()
