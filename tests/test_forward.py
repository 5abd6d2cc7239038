"""The forward forecast against plain Python and numpy, and what follows from forecasts for purchasing."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.operators import backtest, cleaning, forward, replenish, supply
from shelfcast.plans import common, forward_job
from shelfcast.plans.supply import stock_runout
from shelfcast.schemas import FORECASTS, RECOMMENDATIONS
from shelfcast.sources import tables
from shelfcast.sources.feeds import read_feed


@pytest.fixture(scope="module")
def history(spark, smallest_dir):
    return tables.materialize(spark, common.feature_table(spark, smallest_dir), "test_history")


def numbered(rows, column):
    """Index of each value by falling frequency, ties by value."""
    counts = rows[column].value_counts()
    return {v: k for k, (v, _) in enumerate(sorted(counts.items(), key=lambda x: (-x[1], x[0])))}


def test_forecast_equals_a_plain_loop(spark, smallest_dir, history, scratch):
    got = {(r.store_id, r.product_id, r.date): r for r in forward_job.run(spark, smallest_dir, scratch).collect()}
    past = history.toPandas()
    index = {c: numbered(past, c) for c in ("product_id", "store_id", "category")}
    for column, values in index.items():
        past[column.removesuffix("_id") + "_idx"] = past[column].map(values).fillna(len(values))
    usable = past[past.units_sold.notna() & past.temperature.notna()]
    inputs = list(forward.FORWARD_FEATURES)
    x = usable[inputs].astype(float).to_numpy()
    weights = np.linalg.lstsq(np.column_stack([np.ones(len(x)), x - x.mean(0)]), usable.units_sold.astype(float), rcond=None)[0]
    last_day, seen = past.date.max(), 0
    for (store, product), series in past.groupby(["store_id", "product_id"]):
        if series.units_sold.notna().sum() == 0:
            continue
        series = series.sort_values("date")
        units = series.units_sold.astype(float).tolist()
        place = [index["product_id"][product], index["store_id"][store], index["category"].get(series.category.iloc[-1], len(index["category"]))]
        for h in range(1, 15):
            row = got[store, product, last_day + dt.timedelta(days=h)]
            known = [u for u in units[-7:] if not np.isnan(u)]
            mean = sum(known) / len(known) if known else 0.0
            lag = units[-7] if len(units) >= 7 and not np.isnan(units[-7]) else 0.0
            week = row.date.isoweekday() % 7 + 1
            day = [row.date.year, row.date.month, week, week in (1, 7), row.temperature, row.rain_mm, row.promo_active, row.discount, row.event_impact]
            want = mean if row.temperature is None else weights[0] + weights[1:] @ (np.array([*place, *day, lag, mean], float) - x.mean(0))
            assert row.prediction == pytest.approx(want, rel=1e-6, abs=1e-6)
            units.append(want)
            seen += 1
    assert seen == len(got) > 0


def test_job_replaces_its_tables(spark, smallest_dir, scratch):
    for _ in range(2):
        rows = forward_job.run(spark, smallest_dir, scratch)
        published = tables.read_result(spark, scratch, "forecasts")
        assert published.schema == FORECASTS and published.count() == rows.count()
    plan = tables.read_result(spark, scratch, "recommendations")
    want = replenish.replenish(published, common.feature_sales(spark, smallest_dir))
    assert plan.schema == RECOMMENDATIONS and sorted(plan.collect()) == sorted(want.collect())


def test_planned_promotions_change_only_their_product(spark, smallest_dir, history):
    model = forward.fit_linear(history)
    weather, promos, events = (read_feed(spark, smallest_dir, name) for name in ("weather_outlook", "planned_promos", "planned_events"))
    product = history.where("units_sold is not null").agg(F.min("product_id")).first()[0]
    changed = promos.withColumn("discount", F.when(F.col("product_id") == product, 0.9).otherwise(F.col("discount")))

    def predictions(plans):
        days = forward.coming_days(forward.series_ends(history), F.lit(dt.date(2025, 12, 31)), weather, plans, events)
        return {(r.store_id, r.product_id, r.date): r.prediction for r in forward.forecast_ahead(model, days).collect()}

    before, after = predictions(promos), predictions(changed)
    assert {k[1] for k in before if before[k] != after[k]} == {product}


def test_series_ends_keep_unknown_units(spark):
    day = dt.date(2025, 1, 1)
    rows = [("a", "p", day + dt.timedelta(days=k), "x" if k < 8 else "y", "c", None if k == 5 else k) for k in range(9)]
    rows += [("b", "p", day, "x", "c", 4), ("c", "p", day, "x", "c", None)]
    ends = forward.series_ends(spark.createDataFrame(rows, "store_id string, product_id string, date date, city string, category string, units_sold long"))
    found = {r.store_id: (r.city, r.recent) for r in ends.collect()}
    assert found == {"a": ("y", [2, 3, 4, None, 6, 7, 8]), "b": ("x", [None] * 6 + [4])}


def test_stock_runs_out_on_the_first_day_above_it(spark):
    days = [dt.date(2026, 1, k) for k in (1, 2, 3)]
    forecast = [(s, "p", d, u) for s in "abcd" for d, u in zip(days, (2.4, 2.5, 1.0))]  # rounded: 2, 3, 1
    stock = spark.createDataFrame([("a", "p", 6), ("b", "p", 5), ("c", "p", 1)], "store_id string, product_id string, stock long")
    rows = supply.runout(spark.createDataFrame(forecast, "store_id string, product_id string, date date, prediction double"), stock)
    assert {r.store_id: (r.stock, r.demand, r.runout_date) for r in rows.collect()} == {
        "a": (6, 6.0, None),
        "b": (5, 6.0, days[2]),
        "c": (1, 6.0, days[0]),
        "d": (None, 6.0, None),
    }


def test_runout_job_matches_a_plain_loop(spark, smallest_dir):
    current = cleaning.current_sales(read_feed(spark, smallest_dir, "store_sales"))
    days = {}
    for r in sorted(backtest.recursive_mean_forecast(current).collect(), key=lambda r: r.h):
        days.setdefault((r.store_id, r.product_id), []).append((r.date, int(r.prediction + 0.5) if r.prediction >= 0 else -int(0.5 - r.prediction)))
    rows = stock_runout(spark, smallest_dir).collect()
    assert {(r.store_id, r.product_id) for r in rows} == set(days) and len(rows) == len(days)
    for r in rows:
        total, out = 0, None
        for day, units in days[r.store_id, r.product_id]:
            total += units
            if out is None and r.stock is not None and total > r.stock:
                out = day
        assert (r.demand, r.runout_date) == (total, out)


def test_supplier_terms(spark):
    recs = [("s", p, "c", 0.0, 0.0, 0.0, units, "ALTA") for p, units in (("a", 7.0), ("b", 3.0), ("c", 5.0), ("d", 0.0), ("e", 2.0))]
    old, new = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    terms = [("a", "v", 3, 100, 0, old), ("a", "v", 2, 4, 0, new), ("a", "v", 2, 4, 0, new), ("b", "v", None, 5, 12, old), ("c", None, 1, 0, None, old)]
    schema = "product_id string, supplier_id string, lead_time_days int, pack_size long, min_order_units long, updated_at timestamp"
    lines = supply.order_lines(spark.createDataFrame(recs, RECOMMENDATIONS), spark.createDataFrame(terms, schema), F.lit(dt.date(2025, 10, 1)))
    found = {r.product_id: (r.supplier_id, r.pack_size, r.packs, r.order_units, r.order_by, r.order_total) for r in lines.collect()}
    assert found == {
        "a": ("v", 4, 2, 8, dt.date(2025, 9, 29), 23),
        "b": ("v", 5, 3, 15, None, 23),
        "c": (None, 1, 5, 5, dt.date(2025, 9, 30), 7),
        "e": (None, 1, 2, 2, None, 7),
    }
