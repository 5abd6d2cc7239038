"""Learned forecast bands on small made-up rows."""

from __future__ import annotations

import datetime as dt

from shelfcast.operators import bands

PAST, LATER = dt.date(2025, 9, 1), dt.date(2025, 10, 1)
SCHEMA = "date date, store_id string, product_id string, category string, units_sold long, prediction double"


def test_band_leaves_out_a_tenth_on_each_side(spark):
    row = lambda day, category, units, predicted=10.0: (day, "A", "P", category, units, predicted)
    rows = [row(PAST, "milk", u) for u in range(1, 21)] + [row(PAST, "milk", None), row(PAST, "milk", 5, 0.0)]
    rows += [row(LATER, "milk", u) for u in (1, 2, 10, 18, 19)] + [row(LATER, "bread", 10)]
    scored = spark.createDataFrame(rows, SCHEMA)
    factors = bands.learned_factors(scored)
    got = {r.category: tuple(r)[1:] for r in bands.band_coverage(scored, factors).collect()}
    assert got["milk"] == (20, 0.2, 1.8, 5, 0.6, 0.2)
    assert got["bread"] == (0, None, None, 1, None, 1.0)
    written = bands.with_learned_band(scored, factors, "mean").where("category = 'milk'").select("forecast_units", "lower", "upper").distinct().collect()
    assert [tuple(r) for r in written] == [(10.0, 2.0, 18.0)]
