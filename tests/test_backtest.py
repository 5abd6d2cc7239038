"""Recursive forecasts against a plain loop; approximate summaries within their bounds."""

from __future__ import annotations

import datetime as dt
import math

from shelfcast.operators import backtest


def test_recursive_forecast_matches_a_loop(spark):
    start = dt.date(2025, 12, 20)
    # made-up series, one with a null in its history and one with no known units
    series = {("T1", "P1"): [5, None, 7, 9, 4, 6, 8, 10, 3], ("T1", "P2"): [2], ("T2", "P1"): [None]}
    rows = [(start + dt.timedelta(days=i), s, p, u) for (s, p), us in series.items() for i, u in enumerate(us)]
    df = spark.createDataFrame(rows, "date date, store_id string, product_id string, units_sold long")
    got = {(r.store_id, r.product_id, r.h): (r.date, r.prediction) for r in backtest.recursive_mean_forecast(df).collect()}
    last = max(r[0] for r in rows)
    for (s, p), us in series.items():
        hist = [float(u) for u in us if u is not None]
        for h in range(1, 15):
            if not hist:
                assert (s, p, h) not in got
                continue
            pred = sum(hist[-7:]) / len(hist[-7:])
            hist.append(pred)
            d, value = got[(s, p, h)]
            assert d == last + dt.timedelta(days=h) and math.isclose(value, pred, rel_tol=1e-12)
