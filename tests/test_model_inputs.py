"""Weather gaps and input drift on small made-up rows."""

from __future__ import annotations

import datetime as dt

from shelfcast.operators import model_inputs

DAY = lambda k: dt.date(2025, 9, 1) + dt.timedelta(days=k)


def test_each_way_to_fill_weather(spark):
    sales = [(DAY(k), s, c) for s, c in (("A", "x"), ("B", "x"), ("C", "y"), ("D", "z")) for k in range(6)]
    readings = [(DAY(0), "A", "x", 10.0, None), (DAY(4), "A", "x", 18.0, 2.0), (DAY(1), "B", "x", 30.0, 4.0), (DAY(9), "C", "y", 5.0, 1.0)]
    got = model_inputs.fill_weather(
        spark.createDataFrame(sales * 2, "date date, store_id string, city string"),
        spark.createDataFrame(readings, "date date, store_id string, city string, temperature double, rain_mm double"),
    ).collect()
    assert len(got) == len(sales)
    row = {(r.store_id, (r.date - DAY(0)).days): (r.temperature, r.rain_mm, r.source) for r in got}
    assert [row["A", k] for k in range(6)] == [
        (10.0, 0.0, "own"), (30.0, 4.0, "city"), (14.0, 0.0, "line"), (16.0, 0.0, "line"), (18.0, 2.0, "own"), (18.0, 0.0, "line"),
    ]
    assert row["B", 0] == (10.0, 0.0, "city") and row["B", 5] == (30.0, 0.0, "line")
    assert row["C", 2] == (5.0, 0.0, "line") and row["D", 2] == (None, 0.0, "none")


def drift(spark, rows, scale=1):
    table = spark.createDataFrame([(d, None if v is None else v * scale) for d, v in rows], "date date, stock double")
    got = model_inputs.input_drift(table, dt.date(2025, 10, 1), ["stock"]).orderBy("month").collect()
    return [(r.month.month, r.rows, r.null_share, r.distance) for r in got]


def test_drift_compares_whole_distributions(spark):
    past = [(DAY(k), v) for k, v in enumerate([-1.5, 0.25, 0.75, 2.0])]
    later = [(DAY(30), 0.25), (DAY(31), 0.75), (DAY(32), None), (DAY(33), 9.0), (DAY(62), None), (DAY(95), 50.0)]
    want = [(10, 3, 0.25, 0.25 + 1 / 12), (11, 0, 1.0, None), (12, 1, 0.0, 1.0)]
    for scale in (1, 10):
        got = drift(spark, past + later, scale)
        assert [r[:3] for r in got] == [r[:3] for r in want]
        assert all(a[3] == b[3] or abs(a[3] - b[3]) < 1e-12 for a, b in zip(got, want))


def test_drift_without_training_rows(spark):
    assert drift(spark, [(DAY(40), 1.0)]) == [(10, 1, 0.0, None)]
    assert drift(spark, []) == []
