"""Business rules and column functions on small rows built here."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from shelfcast.functions import rules
from shelfcast.functions.dates import iso_date
from shelfcast.functions.numbers import leftover_text, text_number, typed_cell
from shelfcast.operators import enrich, features, forecasts, replenish


def test_replenishment_rules(spark):
    # demand, stock -> target, reorder, priority
    cases = [
        (383.0, 80, 460.0, 380.0, "ALTA"),
        (186.0, 120, 223.0, 103.0, "ALTA"),
        (71.0, 47, 85.0, 38.0, "MEDIA"),
        (88.0, 97, 106.0, 9.0, "MEDIA"),
        (20.0, 13, 24.0, 11.0, "MEDIA"),
        (10.0, 12, 12.0, 0.0, "BAJA"),
        (10.0, None, 12.0, 0.0, "BAJA"),
    ]
    df = spark.createDataFrame([(d, s) for d, s, *_ in cases], "demand double, stock long")
    out = replenish.add_priority(replenish.add_reorder(replenish.add_target(df))).collect()
    got = sorted(((r.demand, r.stock, r.target_stock, r.reorder_units, r.priority) for r in out), key=repr)
    assert got == sorted(((d, s, t, q, p) for d, s, t, q, p in cases), key=repr)


def test_lag_and_trailing_mean_count_rows(spark):
    rows = [(dt.date(2025, 1, i), "T1", "P1", i) for i in range(1, 10)]
    df = spark.createDataFrame(rows, "date date, store_id string, product_id string, units_sold long")
    out = features.fill_defaults(features.add_trailing_mean(features.add_lag(df))).orderBy("date").collect()
    assert [r.units_lag_7 for r in out] == [0, 0, 0, 0, 0, 0, 0, 1, 2]
    assert [r.units_mean_7 for r in out] == [0, 1, 1.5, 2, 2.5, 3, 3.5, 4, 5]


def test_trailing_mean_ignores_later_changes(spark):
    base = [(dt.date(2025, 1, i), "T1", "P1", i * 3) for i in range(1, 15)]
    changed = base[:10] + [(d, s, p, u + 1000) for d, s, p, u in base[10:]]
    schema = "date date, store_id string, product_id string, units_sold long"

    def means(rows):
        df = features.add_trailing_mean(spark.createDataFrame(rows, schema))
        return [r.units_mean_7 for r in df.orderBy("date").collect()][:11]

    assert means(base) == means(changed)


def test_densify_fills_missing_days(spark):
    df = spark.createDataFrame(
        [(dt.date(2025, 1, 1), "T1", "P1", 5), (dt.date(2025, 1, 4), "T1", "P1", None)],
        "date date, store_id string, product_id string, units_sold long",
    )
    out = enrich.densify(df).orderBy("date").collect()
    assert [(r.date.day, r.units_sold, r.filled) for r in out] == [(1, 5, False), (2, 0, True), (3, 0, True), (4, None, False)]


def test_calendar_and_weekend(spark):
    df = spark.createDataFrame([(dt.date(2025, 10, 3),), (dt.date(2025, 10, 4),), (dt.date(2025, 10, 5),), (None,)], "date date")
    out = features.add_weekend(features.add_calendar(df)).collect()
    assert [(r.day_of_week, r.is_weekend) for r in out] == [(6, 0), (7, 1), (1, 1), (None, 0)]


@pytest.mark.parametrize(
    "text,expected",
    [("2024-02-29", dt.date(2024, 2, 29)), ("2025-02-30", None), (" 2024-01-01", None), ("31/12/2024", None), ("junk", None), ("", None), (None, None)],
)
def test_iso_date(spark, text, expected):
    assert spark.createDataFrame([(text,)], "s string").select(iso_date("s").alias("d")).first().d == expected


def test_text_numbers(spark):
    # made-up provider cells
    cells = [" 7 ", "007", "1.5e3", "1e5", "1.5d", "", None, "17,3", "n/a", "-2.50", "12."]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    out = df.select(text_number("c").alias("n"), leftover_text("c").alias("t"), typed_cell("c").alias("cell")).collect()
    assert [r.n for r in out] == [7.0, 7.0, 1500.0, None, None, None, None, None, None, -2.5, None]
    assert [r.t for r in out] == [None, None, None, "1e5", "1.5d", None, None, "17,3", "n/a", None, "12."]
    assert out[1].cell.long == 7 and out[2].cell.double == 1500.0 and out[3].cell.text == "1e5"


def test_band_rounds_each_value_from_the_unrounded_prediction(spark):
    df = spark.createDataFrame([(100.0,), (2.5,), (-10.0,)], "prediction double")
    out = forecasts.add_band(df).collect()
    assert [(r.forecast_units, r.lower, r.upper) for r in out] == [(100, 82, 118), (3, 2, 3), (-10, -8, -12)]


def test_net_revenue_rounds_decimal_ties_half_even(spark):
    df = spark.createDataFrame([(22, 3.63, 0.25), (21, 1.85, 0.1), (3, None, 0.0)], "u long, p double, d double")
    out = df.select(rules.net_revenue("u", "p", "d").alias("r")).collect()
    assert [r.r for r in out] == [59.9, 34.96, None]


def test_horizon_is_seven_days_from_the_global_first_date(spark):
    rows = [("2025-10-01", "T1", "P1", "c", 1.0), ("2025-10-07", "T1", "P1", "c", 2.0), ("2025-10-08", "T1", "P1", "c", 4.0), ("2025-10-05", "T2", "P1", "c", 8.0)]
    fc = spark.createDataFrame(rows, "date string, store_id string, product_id string, category string, forecast_units double")
    assert replenish.first_date(fc).first().first_date == dt.date(2025, 10, 1)
    got = {(r.store_id, r.demand) for r in replenish.horizon_demand(fc).collect()}
    assert got == {("T1", 3.0), ("T2", 8.0)}
    empty = fc.limit(0)
    assert replenish.first_date(empty).first().first_date is None
    assert replenish.horizon_demand(empty).count() == 0


def test_stock_level_max_and_latest(spark):
    rows = [(dt.date(2025, 1, 1), "T1", "P1", 90), (dt.date(2025, 1, 2), "T1", "P1", 10), (dt.date(2025, 1, 3), "T1", "P1", None)]
    df = spark.createDataFrame(rows, "date date, store_id string, product_id string, stock long")
    assert replenish.stock_level(df, "max").first().stock == 90
    assert replenish.stock_level(df, "latest").first().stock == 10
    with pytest.raises(ValueError):
        replenish.stock_level(df, "mean")


def test_event_rules_first_match_wins(spark):
    rules_df = spark.createDataFrame(
        [(1, 2, "market", None, 12, 18, 31, 0.25), (2, 1, "sale", None, 12, 26, 31, 0.35), (3, 1, "fair", "X", 8, 5, 12, 0.4)],
        "rule_id long, priority int, event_name string, city string, month int, day_from int, day_to int, impact double",
    )
    pairs = spark.createDataFrame(
        [(dt.date(2024, 12, 27), "X"), (dt.date(2024, 12, 20), "Y"), (dt.date(2024, 8, 6), "Y"), (dt.date(2024, 8, 6), "X")],
        "date date, city string",
    )
    got = {(r.date.isoformat(), r.city, r.event_name, r.event_impact) for r in enrich.tag_events(pairs, rules_df).collect()}
    assert got == {
        ("2024-12-27", "X", "sale", 0.35),
        ("2024-12-20", "Y", "market", 0.25),
        ("2024-08-06", "Y", "no_event", 0.0),
        ("2024-08-06", "X", "fair", 0.4),
    }
