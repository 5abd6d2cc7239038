"""Properties checked on generated rows against plain Python versions."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfcast.functions.numbers import leftover_text, text_number
from shelfcast.operators.cleaning import current_sales

CELL = st.one_of(
    st.none(),
    st.from_regex(r"\A ?[+-]?[0-9]{1,4}(\.[0-9]{1,3})?([eE][+-]?[0-9]{1,2})? ?\Z", fullmatch=True),
    st.text(alphabet="0123456789.,e-+ nad", max_size=8),
)


def plain_number(cell):
    if cell is None:
        return None, None
    t = cell.strip(" ")
    if t == "":
        return None, None
    pattern = r"[+-]?[0-9]+\.[0-9]+([eE][+-]?[0-9]+)?" if "." in t else r"[+-]?[0-9]+"
    if re.fullmatch(pattern, t):
        return float(t), None
    return None, t


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cells=st.lists(CELL, min_size=1, max_size=30))
def test_text_numbers_match_a_plain_reading(spark, cells):
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [(r.n, r.t) for r in df.select(text_number("c").alias("n"), leftover_text("c").alias("t")).collect()]
    assert got == [plain_number(c) for c in cells]


ROW = st.tuples(
    st.sampled_from(["2025-01-01", "2025-01-02", "2025-02-30", "bad", None]),
    st.sampled_from(["T1", "T2"]),
    st.sampled_from(["P1", "P2"]),
    st.one_of(st.none(), st.integers(-3, 50)),
    st.integers(0, 5),  # load hour
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=40))
def test_current_sales_match_a_brute_force_pick(spark, rows):
    # record ids are unique per delivered row, as the feed promises
    data = [
        (rid, day, store, prod, units, dt.datetime(2025, 3, 1, hour, tzinfo=dt.timezone.utc))
        for rid, (day, store, prod, units, hour) in enumerate(rows, start=1)
    ]
    df = spark.createDataFrame(
        data, "record_id long, sale_date string, store_id string, product_id string, units_sold long, loaded_at timestamp"
    )
    got = {
        (r.date.isoformat(), r.store_id, r.product_id): (r.record_id, r.units_sold)
        for r in current_sales(df, columns=["units_sold"]).collect()
    }
    want = {}
    for rid, day, store, prod, units, ts in data:
        if day not in ("2025-01-01", "2025-01-02"):
            continue
        key = (day, store, prod)
        best = want.get(key)
        if best is None or (ts, rid) > (best[2], best[0]):
            want[key] = (rid, units, ts)
    assert got == {k: (v[0], v[1]) for k, v in want.items()}
