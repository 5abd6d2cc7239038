"""Jobs read and move no more than their results need."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from shelfcast.operators import cleaning
from shelfcast.plans import common, modelling


def _plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_reorders_take_the_first_day_from_written_forecasts(spark, smallest_dir):
    assert "Window" not in _plan(common.recommendations(spark, smallest_dir))


def test_features_that_need_no_covariates_skip_their_joins(spark, smallest_dir):
    rows = common.feature_table(spark, smallest_dir)
    assert "Join" not in _plan(rows.select("date", "store_id", "product_id", "units_mean_7"))
    assert "Join" in _plan(rows.select("date", "store_id", "product_id", "temperature"))


def test_baselines_write_only_what_they_read(spark, smallest_dir):
    assert modelling._labelled_once(spark, smallest_dir).columns == [*modelling.TEST_KEY, *modelling.BASELINE_INPUTS]


def test_current_sales_come_sorted_by_series(spark):
    loaded = dt.datetime(2025, 2, 1)
    sales = [(k, f"2025-01-{day:02d}", f"T{k % 3}", f"P{k % 2}", k, loaded) for k, day in enumerate([*range(1, 29)] * 3)]
    schema = "record_id long, sale_date string, store_id string, product_id string, units_sold long, loaded_at timestamp"
    parts = cleaning.current_sales(spark.createDataFrame(sales, schema)).rdd.glom().collect()
    places = [[(r.store_id, r.product_id, r.date) for r in part] for part in parts]
    assert sum(map(len, places)) == 84
    assert all(part == sorted(part) for part in places)
