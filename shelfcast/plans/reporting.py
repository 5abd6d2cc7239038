"""Reporting jobs over the forecast and recommendation tables.

They read the trailing-mean forecasts and the recommendations built from them.
Jobs that need the forecasts more than once take ``published``, the folder of
result tables that an earlier run published; they then read these and build
nothing. Other reports get published tables through the operators in
:mod:`shelfcast.operators.reports`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import replenish, reports
from shelfcast.plans import common, sql
from shelfcast.sources.tables import materialize, read_result


def _forecasts(spark: SparkSession, base_dir: str, published: str | None) -> DataFrame:
    """The published forecasts, or else new ones, written once."""
    return read_result(spark, published, "forecasts") if published else materialize(spark, common.forecast_table(spark, base_dir), "forecasts")


def _busiest(forecasts: DataFrame, col: str) -> str | None:
    """The value of ``col`` with the most forecast rows, ties to the smallest."""
    row = (
        forecasts.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col(col))
        .first()
    )
    return None if row is None else row[col]


def bounded_page(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 100 forecasts in key order, numbered."""
    fc = common.forecast_table(spark, base_dir)
    return reports.page(fc, reports.FORECAST_ORDER, 100).select(
        "position", "date", "store_id", "product_id", "forecast_units"
    )


BOUNDED_PAGE_SQL = f"""
WITH {sql.FORECASTS}
SELECT (row_number() OVER (ORDER BY date, store_id, product_id))::INTEGER AS position, date, store_id, product_id, forecast_units
FROM forecasts ORDER BY date, store_id, product_id LIMIT 100
"""


def rank_reorders(spark: SparkSession, base_dir: str) -> DataFrame:
    """All recommendations by units to reorder, largest first."""
    recs = common.recommendations(spark, base_dir)
    return reports.add_position(recs, reports.reorder_order()).select(
        "position", "store_id", "product_id", "reorder_units", "priority"
    )


RANK_REORDERS_SQL = f"""
WITH {sql.RECOMMENDATIONS}
SELECT (row_number() OVER (ORDER BY reorder_units DESC, store_id, product_id))::INTEGER AS position,
       store_id, product_id, reorder_units, priority
FROM recommendations
"""


def top_reorders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty largest reorders."""
    recs = common.recommendations(spark, base_dir)
    return reports.page(recs, reports.reorder_order(), 20).select(
        "position", "store_id", "product_id", "category", "reorder_units", "priority"
    )


TOP_REORDERS_SQL = f"""
WITH {sql.RECOMMENDATIONS}
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY reorder_units DESC, store_id, product_id))::INTEGER AS position,
         store_id, product_id, category, reorder_units, priority
  FROM recommendations) WHERE position <= 20
"""


def priority_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recommendations by priority, then reorder units, so any urgent row comes first."""
    recs = common.recommendations(spark, base_dir)
    return reports.add_position(recs, reports.reorder_order(by_priority=True)).select(
        "position", "store_id", "product_id", "reorder_units", "priority"
    )


PRIORITY_ORDER_SQL = f"""
WITH {sql.RECOMMENDATIONS}
SELECT (row_number() OVER (ORDER BY CASE priority WHEN 'ALTA' THEN 0 WHEN 'MEDIA' THEN 1 WHEN 'BAJA' THEN 2 ELSE 3 END,
        reorder_units DESC, store_id, product_id))::INTEGER AS position, store_id, product_id, reorder_units, priority
FROM recommendations
"""


def _first_products(forecasts: DataFrame, n: int = 5) -> DataFrame:
    return reports.options(forecasts, "product_id").where(F.col("position") <= n).select("value")


def _selected(spark: SparkSession, base_dir: str, published: str | None) -> DataFrame:
    fc = _forecasts(spark, base_dir, published)
    stores = fc.where(F.col("store_id").isNotNull()).select("store_id").distinct()
    return reports.select_in(fc, stores, _first_products(fc))


def multi_select_filter(spark: SparkSession, base_dir: str, published: str | None = None) -> DataFrame:
    """Forecasts of all stores for the first five products."""
    return _selected(spark, base_dir, published).select("date", "store_id", "product_id", "category", "forecast_units")


_SELECTED = """
sel AS (
  SELECT * FROM forecasts
  WHERE store_id IN (SELECT store_id FROM forecasts WHERE store_id IS NOT NULL)
    AND product_id IN (SELECT DISTINCT product_id FROM forecasts WHERE product_id IS NOT NULL ORDER BY product_id LIMIT 5)
)"""

MULTI_SELECT_SQL = f"""
WITH {sql.FORECASTS}, {_SELECTED}
SELECT date, store_id, product_id, category, forecast_units FROM sel
"""


def forecast_series(spark: SparkSession, base_dir: str, published: str | None = None) -> DataFrame:
    """The selected forecasts as dated series per product and store, numbered in order."""
    sel = _selected(spark, base_dir, published)
    return reports.add_position(sel, ["product_id", "store_id", "date"]).select(
        "position", "product_id", "store_id", "date", "forecast_units"
    )


FORECAST_SERIES_SQL = f"""
WITH {sql.FORECASTS}, {_SELECTED}
SELECT (row_number() OVER (ORDER BY product_id, store_id, date))::INTEGER AS position, product_id, store_id, date, forecast_units
FROM sel
"""


def dashboard_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total forecast, active products and stores, and total units to reorder, in one row.

    The forecasts are written once and both figures read that copy, as a
    dashboard reads the published tables.
    """
    fc = materialize(spark, common.levelled_forecasts(common.levelled_features(spark, base_dir)), "forecasts")
    return reports.kpis(fc.drop("stock_level"), replenish.replenish_levelled(fc))


DASHBOARD_KPIS_SQL = f"""
WITH {sql.RECOMMENDATIONS}
SELECT coalesce((SELECT sum(forecast_units) FROM forecasts), 0.0)::DOUBLE AS total_forecast,
       (SELECT count(DISTINCT product_id) FROM forecasts)::BIGINT AS products,
       (SELECT count(DISTINCT store_id) FROM forecasts)::BIGINT AS stores,
       coalesce((SELECT sum(reorder_units) FROM recommendations), 0.0)::DOUBLE AS total_reorder
"""


def filter_forecasts(spark: SparkSession, base_dir: str, published: str | None = None) -> DataFrame:
    """The busiest store's first 100 forecasts in key order."""
    fc = _forecasts(spark, base_dir, published)
    return reports.find(fc, store=_busiest(fc, "store_id"), limit=100)


FILTER_FORECASTS_SQL = f"""
WITH {sql.FORECASTS},
busiest AS (SELECT store_id FROM forecasts WHERE store_id IS NOT NULL GROUP BY store_id ORDER BY count(*) DESC, store_id LIMIT 1)
SELECT * FROM forecasts WHERE store_id = (SELECT store_id FROM busiest) ORDER BY date, store_id, product_id LIMIT 100
"""


def product_lookup(spark: SparkSession, base_dir: str, published: str | None = None) -> DataFrame:
    """The busiest product's first 100 forecasts; an unknown product is an error."""
    fc = _forecasts(spark, base_dir, published)
    return reports.for_product(fc, _busiest(fc, "product_id"), limit=100)


PRODUCT_LOOKUP_SQL = f"""
WITH {sql.FORECASTS},
busiest AS (SELECT product_id FROM forecasts WHERE product_id IS NOT NULL GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 1)
SELECT * FROM forecasts WHERE product_id = (SELECT product_id FROM busiest) ORDER BY date, store_id LIMIT 100
"""


def priority_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 100 urgent recommendations by store and product."""
    return reports.by_priority(common.recommendations(spark, base_dir), "ALTA", 100)


PRIORITY_FILTER_SQL = f"""
WITH {sql.RECOMMENDATIONS}
SELECT * FROM recommendations WHERE priority = 'ALTA' ORDER BY store_id, product_id LIMIT 100
"""


def category_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast units per category, largest first."""
    return reports.category_demand(common.forecast_table(spark, base_dir))


CATEGORY_DEMAND_SQL = f"""
WITH {sql.FORECASTS},
t AS (SELECT coalesce(category, 'Sin categoria') AS category, round_even(sum(forecast_units), 2) AS forecast_units
      FROM forecasts GROUP BY 1)
SELECT category, forecast_units, (row_number() OVER (ORDER BY forecast_units DESC NULLS LAST, category))::INTEGER AS rank FROM t
"""


def total_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total forecast units over all forecasts."""
    return reports.total(common.forecast_table(spark, base_dir), "forecast_units")


TOTAL_FORECAST_SQL = f"WITH {sql.FORECASTS} SELECT coalesce(sum(forecast_units), 0.0)::DOUBLE AS total FROM forecasts"


def active_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct products and stores with forecasts."""
    return reports.active_counts(common.forecast_table(spark, base_dir))


ACTIVE_COUNTS_SQL = f"""
WITH {sql.FORECASTS}
SELECT count(DISTINCT product_id)::BIGINT AS products, count(DISTINCT store_id)::BIGINT AS stores FROM forecasts
"""


def total_reorder(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total units to reorder over all recommendations."""
    return reports.total(common.recommendations(spark, base_dir), "reorder_units")


TOTAL_REORDER_SQL = f"WITH {sql.RECOMMENDATIONS} SELECT coalesce(sum(reorder_units), 0.0)::DOUBLE AS total FROM recommendations"


def distinct_options(spark: SparkSession, base_dir: str, published: str | None = None) -> DataFrame:
    """Store and product choices for a selector, with the default choices marked."""
    fc = _forecasts(spark, base_dir, published)
    stores = reports.options(fc, "store_id").select(
        F.lit("store").alias("kind"), "value", "position", F.lit(True).alias("is_default")
    )
    products = reports.options(fc, "product_id").select(
        F.lit("product").alias("kind"), "value", "position", (F.col("position") <= 5).alias("is_default")
    )
    return stores.unionByName(products)


DISTINCT_OPTIONS_SQL = f"""
WITH {sql.FORECASTS}
SELECT 'store' AS kind, store_id AS value, (row_number() OVER (ORDER BY store_id))::INTEGER AS position, true AS is_default
FROM (SELECT DISTINCT store_id FROM forecasts WHERE store_id IS NOT NULL)
UNION ALL
SELECT 'product', product_id, (row_number() OVER (ORDER BY product_id))::INTEGER AS p, p <= 5
FROM (SELECT DISTINCT product_id FROM forecasts WHERE product_id IS NOT NULL)
"""


def product_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast units per date and product, summed over stores."""
    return reports.product_timeline(common.forecast_table(spark, base_dir))


PRODUCT_TIMELINE_SQL = f"""
WITH {sql.FORECASTS}
SELECT date, product_id, sum(forecast_units)::DOUBLE AS forecast_units FROM forecasts GROUP BY date, product_id
"""


def store_reorder_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per store: series planned, series to reorder, units to reorder and urgent series."""
    return reports.store_reorder_summary(common.recommendations(spark, base_dir))


STORE_REORDER_SUMMARY_SQL = f"""
WITH {sql.RECOMMENDATIONS}
SELECT store_id, count(*)::BIGINT AS series, count(*) FILTER (WHERE reorder_units > 0)::BIGINT AS series_to_reorder,
       coalesce(sum(reorder_units), 0.0)::DOUBLE AS units_to_reorder,
       count(*) FILTER (WHERE priority = 'ALTA')::BIGINT AS urgent_series
FROM recommendations GROUP BY store_id
"""
