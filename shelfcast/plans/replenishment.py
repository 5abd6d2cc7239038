"""Jobs of the replenishment chain: forecast table, horizon, stock and reorders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import DEFAULTS
from shelfcast.operators import forecasts, replenish
from shelfcast.plans import common, sql
from shelfcast.session import job_dir
from shelfcast.sources import tables


def forecast_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rounded trailing-mean forecast with its 82 % / 118 % band, per test row."""
    scored = forecasts.add_band(common.trailing_mean_scored(spark, base_dir))
    return scored.select("date", "store_id", "product_id", "prediction", "forecast_units", "lower", "upper")


def forecast_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The forecast table, written as the ``forecasts`` result table and read back."""
    out = common.forecast_table(spark, base_dir)
    return tables.replace_and_read(spark, out, "forecasts", job_dir(spark, "forecast_export", base_dir))


def first_forecast_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Start of the replenishment horizon: the earliest forecast date."""
    return replenish.first_date(common.forecast_table(spark, base_dir))


def horizon_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast rows within seven calendar days of the first forecast date."""
    kept = replenish.first_days(common.forecast_table(spark, base_dir), DEFAULTS.horizon_days)
    return kept.select("date", "store_id", "product_id", "category", "forecast_units")


def horizon_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven-day demand per store, product and category."""
    return replenish.horizon_demand(common.forecast_table(spark, base_dir), DEFAULTS.horizon_days)


def stock_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock per series as the maximum over all history."""
    return replenish.stock_level(common.current(spark, base_dir, columns=["stock"]), "max")


def _demand_and_stock(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    cur = common.feature_sales(spark, base_dir)
    demand = replenish.horizon_demand(common.forecast_table(spark, base_dir, cur), DEFAULTS.horizon_days)
    return demand, replenish.stock_level(cur, "max")


def latest_stock_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock per series as the value on the latest dated row with a known stock."""
    return replenish.stock_level(common.current(spark, base_dir, columns=["stock"]), "latest")


def _demand_with_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    return replenish.with_stock(*_demand_and_stock(spark, base_dir))


def join_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Horizon demand with each series' stock level."""
    return _demand_with_stock(spark, base_dir).select("store_id", "product_id", "category", "demand", "stock")


def target_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Target stock: 120 % of horizon demand, in whole units."""
    demand = replenish.horizon_demand(common.forecast_table(spark, base_dir), DEFAULTS.horizon_days)
    return replenish.add_target(demand).select("store_id", "product_id", "category", "demand", "target_stock")


def reorder_quantity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units to reorder per series."""
    plan = replenish.add_reorder(replenish.add_target(_demand_with_stock(spark, base_dir)))
    return plan.select("store_id", "product_id", "category", "target_stock", "stock", "reorder_units")


def reorder_priority(spark: SparkSession, base_dir: str) -> DataFrame:
    """Urgency label per series."""
    plan = replenish.add_priority(replenish.add_reorder(replenish.add_target(_demand_with_stock(spark, base_dir))))
    return plan.select("store_id", "product_id", "category", "demand", "reorder_units", "priority")


def replenishment_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each store should reorder for the next seven days, and how urgently.

    Written as the ``recommendations`` result table and read back.
    """
    plan = common.recommendations(spark, base_dir)
    return tables.replace_and_read(spark, plan, "recommendations", job_dir(spark, "replenishment_plan", base_dir))


FORECAST_BAND_SQL = f"""
WITH {sql.FEATURE_TABLE}
SELECT date, store_id, product_id, units_mean_7 AS prediction, round(units_mean_7)::DOUBLE AS forecast_units,
       round(0.82 * units_mean_7)::DOUBLE AS lower, round(1.18 * units_mean_7)::DOUBLE AS upper
FROM feature_table WHERE date >= DATE '2025-10-01'
"""

FORECAST_EXPORT_SQL = f"WITH {sql.FORECASTS} SELECT * FROM forecasts"

FIRST_FORECAST_DATE_SQL = f"WITH {sql.FORECASTS} SELECT min(date::DATE) AS first_date FROM forecasts"

HORIZON_FILTER_SQL = f"""
WITH {sql.RECOMMENDATIONS}
SELECT date, store_id, product_id, category, forecast_units FROM horizon
"""

HORIZON_DEMAND_SQL = f"WITH {sql.RECOMMENDATIONS} SELECT * FROM demand"

STOCK_LEVEL_SQL = f"""
WITH {sql.CURRENT_SALES}
SELECT store_id, product_id, max(stock) AS stock FROM current_sales GROUP BY store_id, product_id
"""

LATEST_STOCK_LEVEL_SQL = f"""
WITH {sql.CURRENT_SALES}
SELECT store_id, product_id, arg_max(stock, date) FILTER (WHERE stock IS NOT NULL) AS stock
FROM current_sales GROUP BY store_id, product_id
"""

JOIN_STOCK_SQL = f"""
WITH {sql.RECOMMENDATIONS}
SELECT d.store_id, d.product_id, d.category, d.demand, s.stock
FROM demand d LEFT JOIN stock_level s USING (store_id, product_id)
"""

TARGET_STOCK_SQL = f"WITH {sql.RECOMMENDATIONS} SELECT store_id, product_id, category, demand, target_stock FROM planned"

REORDER_QUANTITY_SQL = f"""
WITH {sql.RECOMMENDATIONS}
SELECT r.store_id, r.product_id, r.category, r.target_stock, s.stock, r.reorder_units
FROM recommendations r LEFT JOIN stock_level s USING (store_id, product_id)
"""

REORDER_PRIORITY_SQL = f"""
WITH {sql.RECOMMENDATIONS}
SELECT store_id, product_id, category, demand, reorder_units, priority FROM recommendations
"""

REPLENISHMENT_PLAN_SQL = f"WITH {sql.RECOMMENDATIONS} SELECT * FROM recommendations"
