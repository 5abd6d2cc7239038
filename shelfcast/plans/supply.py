"""Jobs for purchasing: run-out dates and supplier orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import backtest, replenish, supply
from shelfcast.plans import common, sql
from shelfcast.session import job_dir
from shelfcast.sources import versions
from shelfcast.sources.feeds import read_feed
from shelfcast.sources.tables import materialize, read_table, table_path


def stock_runout(spark: SparkSession, base_dir: str) -> DataFrame:
    """The day on which each series runs out over the coming two weeks if nothing is delivered."""
    current = materialize(spark, common.current(spark, base_dir, ["units_sold", "stock"]), "runout_sales")
    forecast = backtest.recursive_mean_forecast(current)
    return supply.runout(forecast, replenish.stock_level(current, "latest"))


def supplier_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The recommended reorders as supplier orders, written as the ``supplier_orders`` table."""
    forecast = materialize(spark, common.levelled_forecasts(common.levelled_features(spark, base_dir)), "order_forecasts")
    first_day = forecast.agg(F.min(F.to_date("date"))).scalar()
    lines = supply.order_lines(replenish.replenish_levelled(forecast), read_feed(spark, base_dir, "product_supply"), first_day)
    path = table_path(job_dir(spark, "supplier_orders", base_dir), "supplier_orders")
    # The lines of an order lie together.
    versions.write(lines.repartition("store_id", "supplier_id").sortWithinPartitions("store_id", "supplier_id", "product_id"), path)
    return read_table(spark, path)


SUPPLIER_ORDER_LINES_SQL = f"""
WITH {sql.RECOMMENDATIONS},
wanted AS (SELECT store_id, product_id, sum(reorder_units) AS reorder_units FROM recommendations GROUP BY ALL HAVING sum(reorder_units) > 0),
terms AS (SELECT DISTINCT ON (product_id) * FROM product_supply ORDER BY product_id, updated_at DESC),
lines AS (
  SELECT w.*, t.supplier_id, t.lead_time_days, greatest(coalesce(t.pack_size, 1), 1) AS pack_size, coalesce(t.min_order_units, 0) AS least
  FROM wanted w LEFT JOIN terms t USING (product_id)),
packed AS (SELECT *, ceil(greatest(reorder_units, least) / pack_size)::BIGINT AS packs FROM lines)
SELECT store_id, supplier_id, product_id, reorder_units, pack_size, packs, packs * pack_size AS order_units,
       (SELECT min(date::DATE) FROM forecasts) - lead_time_days AS order_by,
       (sum(packs * pack_size) OVER (PARTITION BY store_id, supplier_id))::BIGINT AS order_total
FROM packed
"""
