"""Streaming jobs over the sales feed, run to completion on the files present.

Each job reads ``store_sales.parquet`` under ``base_dir`` as a file stream,
and returns the resulting table. Its tables and checkpoint stay in one folder
per feed folder, so a job that was stopped, or is run again, goes on where it
left off and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import cleaning
from shelfcast.plans.quality import UPSERT_COLUMNS
from shelfcast.session import job_dir
from shelfcast.sources.feeds import feed_path, read_feed
from shelfcast.sources.tables import read_table
from shelfcast.streaming import sales_stream, state
from shelfcast.streaming.sales_stream import exact_glob
from shelfcast.operators.features import FEATURE_COLUMNS
from shelfcast.plans import sql


def incremental_sales_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current-state sales table kept up to date from the feed read as a stream."""
    root = job_dir(spark, "incremental_sales_load", base_dir)
    sales_stream.load_current_sales(
        spark, exact_glob(feed_path(base_dir, "store_sales")), f"{root}/table", f"{root}/checkpoint"
    )
    return state.state_rows(spark, f"{root}/table").select(*UPSERT_COLUMNS)


def streaming_store_day_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily units, revenue and product rows per store, kept from the feed read as a stream."""
    root = job_dir(spark, "store_day_totals", base_dir)
    sales_stream.load_store_day_totals(
        spark, exact_glob(feed_path(base_dir, "store_sales")), f"{root}/state", f"{root}/totals", f"{root}/checkpoint"
    )
    return read_table(spark, f"{root}/totals").select("date", "store_id", "units", "revenue", "products")


def incremental_feature_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature table kept equal to a full rebuild as sales loads arrive."""
    root = job_dir(spark, "feature_refresh", base_dir)
    sales_stream.refresh_features(
        spark,
        exact_glob(feed_path(base_dir, "store_sales")),
        f"{root}/state",
        f"{root}/features",
        f"{root}/checkpoint",
        cleaning.latest_weather(read_feed(spark, base_dir, "store_weather")),
        cleaning.clean_promotions(read_feed(spark, base_dir, "product_promos")),
        cleaning.clean_city_events(read_feed(spark, base_dir, "city_events")),
    )
    return read_table(spark, f"{root}/features").select(*FEATURE_COLUMNS).select(
        "date", "store_id", "product_id", "units_sold", "units_lag_7", "units_mean_7"
    )


STORE_DAY_TOTALS_SQL = f"""
WITH {sql.CURRENT_SALES}
SELECT date, store_id, sum(units_sold)::BIGINT AS units, sum(revenue) AS revenue, count(*)::BIGINT AS products
FROM current_sales GROUP BY date, store_id
"""

REFRESHED_FEATURES_SQL = f"""
WITH {sql.FEATURE_TABLE}
SELECT date, store_id, product_id, units_sold, units_lag_7, units_mean_7 FROM feature_table
"""
