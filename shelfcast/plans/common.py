"""Building blocks shared by the jobs in this package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import DEFAULTS
from shelfcast.operators import cleaning, features, forecasts, replenish
from shelfcast.sources.feeds import read_feed
from shelfcast.sources.tables import materialize


def sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_feed(spark, base_dir, "store_sales")


def current(spark: SparkSession, base_dir: str, columns=None) -> DataFrame:
    """Current-state sales, one row per (date, store, product)."""
    return cleaning.current_sales(sales(spark, base_dir), columns=columns)


def feature_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current sales with the feature table's columns (stock included)."""
    return features.feature_sales(sales(spark, base_dir))


def feature_table(spark: SparkSession, base_dir: str, current_rows: DataFrame | None = None) -> DataFrame:
    return features.features_from_current(
        feature_sales(spark, base_dir) if current_rows is None else current_rows,
        read_feed(spark, base_dir, "store_weather"),
        read_feed(spark, base_dir, "product_promos"),
        read_feed(spark, base_dir, "city_events"),
    )


def trailing_mean_scored(spark: SparkSession, base_dir: str, current_rows: DataFrame | None = None) -> DataFrame:
    """Feature rows from the cutoff on, predicted by the trailing mean."""
    return forecasts.trailing_mean_forecast(feature_table(spark, base_dir, current_rows), DEFAULTS.cutoff)


def forecast_table(spark: SparkSession, base_dir: str, current_rows: DataFrame | None = None) -> DataFrame:
    """The published forecast table from the trailing-mean forecaster."""
    return forecasts.to_forecasts(trailing_mean_scored(spark, base_dir, current_rows), "trailing_mean")


def levelled_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature table with each series' stock level (all-time maximum) on every row.

    The stock level is a window over the same series partitioning as the
    trailing mean, so it costs no extra scan or shuffle.
    """
    return replenish.with_series_stock(feature_table(spark, base_dir), "max")


def levelled_forecasts(feature_rows: DataFrame) -> DataFrame:
    """Trailing-mean forecast table from levelled feature rows, the stock level carried along."""
    scored = forecasts.trailing_mean_forecast(feature_rows, DEFAULTS.cutoff)
    return forecasts.to_forecasts(scored, "trailing_mean", carry=("stock_level",))


def recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recommendations from the trailing-mean forecasts and the stock history, in one pass over sales.

    The forecasts are written once, as both the first forecast day and the demand come from them.
    """
    demand = levelled_forecasts(levelled_features(spark, base_dir)).select("date", *replenish.DEMAND_KEY, "forecast_units", "stock_level")
    return replenish.replenish_levelled(materialize(spark, demand, "levelled_forecasts"))
