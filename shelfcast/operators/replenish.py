"""From forecasts and stock history to prioritised reorder quantities.

The horizon starts at the first forecast day over all series; that single
date is a scalar subquery of the same lazy plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.config import DEFAULTS
from shelfcast.functions import rules
from shelfcast.operators.cleaning import SERIES_KEY

DEMAND_KEY = ("store_id", "product_id", "category")


def first_date(forecasts: DataFrame) -> DataFrame:
    """One row: the earliest forecast date, null without forecasts."""
    return forecasts.agg(F.min(F.to_date("date")).alias("first_date"))


def first_days(forecasts: DataFrame, days: int = DEFAULTS.horizon_days) -> DataFrame:
    """Forecast rows dated within ``days`` calendar days from the global first date."""
    start = first_date(forecasts).scalar()
    return forecasts.where(F.to_date("date") <= F.date_add(start, days - 1))


def horizon_demand(forecasts: DataFrame, days: int = DEFAULTS.horizon_days) -> DataFrame:
    """Sum of the rounded forecasts per store, product and category over the horizon."""
    return (
        first_days(forecasts, days)
        .groupBy(*DEMAND_KEY)
        .agg(F.sum("forecast_units").cast("double").alias("demand"))
    )


def stock_level(current: DataFrame, how: str = "max") -> DataFrame:
    """Stock per series: the all-time maximum (``max``) or the latest dated value (``latest``)."""
    if how == "max":
        agg = F.max("stock")
    elif how == "latest":
        agg = F.max_by("stock", F.when(F.col("stock").isNotNull(), F.col("date")))
    else:
        raise ValueError(f"how must be 'max' or 'latest', not {how!r}")
    return current.groupBy(*SERIES_KEY).agg(agg.alias("stock"))


def with_stock(demand: DataFrame, stock: DataFrame) -> DataFrame:
    """Attaches each series' stock to its horizon demand; null when unknown."""
    return demand.join(stock, list(SERIES_KEY), "left")


def add_target(df: DataFrame, cover: float = DEFAULTS.cover) -> DataFrame:
    return df.withColumn("target_stock", rules.target_stock("demand", cover))


def add_reorder(df: DataFrame) -> DataFrame:
    return df.withColumn("reorder_units", rules.reorder_units("target_stock", "stock"))


def add_priority(
    df: DataFrame, ratio: float = DEFAULTS.urgent_ratio, labels: tuple[str, str, str] = DEFAULTS.priority_labels
) -> DataFrame:
    return df.withColumn("priority", rules.priority("reorder_units", "demand", ratio, labels))


def with_series_stock(rows: DataFrame, how: str = "max", name: str = "stock_level") -> DataFrame:
    """Adds each series' stock level to every one of its rows, as a window over the series.

    On rows already partitioned by series (the lag and trailing-mean window),
    this needs no further shuffle, so forecasts and stock come from one pass.
    """
    series = Window.partitionBy(*SERIES_KEY)
    if how == "max":
        level = F.max("stock").over(series)
    elif how == "latest":
        level = F.max_by("stock", F.when(F.col("stock").isNotNull(), F.col("date"))).over(series)
    else:
        raise ValueError(f"how must be 'max' or 'latest', not {how!r}")
    return rows.withColumn(name, level)


def _finish(plan: DataFrame, cover: float, ratio: float) -> DataFrame:
    plan = add_priority(add_reorder(add_target(plan, cover)), ratio)
    return plan.select(
        "store_id",
        "product_id",
        "category",
        F.col("demand").cast("double").alias("demand"),
        F.col("stock").cast("double").alias("stock"),
        F.col("target_stock").cast("double").alias("target_stock"),
        F.col("reorder_units").cast("double").alias("reorder_units"),
        "priority",
    )


def replenish_levelled(
    forecasts: DataFrame,
    days: int = DEFAULTS.horizon_days,
    cover: float = DEFAULTS.cover,
    ratio: float = DEFAULTS.urgent_ratio,
    level: str = "stock_level",
) -> DataFrame:
    """Recommendations from forecast rows that already carry their series' stock level."""
    demand = (
        first_days(forecasts, days)
        .groupBy(*DEMAND_KEY)
        .agg(F.sum("forecast_units").cast("double").alias("demand"), F.max(level).alias("stock"))
    )
    return _finish(demand, cover, ratio)


def replenish(
    forecasts: DataFrame,
    current: DataFrame,
    days: int = DEFAULTS.horizon_days,
    cover: float = DEFAULTS.cover,
    ratio: float = DEFAULTS.urgent_ratio,
    stock_how: str = "max",
) -> DataFrame:
    """Recommendations: demand, stock, target, reorder units and priority per series."""
    demand = horizon_demand(forecasts, days)
    return _finish(with_stock(demand, stock_level(current, stock_how)), cover, ratio)
