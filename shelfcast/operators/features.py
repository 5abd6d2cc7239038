"""Calendar, lag and trailing-mean features, default filling and the feature table.

Lag and trailing mean count rows of a series, not days: they match day-based
features only on dense series (use :func:`shelfcast.operators.enrich.densify`
first for that). Both use one window specification, so Spark sorts each
series once for both. After the current-state dedupe a series holds at most
one row per day, so no series window can grow beyond the covered day span.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.config import DEFAULTS
from shelfcast.functions.dates import day_of_week, weekend_flag
from shelfcast.operators import cleaning, enrich

def series_window():
    """Rows of one (store, product) series in date order."""
    return Window.partitionBy("store_id", "product_id").orderBy("date")

# Value each feature takes when it is missing, before modelling.
FILL_DEFAULTS = {
    "promo_active": 0,
    "discount": 0.0,
    "event_impact": 0.0,
    "rain_mm": 0.0,
    "units_lag_7": 0,
    "units_mean_7": 0.0,
}

FEATURE_COLUMNS = (
    "date",
    "store_id",
    "product_id",
    "city",
    "category",
    "units_sold",
    "unit_price",
    "stock",
    "temperature",
    "rain_mm",
    "promo_active",
    "discount",
    "event_name",
    "event_impact",
    "year",
    "month",
    "day_of_week",
    "is_weekend",
    "units_lag_7",
    "units_mean_7",
)


def add_lag(df: DataFrame, col: str = "units_sold", n: int = DEFAULTS.lag_rows, name: str = "units_lag_7") -> DataFrame:
    """Value of ``col`` ``n`` rows earlier in the series; null on the first ``n`` rows."""
    return df.withColumn(name, F.lag(col, n).over(series_window()))


def add_trailing_mean(
    df: DataFrame, col: str = "units_sold", n: int = DEFAULTS.mean_rows, name: str = "units_mean_7"
) -> DataFrame:
    """Mean of the non-null ``col`` over up to ``n`` previous rows, the current row excluded."""
    return df.withColumn(name, F.avg(col).over(series_window().rowsBetween(-n, -1)))


def add_calendar(df: DataFrame, date: str = "date") -> DataFrame:
    """Year, month and day of week (1 = Sunday ... 7 = Saturday)."""
    return (
        df.withColumn("year", F.year(date))
        .withColumn("month", F.month(date))
        .withColumn("day_of_week", day_of_week(date))
    )


def add_weekend(df: DataFrame, date: str = "date") -> DataFrame:
    """``is_weekend`` = 1 on Saturday and Sunday, else 0 (also for a null date)."""
    return df.withColumn("is_weekend", weekend_flag(date))


def fill_defaults(df: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Missing promotion, discount, impact, rain, lag and mean values become zero.

    Temperature, stock and event name stay null on purpose.
    """
    d = dict(FILL_DEFAULTS if defaults is None else defaults)
    return df.fillna({k: v for k, v in d.items() if k in df.columns})


def sales_features(current: DataFrame) -> DataFrame:
    """Lag and trailing mean on current sales."""
    return add_trailing_mean(add_lag(current))


def joined_features(
    current: DataFrame, weather: DataFrame, promos: DataFrame, events: DataFrame
) -> DataFrame:
    """Current sales with covariates, calendar, lag and trailing mean; nothing filled yet."""
    base = current.select("date", "store_id", "product_id", "city", "category", "units_sold", "unit_price", "stock")
    joined = enrich.with_events(enrich.with_promotions(enrich.with_weather(base, weather), promos), events)
    return add_weekend(add_calendar(sales_features(joined)))


# Sales columns the feature table carries through the current-state dedupe.
FEATURE_SALES_COLUMNS = ("city", "category", "units_sold", "unit_price", "stock")


def feature_sales(sales: DataFrame) -> DataFrame:
    """Current sales with the columns the feature table needs.

    Jobs that also need stock levels reuse this frame, so Spark computes the
    dedupe once and reuses its shuffle for both.
    """
    return cleaning.current_sales(sales, columns=list(FEATURE_SALES_COLUMNS))


def features_from_current(current: DataFrame, weather: DataFrame, promos: DataFrame, events: DataFrame) -> DataFrame:
    """The feature table from current sales and the raw covariate feeds."""
    joined = joined_features(
        current,
        cleaning.latest_weather(weather),
        cleaning.clean_promotions(promos),
        cleaning.clean_city_events(events),
    )
    return fill_defaults(joined).select(*FEATURE_COLUMNS)


def build_features(sales: DataFrame, weather: DataFrame, promos: DataFrame, events: DataFrame) -> DataFrame:
    """The model's feature table from the raw feeds, one row per current sale."""
    return features_from_current(feature_sales(sales), weather, promos, events)


def time_split(df: DataFrame, cutoff: dt.date = DEFAULTS.cutoff, date: str = "date") -> tuple[DataFrame, DataFrame]:
    """Training rows dated before ``cutoff`` and test rows from it on; null dates in neither.

    Apply after the features are computed, so test rows keep their history.
    """
    c = F.lit(cutoff)
    return df.where(F.col(date) < c), df.where(F.col(date) >= c)
