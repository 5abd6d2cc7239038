"""Declared schemas of the raw feeds and of the published result tables.

Feeds are read with these schemas instead of inferring types, so a scan never
needs an extra pass and a changed upstream type fails loudly.
"""

from __future__ import annotations

from pyspark.sql import types as T

STORE_SALES = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("sale_date", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("units_sold", T.LongType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("stock", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

STORE_WEATHER = T.StructType(
    [
        T.StructField("obs_date", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("temperature", T.StringType()),
        T.StructField("rain_mm", T.StringType()),
        T.StructField("reported_at", T.TimestampType()),
    ]
)

PRODUCT_PROMOS = T.StructType(
    [
        T.StructField("promo_date", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("promo_active", T.IntegerType()),
        T.StructField("discount", T.DoubleType()),
        T.StructField("promo_type", T.StringType()),
    ]
)

CITY_EVENTS = T.StructType(
    [
        T.StructField("event_date", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_impact", T.DoubleType()),
    ]
)

EVENT_RULES = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("priority", T.IntegerType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day_from", T.IntegerType()),
        T.StructField("day_to", T.IntegerType()),
        T.StructField("impact", T.DoubleType()),
    ]
)

PRODUCT_SUPPLY = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("supplier_id", T.StringType()),
        T.StructField("lead_time_days", T.IntegerType()),
        T.StructField("pack_size", T.LongType()),
        T.StructField("min_order_units", T.LongType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

FEEDS = {
    "store_sales": STORE_SALES,
    "store_weather": STORE_WEATHER,
    "product_promos": PRODUCT_PROMOS,
    "city_events": CITY_EVENTS,
    "event_rules": EVENT_RULES,
    "product_supply": PRODUCT_SUPPLY,
    # The days ahead, in the layout of the past days' feeds.
    "weather_outlook": STORE_WEATHER,
    "planned_promos": PRODUCT_PROMOS,
    "planned_events": CITY_EVENTS,
}

# Date text column and entity id columns of each daily feed.
FEED_DATE_COLUMN = {
    "store_sales": "sale_date",
    "store_weather": "obs_date",
    "product_promos": "promo_date",
    "city_events": "event_date",
}
FEED_ID_COLUMNS = {
    "store_sales": ("store_id", "product_id", "city"),
    "store_weather": ("store_id", "city"),
    "product_promos": ("product_id",),
    "city_events": ("city",),
}

FORECASTS = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("forecast_units", T.DoubleType()),
        T.StructField("lower", T.DoubleType()),
        T.StructField("upper", T.DoubleType()),
        T.StructField("model", T.StringType()),
    ]
)
# Fields of FORECASTS that must never be null.
FORECASTS_REQUIRED = ("date", "store_id", "product_id", "category", "forecast_units")

RECOMMENDATIONS = T.StructType(
    [
        T.StructField("store_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("demand", T.DoubleType()),
        T.StructField("stock", T.DoubleType()),
        T.StructField("target_stock", T.DoubleType()),
        T.StructField("reorder_units", T.DoubleType()),
        T.StructField("priority", T.StringType()),
    ]
)

MODEL_METRICS = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("mae", T.DoubleType()),
        T.StructField("rmse", T.DoubleType()),
        T.StructField("r2", T.DoubleType()),
        T.StructField("trained_at", T.StringType()),
    ]
)

RESULTS = {
    "model_metrics": MODEL_METRICS,
    "forecasts": FORECASTS,
    "recommendations": RECOMMENDATIONS,
}

# Columns of each result table that hold identifiers or labels and stay text on load.
RESULT_TEXT_COLUMNS = ("store_id", "product_id", "model", "category", "priority", "date", "trained_at")
