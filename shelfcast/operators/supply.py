"""What follows from forecasts and reorders: when stock runs out, and what to order from whom."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.rules import whole_units
from shelfcast.operators.cleaning import SERIES_KEY, latest, pick_one


def runout(forecast: DataFrame, stock: DataFrame) -> DataFrame:
    """Per series: its stock, the demand over all forecast days, and the first day on which demand exceeds the stock.

    ``forecast`` has a ``prediction`` per series and ``date``, rounded here to
    whole units; ``stock`` has at most one row per series. ``runout_date`` is
    null when the stock lasts, or isn't known.
    """
    days = forecast.select(*SERIES_KEY, "date", whole_units("prediction").alias("units"))
    so_far = F.sum("units").over(Window.partitionBy(*SERIES_KEY).orderBy("date").rowsBetween(Window.unboundedPreceding, 0))
    rows = days.withColumn("so_far", so_far).join(stock, list(SERIES_KEY), "left")
    return rows.groupBy(*SERIES_KEY).agg(
        F.first("stock").alias("stock"),
        F.sum("units").alias("demand"),
        F.min(F.when(F.col("so_far") > F.col("stock"), F.col("date"))).alias("runout_date"),
    )


def order_lines(recommendations: DataFrame, terms: DataFrame, first_day: Column) -> DataFrame:
    """One order line per store and product to reorder, in whole packs and not below the minimum.

    ``terms`` are the raw purchasing terms; the latest of a product hold.
    Without terms, or with a pack size below 1, a pack is one unit. The order is
    placed ``lead_time_days`` before ``first_day``. All lines of a store and
    supplier form one order, and ``order_total`` is its size in units.
    """
    wanted = recommendations.groupBy(*SERIES_KEY).agg(F.sum("reorder_units").alias("reorder_units")).where(F.col("reorder_units") > 0)
    current = pick_one(terms, ["product_id"], [latest("updated_at")])
    lines = wanted.join(current, "product_id", "left").withColumn("pack_size", F.greatest(F.coalesce("pack_size", F.lit(1)), F.lit(1)))
    least = F.greatest(F.col("reorder_units"), F.coalesce("min_order_units", F.lit(0)).cast("double"))
    lines = lines.withColumn("packs", F.ceil(least / F.col("pack_size")).cast("long"))
    lines = lines.withColumn("order_units", F.col("packs") * F.col("pack_size"))
    return lines.select(
        "store_id",
        "supplier_id",
        "product_id",
        "reorder_units",
        "pack_size",
        "packs",
        "order_units",
        F.date_sub(first_day, F.col("lead_time_days")).alias("order_by"),
        F.sum("order_units").over(Window.partitionBy("store_id", "supplier_id")).alias("order_total"),
    )
