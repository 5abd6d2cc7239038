"""Backtests and multi-step forecasts that stay inside Spark.

Rolling-origin evaluation numbers each test row by the weekly origin it
falls under and joins it to that origin's training mean; the per-origin means
come from daily sums (one row per day), so no row is scored twice and no
Python loop issues one job per origin. The recursive forecast runs on each
series' last seven values with array functions, in parallel over series.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def weekly_origins(spark, first: dt.date, last: dt.date, step_days: int = 7) -> DataFrame:
    """Origins ``first``, ``first + step`` ... while not after ``last``."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr(f"INTERVAL {step_days} DAYS"))).alias("origin")
    )


def rolling_origin_mean(rows: DataFrame, first: dt.date, last: dt.date, step_days: int = 7, label: str = "units_sold") -> DataFrame:
    """Per origin: the training-mean model fitted on rows before it, scored on the next ``step_days`` days.

    ``rows`` have ``date`` and a non-null ``label``. Returns origin, rows,
    mae and rmse (null when an origin has no rows to score).
    """
    spark = rows.sparkSession
    origins = weekly_origins(spark, first, last, step_days)
    daily = rows.groupBy("date").agg(F.sum(F.col(label).cast("double")).alias("_s"), F.count(F.lit(1)).alias("_n"))
    # Training mean per origin over all earlier days; daily totals are one row per day.
    means = (
        origins.join(daily, F.col("date") < F.col("origin"), "left")
        .groupBy("origin")
        .agg((F.sum("_s") / F.sum("_n")).alias("_mean"))
    )
    offset = F.datediff(F.col("date"), F.lit(first))
    bucket = F.date_add(F.lit(first), (F.floor(offset / step_days) * step_days).cast("int"))
    scored = rows.where((F.col("date") >= F.lit(first)) & (F.col("date") <= F.date_add(F.lit(last), step_days - 1))).withColumn(
        "origin", bucket
    )
    # Origins are bounded by the requested range, so their means are broadcast.
    err = F.col(label).cast("double") - F.col("_mean")
    per = scored.join(F.broadcast(means), "origin").groupBy("origin").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse")
    )
    return origins.join(per, "origin", "left").select(
        "origin", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"), "mae", "rmse"
    )


def recursive_mean_forecast(
    current: DataFrame, horizon: int = 14, window: int = 7, label: str = "units_sold", last_day: Column | None = None
) -> DataFrame:
    """Forecast ``horizon`` days past the last sales day by feeding each mean back as history.

    Per series, the last ``window`` non-null values are gathered in date
    order (at most ``window`` per series); each step predicts the mean of the
    last ``window`` values of the history and appends it. Dates count from the
    last sales day over all series; pass ``last_day`` when a cheaper
    expression of it is at hand.
    """
    known = current.where(F.col(label).isNotNull()).select("store_id", "product_id", "date", F.col(label).cast("double").alias("v"))
    recent = known.withColumn(
        "_r", F.row_number().over(Window.partitionBy("store_id", "product_id").orderBy(F.col("date").desc()))
    ).where(F.col("_r") <= window)
    hist = recent.groupBy("store_id", "product_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("date", "v"))), lambda s: s["v"]).alias("hist")
    )

    def mean_of_last(arr):
        n = F.least(F.size(arr), F.lit(window))
        tail = F.slice(arr, -n, n)
        return F.aggregate(tail, F.lit(0.0), lambda acc, x: acc + x) / n

    start = F.struct(F.col("hist").alias("hist"), F.array().cast("array<double>").alias("preds"))
    steps = F.aggregate(
        F.sequence(F.lit(1), F.lit(horizon)),
        start,
        lambda acc, _h: F.struct(
            F.concat(acc["hist"], F.array(mean_of_last(acc["hist"]))).alias("hist"),
            F.concat(acc["preds"], F.array(mean_of_last(acc["hist"]))).alias("preds"),
        ),
    )
    preds = hist.select("store_id", "product_id", F.posexplode(steps["preds"]).alias("_pos", "prediction"))
    if last_day is None:
        last_day = current.agg(F.max("date")).scalar()
    return preds.select(
        "store_id",
        "product_id",
        (F.col("_pos") + 1).cast("int").alias("h"),
        F.date_add(last_day, (F.col("_pos") + 1).cast("int")).alias("date"),
        "prediction",
    )
