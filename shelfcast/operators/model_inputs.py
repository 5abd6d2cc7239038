"""Upkeep of the model's inputs: weather gaps filled, and drift away from the training data."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.config import DEFAULTS

DRIFT_INPUTS = ("temperature", "rain_mm", "promo_active", "discount", "event_impact", "units_lag_7", "units_mean_7", "stock")


def fill_weather(current: DataFrame, weather: DataFrame) -> DataFrame:
    """A temperature and rainfall for each store's sales day, from cleaned readings.

    A missing temperature is the mean of the city's readings of the day, else
    the value on the straight line between the store's nearest readings (or
    the nearest one, if all lie on one side), else null. ``source`` says which.
    Missing rainfall is the city's mean of the day, else 0. Filled values are
    never used to fill others.
    """
    days = current.groupBy("date", "store_id").agg(F.min("city").alias("city"))
    own = weather.select("date", "store_id", F.col("temperature").alias("t"), F.col("rain_mm").alias("r"))
    city = weather.groupBy("date", "city").agg(F.avg("temperature").alias("city_t"), F.avg("rain_mm").alias("city_r"))

    # A store has one row per day at most, so its window is bounded by the days covered.
    by_day = Window.partitionBy("store_id").orderBy("date")
    reading = F.when(F.col("t").isNotNull(), F.struct("date", "t"))
    placed = (
        own.join(days.withColumn("sold", F.lit(True)), ["date", "store_id"], "full")
        .withColumn("before", F.last(reading, ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("after", F.first(reading, ignorenulls=True).over(by_day.rowsBetween(1, Window.unboundedFollowing)))
        .where("sold")
    )
    part = F.datediff("date", "before.date") / F.datediff("after.date", "before.date")
    line = F.coalesce(F.col("before.t") + (F.col("after.t") - F.col("before.t")) * part, "before.t", "after.t")
    source = F.when(F.col("t").isNotNull(), "own").when(F.col("city_t").isNotNull(), "city").when(line.isNotNull(), "line").otherwise("none")
    return placed.join(city, ["date", "city"], "left").select(
        "date",
        "store_id",
        "city",
        F.coalesce("t", "city_t", line).alias("temperature"),
        F.coalesce("r", "city_r", F.lit(0.0)).alias("rain_mm"),
        source.alias("source"),
    )


def running_total(counts: DataFrame, keys: Sequence[str], value: str, columns: Sequence[str]) -> DataFrame:
    """Replaces each of ``columns`` by its sum over all rows of the same ``keys`` up to the row's ``value``.

    Values are summed within whole numbers first, and these then get the total
    of the smaller ones, so that no task has to hold all values of a key.
    """
    keys = list(keys)
    binned = counts.withColumn("_bin", F.floor(value))
    smaller = Window.partitionBy(*keys).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = binned.groupBy(*keys, "_bin").agg(*[F.sum(c).alias(f"_{c}") for c in columns])
    offsets = bins.select(*keys, "_bin", *[F.coalesce(F.sum(f"_{c}").over(smaller), F.lit(0)).alias(f"_{c}") for c in columns])
    within = Window.partitionBy(*keys, "_bin").orderBy(value)
    summed = binned.withColumns({c: F.sum(c).over(within) for c in columns}).join(offsets, [*keys, "_bin"])
    return summed.withColumns({c: F.col(c) + F.col(f"_{c}") for c in columns}).drop("_bin", *[f"_{c}" for c in columns])


def input_drift(features: DataFrame, cutoff: dt.date = DEFAULTS.cutoff, inputs: Sequence[str] = DRIFT_INPUTS) -> DataFrame:
    """How far each month's inputs from ``cutoff`` on lie from those before it.

    ``distance`` is the largest difference between the shares of training
    values and of the month's values up to any one value (Kolmogorov-Smirnov),
    so it doesn't depend on an input's unit. It is null if either side has no
    values; nulls are reported in ``null_share``.
    """
    month = F.when(F.col("date") >= F.lit(cutoff), F.trunc("date", "month"))
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in inputs]))
    seen = features.where("date is not null").select(month.alias("month"), cells.alias("x"))
    # Equal values are one row from here on.
    counts = seen.groupBy("month", "x.feature", "x.value").agg(F.count(F.lit(1)).alias("n"))

    totals = counts.groupBy("month", "feature").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("rows"), F.sum("n").alias("all")
    )
    months = totals.where("month is not null")
    trained = totals.where("month is null").select("feature", F.col("rows").alias("trained"))
    known = counts.where("value is not null")
    none = F.lit(0).cast("long")
    past = known.where("month is null").drop("month").join(months.select("month", "feature"), "feature")
    both = past.select("month", "feature", "value", F.col("n").alias("old"), none.alias("new")).unionByName(
        known.where("month is not null").select("month", "feature", "value", none.alias("old"), F.col("n").alias("new"))
    )
    merged = both.groupBy("month", "feature", "value").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    up_to = running_total(merged, ["month", "feature"], "value", ["old", "new"])
    ends = up_to.join(months, ["month", "feature"]).join(trained, "feature").where("rows > 0 and trained > 0")
    distance = ends.groupBy("month", "feature").agg(F.max(F.abs(F.col("old") / F.col("trained") - F.col("new") / F.col("rows"))).alias("distance"))
    return months.join(distance, ["month", "feature"], "left").select(
        "month", "feature", "rows", (1 - F.col("rows") / F.col("all")).alias("null_share"), "distance"
    )
