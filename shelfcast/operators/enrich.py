"""Covariate joins, rule-based event tagging and the daily calendar spine.

The covariate joins are plain left equi-joins without hints. Covariate tables
are keyed by (day, entity) and grow with stores, products or cities, not with
sales rows, so Spark's planner broadcasts them while their measured size stays
under ``spark.sql.autoBroadcastJoinThreshold`` and falls back to a sort-merge
join beyond it. Adaptive execution then splits any skewed sales partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.cleaning import SERIES_KEY


def with_weather(sales: DataFrame, weather: DataFrame) -> DataFrame:
    """Adds the store's temperature and rain of the day; null when no reading matches."""
    w = weather.select("date", "store_id", "temperature", "rain_mm")
    return sales.join(w, ["date", "store_id"], "left")


def with_promotions(sales: DataFrame, promos: DataFrame) -> DataFrame:
    """Adds the product's promotion flag and discount of the day, the same in every store."""
    p = promos.select("date", "product_id", "promo_active", "discount")
    return sales.join(p, ["date", "product_id"], "left")


def with_events(sales: DataFrame, events: DataFrame) -> DataFrame:
    """Adds the local event and its impact by the row's city, compared exactly."""
    e = events.select("date", "city", "event_name", "event_impact")
    return sales.join(e, ["date", "city"], "left")


def tag_events(
    pairs: DataFrame,
    rules: DataFrame,
    default_name: str = "no_event",
    default_impact: float = 0.0,
) -> DataFrame:
    """Tags each (date, city) pair with the first matching calendar rule.

    A rule matches on the date's month, ``day_from <= day <= day_to``, and
    its city being null or equal to the pair's city. The lowest ``priority``
    wins, then the smallest ``rule_id``; pairs without a match get the default.
    The rule table is a small fixed calendar, so it is broadcast; the join is
    an equi-join on month with a range condition on the day.
    """
    r = F.broadcast(
        rules.select(
            F.col("month").alias("r_month"),
            F.col("day_from").alias("r_from"),
            F.col("day_to").alias("r_to"),
            F.col("city").alias("r_city"),
            F.col("priority").alias("r_priority"),
            F.col("rule_id").alias("r_id"),
            F.col("event_name").alias("r_name"),
            F.col("impact").alias("r_impact"),
        )
    )
    p = pairs.select("date", "city").withColumn("_month", F.month("date")).withColumn("_day", F.dayofmonth("date"))
    cond = (
        (p["_month"] == r["r_month"])
        & p["_day"].between(r["r_from"], r["r_to"])
        & (r["r_city"].isNull() | (r["r_city"] == p["city"]))
    )
    matched = p.join(r, cond, "left")
    tagged = matched.groupBy("date", "city").agg(
        F.min_by(F.struct("r_name", "r_impact"), F.struct("r_priority", "r_id")).alias("_w")
    )
    return tagged.select(
        "date",
        "city",
        F.coalesce(F.col("_w.r_name"), F.lit(default_name)).alias("event_name"),
        F.coalesce(F.col("_w.r_impact"), F.lit(float(default_impact))).alias("event_impact"),
    )


def densify(
    sales: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    value: str = "units_sold",
    fill_value: int = 0,
) -> DataFrame:
    """One row per day over each series' own first-to-last span.

    Days without a row get ``fill_value`` and ``filled = true``; a row whose
    value is null stays null. ``sales`` has at most one row per series and
    day. Each row looks ahead to the series' next day with ``lead`` and emits
    itself plus the missing days in between, so the whole step is one
    window over the series: no spine is built and joined back.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("date")
    value_type = sales.schema[value].dataType
    rows = sales.select("date", *keys, value).withColumn("_next", F.lead("date").over(w))
    gap = F.when(
        F.datediff("_next", "date") > 1, F.sequence(F.date_add("date", 1), F.date_sub("_next", 1))
    ).otherwise(F.array().cast("array<date>"))
    own = F.array(F.struct(F.col("date").alias("d"), F.col(value).alias("v"), F.lit(False).alias("filled")))
    filled = F.transform(gap, lambda d: F.struct(d.alias("d"), F.lit(fill_value).cast(value_type).alias("v"), F.lit(True).alias("filled")))
    days = rows.select(*keys, F.explode(F.concat(own, filled)).alias("_day"))
    return days.select(
        F.col("_day.d").alias("date"),
        *keys,
        F.col("_day.v").alias(value),
        F.col("_day.filled").alias("filled"),
    )


def event_pairs(sales: DataFrame) -> DataFrame:
    """Distinct (date, city) pairs of dated sales rows with a known city.

    ``sales`` has a parsed ``date``; every delivered row counts, not only the
    current one, so a correction that moved a sale to another city tags both.
    """
    return sales.where(F.col("date").isNotNull() & F.col("city").isNotNull()).select("date", "city").distinct()
