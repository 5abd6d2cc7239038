"""Forecasts of the days after the data with a fitted linear model.

The coming weather, promotions and events are known from the plans, but the lag
and the trailing mean of a day depend on the days before it, which are forecasts
themselves. So each series is forecast day by day: every prediction joins the
series' last values before the next day is predicted. All of that happens within
one array expression per series, so series are forecast in parallel and no step
of the horizon needs a job of its own.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.config import DEFAULTS, ForecastConfig
from shelfcast.operators import enrich, features, models
from shelfcast.operators.cleaning import SERIES_KEY, clean_city_events, clean_promotions, latest_weather

HORIZON = 14
WINDOW = 7  # earlier rows that the lag and the trailing mean reach back
#: Model inputs that follow from earlier days of the series.
LAG, MEAN = "units_lag_7", "units_mean_7"
#: The model's inputs: all but the stock, which nobody knows in advance.
FORWARD_FEATURES = tuple(c for c in DEFAULTS.features if c != "stock")


@dataclass
class LinearDemand:
    """A linear demand model: category indices, an intercept and a weight per input."""

    index: models.CategoryIndex
    intercept: float
    weights: dict[str, float]

    def known_part(self) -> Column:
        """The prediction without what the lag and the trailing mean add."""
        part = F.lit(self.intercept)
        for name, weight in self.weights.items():
            if name not in (LAG, MEAN):
                part = part + F.lit(weight) * F.col(name)
        return part


def fit_linear(rows: DataFrame, inputs: Sequence[str] = FORWARD_FEATURES, config: ForecastConfig = DEFAULTS) -> LinearDemand:
    """Least squares of daily units on feature rows whose units and temperature are known.

    Categories are indexed by their frequency in all of ``rows``, which are read several times.
    """
    index = models.fit_index(rows)
    usable = rows.where(F.col("units_sold").isNotNull() & F.col("temperature").isNotNull())
    model = models.estimator("linear_regression", config).fit(models.assembler(inputs).transform(index.add(usable)))
    return LinearDemand(index, float(model.intercept), dict(zip(inputs, map(float, model.coefficients))))


def series_ends(current: DataFrame) -> DataFrame:
    """Per series with any known units: city and category of its latest sale, and its last units, oldest first.

    ``current`` has one row per series and day. ``recent`` always has WINDOW
    entries; unknown units, and rows before the first, are null.
    """
    series = Window.partitionBy(*SERIES_KEY)
    placed = current.select(*SERIES_KEY, "date", "city", "category", F.col("units_sold").cast("double").alias("units")).select(
        "*", F.row_number().over(series.orderBy(F.desc("date"))).alias("back"), F.count("units").over(series).alias("known")
    )
    last = placed.where((F.col("back") <= WINDOW) & (F.col("known") > 0)).groupBy(*SERIES_KEY).agg(
        F.min_by(F.struct("city", "category"), "back").alias("latest"),
        F.map_from_entries(F.collect_list(F.struct("back", "units"))).alias("units"),
    )
    recent = F.transform(F.sequence(F.lit(WINDOW), F.lit(1)), lambda back: F.try_element_at("units", back))
    return last.select(*SERIES_KEY, "latest.city", "latest.category", recent.alias("recent"))


def coming_days(
    ends: DataFrame, last_day: Column, weather: DataFrame, promos: DataFrame, events: DataFrame, horizon: int = HORIZON
) -> DataFrame:
    """One row per series and day after ``last_day``, with the plans for that day from the raw feeds."""
    ahead = F.explode(F.sequence(F.date_add(last_day, 1), F.date_add(last_day, horizon)))
    days = ends.select("*", ahead.alias("date"))
    days = enrich.with_weather(days, latest_weather(weather))
    days = enrich.with_promotions(days, clean_promotions(promos))
    days = enrich.with_events(days, clean_city_events(events))
    return features.fill_defaults(features.add_weekend(features.add_calendar(days)))


def feed_back(days: Column, recent: Column, lag_weight: float, mean_weight: float) -> Column:
    """The predictions of one series, in the order of ``days``.

    ``days`` is an array of (date, known, temperature), ``known`` being the
    prediction without lag and trailing mean; ``recent`` the series' last
    values. A day without a temperature gets the trailing mean.
    """

    def step(state: Column, day: Column) -> Column:
        values = state["recent"]
        seen = F.filter(values, lambda v: v.isNotNull())
        mean = F.when(F.size(seen) > 0, F.aggregate(seen, F.lit(0.0), lambda total, v: total + v) / F.size(seen)).otherwise(0.0)
        lag = F.coalesce(F.element_at(values, 1), F.lit(0.0))
        modelled = day["known"] + F.lit(lag_weight) * lag + F.lit(mean_weight) * mean
        units = F.when(day["temperature"].isNull(), mean).otherwise(modelled)
        return F.struct(
            F.concat(F.slice(values, 2, WINDOW - 1), F.array(units)).alias("recent"),
            F.concat(state["made"], F.array(units)).alias("made"),
        )

    start = F.struct(recent.alias("recent"), F.array().cast("array<double>").alias("made"))
    return F.aggregate(days, start, step, lambda state: state["made"])


def forecast_ahead(model: LinearDemand, days: DataFrame) -> DataFrame:
    """``days`` (see :func:`coming_days`) with ``prediction``, each day's own predictions fed into the next ones."""
    shown = ("date", "city", "category", "temperature", "rain_mm", "promo_active", "discount", "event_impact")
    known = model.index.add(days).select(*SERIES_KEY, "recent", F.struct(*shown, model.known_part().alias("known")).alias("day"))
    series = known.groupBy(*SERIES_KEY).agg(F.first("recent").alias("recent"), F.array_sort(F.collect_list("day")).alias("days"))
    made = feed_back(F.col("days"), F.col("recent"), model.weights[LAG], model.weights[MEAN])
    rows = series.select(*SERIES_KEY, F.explode(F.arrays_zip("days", made.alias("prediction"))).alias("row"))
    return rows.select(*SERIES_KEY, *(F.col(f"row.days.{c}").alias(c) for c in shown), F.col("row.prediction").alias("prediction"))
