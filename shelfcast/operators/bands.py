"""Forecast bands learned from past errors instead of fixed shares."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.config import DEFAULTS
from shelfcast.functions import rules
from shelfcast.operators.forecasts import to_forecasts
from shelfcast.operators.model_inputs import running_total


def _ratio() -> Column:
    """Actual units per predicted unit; null where there is no actual, or nothing was predicted."""
    return F.when(F.col("prediction") > 0, F.col("units_sold") / F.col("prediction"))


def learned_factors(scored: DataFrame, cutoff: dt.date = DEFAULTS.cutoff, tail: int = 10) -> DataFrame:
    """Per category, the factors on the prediction that leave out ``tail`` percent of past days on each side.

    Each is an exact quantile of actual over predicted units before ``cutoff``,
    rounded to three places; both are null for a category without past ratios.
    """
    past = F.when(F.col("date") < F.lit(cutoff), _ratio())
    counts = scored.groupBy("category", past.alias("ratio")).agg(F.count(F.lit(1)).alias("n"))
    known = counts.where("ratio is not null")
    totals = counts.groupBy("category").agg(F.coalesce(F.sum(F.when(F.col("ratio").isNotNull(), F.col("n"))), F.lit(0)).alias("past_rows"))
    ranked = running_total(known, ["category"], "ratio", ["n"]).join(totals, "category")
    reached = lambda percent: F.bround(F.min(F.when(F.col("n") * 100 >= F.col("past_rows") * percent, F.col("ratio"))), 3)
    factors = ranked.groupBy("category").agg(reached(tail).alias("low_factor"), reached(100 - tail).alias("high_factor"))
    return totals.join(factors, "category", "left")


def band_coverage(scored: DataFrame, factors: DataFrame, cutoff: dt.date = DEFAULTS.cutoff) -> DataFrame:
    """``factors`` with the share of days from ``cutoff`` on that the learned and the fixed band hold."""
    later = scored.where(F.col("date") >= F.lit(cutoff)).select("category", _ratio().alias("ratio")).where("ratio is not null")
    held = lambda low, high: F.avg(F.col("ratio").between(low, high).cast("double"))
    coverage = (
        later.join(factors, "category")
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("holdout_rows"),
            held(F.col("low_factor"), F.col("high_factor")).alias("coverage"),
            held(F.lit(DEFAULTS.band_low), F.lit(DEFAULTS.band_high)).alias("fixed_coverage"),
        )
    )
    return factors.join(coverage, "category", "left").fillna(0, ["holdout_rows"])


def with_learned_band(scored: DataFrame, factors: DataFrame, model: str, cutoff: dt.date = DEFAULTS.cutoff) -> DataFrame:
    """The published forecast table from ``cutoff`` on, with each category's own band."""
    later = scored.where(F.col("date") >= F.lit(cutoff)).join(factors.select("category", "low_factor", "high_factor"), "category", "left")
    rows = to_forecasts(later, model, carry=("prediction", "low_factor", "high_factor"))
    return rows.withColumns(
        {"lower": rules.whole_units(F.col("prediction") * F.col("low_factor")), "upper": rules.whole_units(F.col("prediction") * F.col("high_factor"))}
    ).drop("prediction", "low_factor", "high_factor")
