"""Job that learns how wide the forecast band must be."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.config import DEFAULTS
from shelfcast.operators import bands
from shelfcast.plans import common, sql
from shelfcast.session import job_dir
from shelfcast.sources import tables


def learned_forecast_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """The band per category that held 80 percent of past sales days, and how it and the fixed band do on the holdout.

    Also writes the ``forecasts`` table with the learned band.
    """
    rows = common.feature_table(spark, base_dir).withColumn("prediction", F.col("units_mean_7").cast("double"))
    scored = tables.materialize(spark, rows.select("date", "store_id", "product_id", "category", "units_sold", "prediction"), "band_rows")
    factors = tables.materialize(spark, bands.learned_factors(scored), "band_factors")
    root = job_dir(spark, "learned_forecast_band", base_dir)
    tables.replace_table(bands.with_learned_band(scored, factors, "trailing_mean"), tables.table_path(root, "forecasts"))
    return bands.band_coverage(scored, factors)


LEARNED_BAND_SQL = f"""
WITH {sql.FEATURE_TABLE},
ratios AS (
  SELECT category, date < DATE '{DEFAULTS.cutoff}' AS past, CASE WHEN units_mean_7 > 0 THEN units_sold / units_mean_7 END AS ratio
  FROM feature_table),
ranked AS (
  SELECT category, ratio, row_number() OVER (PARTITION BY category ORDER BY ratio) AS k, count(*) OVER (PARTITION BY category) AS n
  FROM ratios WHERE past AND ratio IS NOT NULL),
factors AS (
  SELECT category, round_even(min(ratio) FILTER (10 * k >= n), 3) AS low_factor, round_even(min(ratio) FILTER (10 * k >= 9 * n), 3) AS high_factor
  FROM ranked GROUP BY category)
SELECT category, count(ratio) FILTER (past) AS past_rows, any_value(low_factor) AS low_factor, any_value(high_factor) AS high_factor,
       count(ratio) FILTER (NOT past) AS holdout_rows,
       avg((ratio BETWEEN low_factor AND high_factor)::INT) FILTER (NOT past) AS coverage,
       avg((ratio BETWEEN {DEFAULTS.band_low} AND {DEFAULTS.band_high})::INT) FILTER (NOT past) AS fixed_coverage
FROM ratios LEFT JOIN factors USING (category) GROUP BY category
"""
