"""Jobs that keep the model's inputs complete and watch them for drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import DEFAULTS
from shelfcast.operators import cleaning, model_inputs
from shelfcast.plans import common, sql
from shelfcast.sources.feeds import read_feed
from shelfcast.sources.tables import materialize


def fill_weather_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """A temperature and rainfall for each store's sales day, so that no sale drops out of training for want of one."""
    readings = materialize(spark, cleaning.latest_weather(read_feed(spark, base_dir, "store_weather")), "readings")
    return model_inputs.fill_weather(common.current(spark, base_dir, ["city"]), readings)


FILLED_WEATHER_SQL = f"""
WITH {sql.CURRENT_SALES}, {sql.LATEST_WEATHER},
days AS (SELECT date, store_id, min(city) AS city FROM current_sales GROUP BY ALL),
known AS (SELECT date, store_id, temperature AS t FROM latest_weather WHERE temperature IS NOT NULL),
city_means AS (SELECT date, city, avg(temperature) AS t, avg(rain_mm) AS r FROM latest_weather GROUP BY ALL)
SELECT d.date, d.store_id, d.city,
       coalesce(w.temperature, c.t, b.t + (a.t - b.t) * (d.date - b.date) / (a.date - b.date), b.t, a.t) AS temperature,
       coalesce(w.rain_mm, c.r, 0) AS rain_mm,
       CASE WHEN w.temperature IS NOT NULL THEN 'own' WHEN c.t IS NOT NULL THEN 'city'
            WHEN a.t IS NOT NULL OR b.t IS NOT NULL THEN 'line' ELSE 'none' END AS source
FROM days d
LEFT JOIN latest_weather w ON w.date = d.date AND w.store_id = d.store_id
LEFT JOIN city_means c ON c.date = d.date AND c.city = d.city
ASOF LEFT JOIN known b ON b.store_id = d.store_id AND b.date < d.date
ASOF LEFT JOIN known a ON a.store_id = d.store_id AND a.date > d.date
"""


def input_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which model inputs have moved away from the training data, by month: a sign that the model needs retraining."""
    rows = common.feature_table(spark, base_dir).select("date", *model_inputs.DRIFT_INPUTS)
    return model_inputs.input_drift(materialize(spark, rows, "drift_inputs"))


INPUT_DRIFT_SQL = f"""
WITH {sql.FEATURE_TABLE},
cells AS (
  {" UNION ALL ".join(f"SELECT date, '{c}' AS feature, {c}::DOUBLE AS value FROM feature_table" for c in model_inputs.DRIFT_INPUTS)}),
months AS (
  SELECT date_trunc('month', date)::DATE AS month, feature, count(value) AS rows, 1 - count(value) / count(*) AS null_share
  FROM cells WHERE date >= DATE '{DEFAULTS.cutoff}' GROUP BY ALL),
sides AS (
  SELECT m.month, m.feature, c.value, (c.date < DATE '{DEFAULTS.cutoff}')::INT AS old
  FROM months m JOIN cells c ON c.feature = m.feature AND c.value IS NOT NULL
   AND (c.date < DATE '{DEFAULTS.cutoff}' OR date_trunc('month', c.date) = m.month)),
shares AS (
  SELECT month, feature,
         sum(old) OVER up_to / nullif(sum(old) OVER whole, 0) - sum(1 - old) OVER up_to / nullif(sum(1 - old) OVER whole, 0) AS gap
  FROM sides WINDOW whole AS (PARTITION BY month, feature), up_to AS (PARTITION BY month, feature ORDER BY value))
SELECT month, feature, rows, null_share, (SELECT max(abs(gap)) FROM shares s WHERE s.month = m.month AND s.feature = m.feature) AS distance
FROM months m
"""
