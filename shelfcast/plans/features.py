"""Jobs that enrich sales with covariates and derive the model features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.config import DEFAULTS
from shelfcast.functions import rules
from shelfcast.functions.dates import iso_date, weekend_flag as weekend_expr
from shelfcast.operators import cleaning, enrich, features
from shelfcast.sources.tables import materialize
from shelfcast.plans import common, sql
from shelfcast.sources.feeds import read_feed


def _current(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    return common.current(spark, base_dir, columns=list(columns))


def join_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current sales with the store's temperature and rain of the day."""
    cur = _current(spark, base_dir, "units_sold")
    w = cleaning.latest_weather(read_feed(spark, base_dir, "store_weather"))
    return enrich.with_weather(cur, w).select("date", "store_id", "product_id", "units_sold", "temperature", "rain_mm")


JOIN_WEATHER_SQL = f"""
WITH {sql.CURRENT_SALES}, {sql.LATEST_WEATHER}
SELECT s.date, s.store_id, s.product_id, s.units_sold, w.temperature, w.rain_mm
FROM current_sales s LEFT JOIN latest_weather w ON w.date = s.date AND w.store_id = s.store_id
"""


def join_promotions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current sales with the product's promotion flag and discount of the day."""
    cur = _current(spark, base_dir, "units_sold")
    p = cleaning.clean_promotions(read_feed(spark, base_dir, "product_promos"))
    return enrich.with_promotions(cur, p).select("date", "store_id", "product_id", "units_sold", "promo_active", "discount")


JOIN_PROMOTIONS_SQL = f"""
WITH {sql.CURRENT_SALES}, {sql.CLEAN_PROMOTIONS}
SELECT s.date, s.store_id, s.product_id, s.units_sold, p.promo_active, p.discount
FROM current_sales s LEFT JOIN clean_promotions p ON p.date = s.date AND p.product_id = s.product_id
"""


def join_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current sales with the local event and its impact for the store's city."""
    cur = _current(spark, base_dir, "city")
    e = cleaning.clean_city_events(read_feed(spark, base_dir, "city_events"))
    return enrich.with_events(cur, e).select("date", "store_id", "product_id", "city", "event_name", "event_impact")


JOIN_EVENTS_SQL = f"""
WITH {sql.CURRENT_SALES}, {sql.CLEAN_CITY_EVENTS}
SELECT s.date, s.store_id, s.product_id, s.city, e.event_name, e.event_impact
FROM current_sales s LEFT JOIN clean_city_events e ON e.date = s.date AND e.city = s.city
"""


def calendar_spine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every series with one row per day over its span; missing days have 0 units."""
    return enrich.densify(_current(spark, base_dir, "units_sold"))


CALENDAR_SPINE_SQL = f"""
WITH {sql.CURRENT_SALES},
spans AS (SELECT store_id, product_id, min(date) AS f, max(date) AS l FROM current_sales GROUP BY ALL),
spine AS (SELECT store_id, product_id, unnest(generate_series(f, l, INTERVAL 1 DAY))::DATE AS date FROM spans)
SELECT sp.date, sp.store_id, sp.product_id,
       CASE WHEN s.date IS NULL THEN 0 ELSE s.units_sold END::BIGINT AS units_sold,
       s.date IS NULL AS filled
FROM spine sp LEFT JOIN current_sales s USING (date, store_id, product_id)
"""


def event_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each city and sales day tagged by the event rule table."""
    dated = cleaning.with_sale_date(read_feed(spark, base_dir, "store_sales").select("sale_date", "city"))
    pairs = enrich.event_pairs(dated)
    return enrich.tag_events(pairs, read_feed(spark, base_dir, "event_rules"))


EVENT_CALENDAR_SQL = f"""
WITH pairs AS (SELECT DISTINCT {sql.iso('sale_date')} AS date, city FROM store_sales
               WHERE {sql.iso('sale_date')} IS NOT NULL AND city IS NOT NULL),
m AS (
  SELECT p.date, p.city, r.event_name, r.impact, r.priority, r.rule_id
  FROM pairs p JOIN event_rules r
    ON r.month = month(p.date) AND day(p.date) BETWEEN r.day_from AND r.day_to AND (r.city IS NULL OR r.city = p.city)
),
w AS (SELECT date, city, arg_min(event_name, (priority, rule_id)) AS event_name,
             arg_min(impact, (priority, rule_id)) AS event_impact FROM m GROUP BY ALL)
SELECT p.date, p.city, coalesce(w.event_name, 'no_event') AS event_name, coalesce(w.event_impact, 0.0) AS event_impact
FROM pairs p LEFT JOIN w USING (date, city)
"""


def fill_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    """The joined feature rows after missing values take their defaults."""
    return common.feature_table(spark, base_dir).select(
        "date",
        "store_id",
        "product_id",
        "promo_active",
        "discount",
        "event_impact",
        "rain_mm",
        "units_lag_7",
        "units_mean_7",
        "temperature",
    )


FILL_DEFAULTS_SQL = f"""
WITH {sql.FEATURE_TABLE}
SELECT date, store_id, product_id, promo_active, discount, event_impact, rain_mm, units_lag_7, units_mean_7, temperature
FROM feature_table
"""


def _dated_records(spark: SparkSession, base_dir: str) -> DataFrame:
    recs = cleaning.dedupe_records(read_feed(spark, base_dir, "store_sales").select("record_id", "sale_date", "loaded_at"))
    return recs.select("record_id", iso_date("sale_date").alias("date"))


def calendar_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year, month and day of week (1 = Sunday) of every sales record."""
    return features.add_calendar(_dated_records(spark, base_dir))


CALENDAR_FEATURES_SQL = f"""
SELECT DISTINCT record_id, {sql.iso('sale_date')} AS date,
       year(date)::INTEGER AS year, month(date)::INTEGER AS month, (dayofweek(date) + 1)::INTEGER AS day_of_week
FROM store_sales
"""


def weekend_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """1 for records sold on Saturday or Sunday, else 0."""
    return _dated_records(spark, base_dir).withColumn("is_weekend", weekend_expr("date"))


WEEKEND_FLAG_SQL = f"""
SELECT DISTINCT record_id, {sql.iso('sale_date')} AS date,
       (CASE WHEN dayofweek(date) IN (0, 6) THEN 1 ELSE 0 END)::INTEGER AS is_weekend
FROM store_sales
"""


def sales_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units sold seven rows earlier in each series."""
    return features.add_lag(_current(spark, base_dir, "units_sold")).select(
        "date", "store_id", "product_id", "units_sold", "units_lag_7"
    )


SALES_LAG_SQL = f"""
WITH {sql.CURRENT_SALES}
SELECT date, store_id, product_id, units_sold,
       lag(units_sold, 7) OVER (PARTITION BY store_id, product_id ORDER BY date) AS units_lag_7
FROM current_sales
"""


def trailing_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean units over up to seven previous rows of each series."""
    return features.add_trailing_mean(_current(spark, base_dir, "units_sold")).select(
        "date", "store_id", "product_id", "units_sold", "units_mean_7"
    )


TRAILING_MEAN_SQL = f"""
WITH {sql.CURRENT_SALES}
SELECT date, store_id, product_id, units_sold,
       avg(units_sold) OVER (PARTITION BY store_id, product_id ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
         AS units_mean_7
FROM current_sales
"""


def feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model's feature table, written for training and read back."""
    return materialize(spark, common.feature_table(spark, base_dir), "feature_table")


FEATURE_TABLE_SQL = f"WITH {sql.FEATURE_TABLE} SELECT * FROM feature_table"


def time_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and date range of the training and test parts of the feature table."""
    ft = common.feature_table(spark, base_dir).where(F.col("date").isNotNull())
    splits = spark.createDataFrame([("train",), ("test",)], "split string")
    split = F.when(F.col("date") < F.lit(DEFAULTS.cutoff), F.lit("train")).otherwise(F.lit("test"))
    found = ft.groupBy(split.alias("split")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    return splits.join(found, "split", "left").fillna(0, ["rows"])


TIME_SPLIT_SQL = f"""
WITH {sql.FEATURE_TABLE}
SELECT CASE WHEN date < DATE '2025-10-01' THEN 'train' ELSE 'test' END AS split,
       count(*)::BIGINT AS rows, min(date) AS first_date, max(date) AS last_date
FROM feature_table WHERE date IS NOT NULL GROUP BY 1
"""


def net_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net revenue recomputed from units, price and the day's promotion discount."""
    cur = _current(spark, base_dir, "units_sold", "unit_price", "revenue")
    p = cleaning.clean_promotions(read_feed(spark, base_dir, "product_promos"))
    joined = enrich.with_promotions(cur, p)
    disc = F.when(F.col("promo_active") == 1, F.coalesce(F.col("discount"), F.lit(0.0))).otherwise(F.lit(0.0))
    return joined.select(
        "date",
        "store_id",
        "product_id",
        "units_sold",
        "unit_price",
        disc.alias("discount"),
        rules.net_revenue("units_sold", "unit_price", disc).alias("net_revenue"),
        "revenue",
    )


NET_REVENUE_SQL = f"""
WITH {sql.CURRENT_SALES}, {sql.CLEAN_PROMOTIONS},
j AS (SELECT s.*, CASE WHEN p.promo_active = 1 THEN coalesce(p.discount, 0.0) ELSE 0.0 END AS disc
      FROM current_sales s LEFT JOIN clean_promotions p ON p.date = s.date AND p.product_id = s.product_id)
SELECT date, store_id, product_id, units_sold, unit_price, disc AS discount,
       round_even(units_sold::DECIMAL(20,0) * unit_price::DECIMAL(20,8) * (1 - disc::DECIMAL(20,8)), 2)::DOUBLE AS net_revenue, revenue
FROM j
"""
