"""Jobs that clean and check the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import iso_date
from shelfcast.functions.numbers import leftover_text, text_number
from shelfcast.operators import cleaning, quality
from shelfcast.plans import sql
from shelfcast.schemas import FEED_DATE_COLUMN
from shelfcast.session import run_dir
from shelfcast.sources.feeds import read_feed
from shelfcast.streaming import state

UPSERT_COLUMNS = (
    "date",
    "store_id",
    "product_id",
    "record_id",
    "category",
    "units_sold",
    "unit_price",
    "revenue",
    "stock",
    "loaded_at",
)


def dedupe_sales_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each delivered sales record once, however often it was delivered."""
    return cleaning.dedupe_records(read_feed(spark, base_dir, "store_sales"))


DEDUPED_SALES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, sale_date ASC NULLS LAST) AS rn
  FROM store_sales
) WHERE rn = 1
"""


def upsert_sales_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merges the sales feed into a keyed current-state table, then merges it again.

    The second merge shows the rerun leaves the table unchanged; the table
    read back has one row per (date, store, product).
    """
    path = f"{run_dir(spark, 'sales_state')}/table"
    feed = read_feed(spark, base_dir, "store_sales")
    state.merge_into(spark, path, feed)
    state.merge_into(spark, path, feed)
    return state.state_rows(spark, path).select(*UPSERT_COLUMNS)


CURRENT_SALES_SQL = f"""
WITH {sql.CURRENT_SALES}
SELECT {", ".join(UPSERT_COLUMNS)} FROM current_sales
"""


def normalize_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sales row with its date text read strictly as a date (null when unparseable)."""
    s = read_feed(spark, base_dir, "store_sales")
    return s.select("record_id", "sale_date", iso_date("sale_date").alias("date"))


NORMALIZED_DATES_SQL = f"SELECT record_id, sale_date, {sql.iso('sale_date')} AS date FROM store_sales"


def validate_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violations per data-quality rule of the sales feed."""
    return quality.validation_counts(read_feed(spark, base_dir, "store_sales"))


SALES_VIOLATIONS_SQL = f"""
WITH s AS (SELECT *, {sql.iso('sale_date')} AS d FROM store_sales),
single AS (
  SELECT count(*) FILTER (WHERE d IS NULL) AS bad_date,
         count(*) FILTER (WHERE units_sold IS NULL) AS null_units,
         count(*) FILTER (WHERE units_sold < 0) AS negative_units,
         count(*) FILTER (WHERE unit_price IS NULL) AS null_price,
         count(*) FILTER (WHERE stock IS NULL) AS null_stock,
         count(*) FILTER (WHERE abs(revenue) > abs(units_sold * unit_price) + 0.01) AS revenue_mismatch
  FROM s
),
rr AS (SELECT coalesce(sum(n - 1), 0) AS repeated_record FROM (SELECT count(*) AS n FROM s GROUP BY record_id)),
rk AS (SELECT coalesce(sum(n - 1), 0) AS repeated_key FROM (
  SELECT count(*) AS n FROM (SELECT DISTINCT record_id, d, store_id, product_id FROM s WHERE d IS NOT NULL)
  GROUP BY d, store_id, product_id))
SELECT rule, violations::BIGINT AS violations FROM (
  SELECT 'bad_date' AS rule, bad_date AS violations FROM single UNION ALL
  SELECT 'null_units', null_units FROM single UNION ALL
  SELECT 'negative_units', negative_units FROM single UNION ALL
  SELECT 'null_price', null_price FROM single UNION ALL
  SELECT 'null_stock', null_stock FROM single UNION ALL
  SELECT 'revenue_mismatch', revenue_mismatch FROM single UNION ALL
  SELECT 'repeated_record', repeated_record FROM rr UNION ALL
  SELECT 'repeated_key', repeated_key FROM rk)
"""


def quarantine_bad_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Splits the sales feed into usable rows and a quarantine with reasons.

    One pass writes both parts under a fresh run folder, partitioned by
    ``outcome`` (``usable`` and ``quarantine``); returned is each input
    row's ``record_id`` with its reason (null for usable rows).
    """
    tagged = quality.quarantine_reason(read_feed(spark, base_dir, "store_sales"))
    path = f"{run_dir(spark, 'quarantine')}/store_sales"
    outcome = F.when(F.col("reason").isNull(), F.lit("usable")).otherwise(F.lit("quarantine"))
    tagged.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(path)
    return spark.read.parquet(path).select("record_id", "reason")


QUARANTINE_REASONS_SQL = f"""
SELECT record_id,
       CASE WHEN {sql.iso('sale_date')} IS NULL THEN 'bad_date'
            WHEN units_sold IS NULL THEN 'null_units'
            WHEN units_sold < 0 THEN 'negative_units' END AS reason
FROM store_sales
"""


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per store and whole days between sale day and UTC load day."""
    records = cleaning.dedupe_records(read_feed(spark, base_dir, "store_sales").select("record_id", "sale_date", "store_id", "loaded_at"))
    late = quality.lateness(records)
    return late.groupBy("store_id", "lateness_days").agg(F.count(F.lit(1)).alias("records")).withColumn(
        "late", F.col("lateness_days") > F.lit(2)
    )


LATE_ARRIVALS_SQL = f"""
WITH r AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC, sale_date ASC NULLS LAST) AS rn
    FROM store_sales) WHERE rn = 1
),
d AS (SELECT store_id, {sql.iso('sale_date')} AS date,
             (timezone('UTC', loaded_at))::DATE AS load_day FROM r)
SELECT store_id, (load_day - date)::INTEGER AS lateness_days, count(*)::BIGINT AS records,
       (load_day - date) > 2 AS late
FROM d WHERE date IS NOT NULL GROUP BY ALL
"""


def coerce_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """The weather feed's text measures as numbers, unparseable text kept apart."""
    w = read_feed(spark, base_dir, "store_weather")
    return w.select(
        "obs_date",
        "store_id",
        "reported_at",
        text_number("temperature").alias("temperature"),
        leftover_text("temperature").alias("temperature_text"),
        text_number("rain_mm").alias("rain_mm"),
        leftover_text("rain_mm").alias("rain_mm_text"),
    )


COERCED_WEATHER_SQL = f"""
SELECT obs_date, store_id, reported_at,
       {sql.number('temperature')} AS temperature,
       CASE WHEN trim(temperature) <> '' AND {sql.number('temperature')} IS NULL THEN trim(temperature) END AS temperature_text,
       {sql.number('rain_mm')} AS rain_mm,
       CASE WHEN trim(rain_mm) <> '' AND {sql.number('rain_mm')} IS NULL THEN trim(rain_mm) END AS rain_mm_text
FROM store_weather
"""


def latest_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """One weather reading per store and day, the latest report."""
    return cleaning.latest_weather(read_feed(spark, base_dir, "store_weather"))


LATEST_WEATHER_SQL = f"WITH {sql.LATEST_WEATHER} SELECT * FROM latest_weather"


def clean_promotions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One promotion row per product and day."""
    return cleaning.clean_promotions(read_feed(spark, base_dir, "product_promos"))


CLEAN_PROMOTIONS_SQL = f"WITH {sql.CLEAN_PROMOTIONS} SELECT * FROM clean_promotions"


def clean_city_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """One event row per city and day."""
    return cleaning.clean_city_events(read_feed(spark, base_dir, "city_events"))


CLEAN_CITY_EVENTS_SQL = f"WITH {sql.CLEAN_CITY_EVENTS} SELECT * FROM clean_city_events"


def ingest_feeds(spark: SparkSession, base_dir: str, out_root: str) -> DataFrame:
    """Loads the four daily feeds, writes typed tables and quarantines, returns counts.

    Each feed is read once and written once to ``<out_root>/<feed>``,
    partitioned by ``outcome``: ``outcome=valid`` is the typed table (rows
    with an ISO day and known entity ids, the day added as a date) and
    ``outcome=quarantined`` holds the other rows unchanged, with the feed name
    and a reason. A rerun replaces both. Returned: rows per feed and outcome,
    empty outcomes omitted.
    """
    counts = None
    for name, date_col in FEED_DATE_COLUMN.items():
        feed = read_feed(spark, base_dir, name)
        reason = quality.feed_validity(feed, name)
        rows = feed.select(
            F.lit(name).alias("feed"),
            reason.alias("reason"),
            F.when(reason.isNull(), iso_date(date_col)).alias("date"),
            *feed.columns,
            F.when(reason.isNull(), F.lit("valid")).otherwise(F.lit("quarantined")).alias("outcome"),
        )
        path = f"{out_root}/{name}"
        rows.write.mode("overwrite").partitionBy("outcome").parquet(path)
        part = spark.read.parquet(path).groupBy("outcome").agg(F.count(F.lit(1)).alias("rows"))
        part = part.select(F.lit(name).alias("feed"), "outcome", "rows")
        counts = part if counts is None else counts.unionByName(part)
    return counts.where(F.col("rows") > 0).select("feed", "outcome", F.col("rows").cast("long").alias("rows"))


def typed_feed(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    """The typed table of one ingested feed: valid rows with the day as a date."""
    return spark.read.parquet(f"{out_root}/{name}/outcome=valid").drop("feed", "reason")


def quarantined_feed(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    """The quarantined rows of one ingested feed, unchanged, with feed name and reason."""
    return spark.read.parquet(f"{out_root}/{name}/outcome=quarantined").drop("date")


def ingest_raw_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingests the feeds under ``base_dir`` into a fresh run folder; see :func:`ingest_feeds`."""
    return ingest_feeds(spark, base_dir, run_dir(spark, "ingest"))


INGEST_COUNTS_SQL = f"""
SELECT feed, outcome, count(*)::BIGINT AS rows FROM (
  SELECT 'store_sales' AS feed, CASE WHEN {sql.iso('sale_date')} IS NOT NULL AND store_id IS NOT NULL
         AND product_id IS NOT NULL AND city IS NOT NULL THEN 'valid' ELSE 'quarantined' END AS outcome FROM store_sales
  UNION ALL
  SELECT 'store_weather', CASE WHEN {sql.iso('obs_date')} IS NOT NULL AND store_id IS NOT NULL AND city IS NOT NULL
         THEN 'valid' ELSE 'quarantined' END FROM store_weather
  UNION ALL
  SELECT 'product_promos', CASE WHEN {sql.iso('promo_date')} IS NOT NULL AND product_id IS NOT NULL
         THEN 'valid' ELSE 'quarantined' END FROM product_promos
  UNION ALL
  SELECT 'city_events', CASE WHEN {sql.iso('event_date')} IS NOT NULL AND city IS NOT NULL
         THEN 'valid' ELSE 'quarantined' END FROM city_events
) GROUP BY feed, outcome
"""
