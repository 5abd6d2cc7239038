"""Data-quality rules of the sales feed: validation counts, quarantine, lateness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import iso_date
from shelfcast.schemas import FEED_DATE_COLUMN, FEED_ID_COLUMNS

# Checks of a sales row, in the order they are applied when quarantining.
QUARANTINE_CHECKS = ("bad_date", "null_units", "negative_units")

# Rules counted by the validation report, in report order.
VALIDATION_RULES = (
    "bad_date",
    "null_units",
    "negative_units",
    "null_price",
    "null_stock",
    "revenue_mismatch",
    "repeated_record",
    "repeated_key",
)


def rule_checks(sales: DataFrame) -> dict[str, Column]:
    """Per-row failure flags of the single-row rules."""
    date = iso_date("sale_date")
    units, price, rev = F.col("units_sold"), F.col("unit_price"), F.col("revenue")
    return {
        "bad_date": date.isNull(),
        "null_units": units.isNull(),
        "negative_units": F.coalesce(units < 0, F.lit(False)),
        "null_price": price.isNull(),
        "null_stock": F.col("stock").isNull(),
        "revenue_mismatch": F.coalesce(
            rev.isNotNull() & units.isNotNull() & price.isNotNull() & (F.abs(rev) > F.abs(units * price) + F.lit(0.01)),
            F.lit(False),
        ),
    }


def quarantine_reason(sales: DataFrame) -> DataFrame:
    """Adds ``reason``: the first failing check, or null for a usable row."""
    checks = rule_checks(sales)
    reason = F.lit(None).cast("string")
    for name in reversed(QUARANTINE_CHECKS):
        reason = F.when(checks[name], F.lit(name)).otherwise(reason)
    return sales.withColumn("reason", reason)


def validation_counts(sales: DataFrame) -> DataFrame:
    """One row per rule with its number of violating rows, zero counts included.

    One scan and one chain of aggregations, each with map-side partial
    aggregation: per ``record_id`` (row count and rule hits; copies of a
    record collapse before the shuffle), then per valid (date, store,
    product) (records sharing the key), then one global sum.
    ``repeated_record`` counts rows beyond the first per record;
    ``repeated_key`` counts records beyond the first per valid key.
    """
    checks = rule_checks(sales)
    single = list(VALIDATION_RULES[:6])
    flagged = sales.select(
        "record_id",
        iso_date("sale_date").alias("date"),
        "store_id",
        "product_id",
        *[checks[r].cast("long").alias(r) for r in single],
    )
    per_record = flagged.groupBy("record_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.first("date").alias("date"),
        F.first("store_id").alias("store_id"),
        F.first("product_id").alias("product_id"),
        *[F.sum(r).alias(r) for r in single],
    )
    per_key = per_record.groupBy("date", "store_id", "product_id").agg(
        F.count(F.lit(1)).alias("_records"),
        F.sum("_rows").alias("_rows"),
        *[F.sum(r).alias(r) for r in single],
    )
    totals = per_key.agg(
        *[F.coalesce(F.sum(r), F.lit(0)).cast("long").alias(r) for r in single],
        F.coalesce(F.sum(F.col("_rows") - F.col("_records")), F.lit(0)).cast("long").alias("repeated_record"),
        F.coalesce(F.sum(F.when(F.col("date").isNotNull(), F.col("_records") - 1)), F.lit(0)).cast("long").alias("repeated_key"),
    )
    stacked = totals.unpivot([], list(VALIDATION_RULES), "rule", "violations")
    return stacked.select("rule", F.col("violations").cast("long").alias("violations"))


def feed_validity(feed: DataFrame, name: str) -> Column:
    """Null for a valid row of daily feed ``name``, else the reason it is invalid."""
    date = iso_date(FEED_DATE_COLUMN[name])
    reason = F.lit(None).cast("string")
    for col in reversed(FEED_ID_COLUMNS[name]):
        reason = F.when(F.col(col).isNull(), F.lit(f"null_{col}")).otherwise(reason)
    return F.when(date.isNull(), F.lit("bad_date")).otherwise(reason)


def lateness(sales_records: DataFrame) -> DataFrame:
    """Records with a valid sale day and the whole days from sale day to UTC load day."""
    return sales_records.select(
        "record_id",
        "store_id",
        iso_date("sale_date").alias("date"),
        "loaded_at",
    ).where(F.col("date").isNotNull()).withColumn(
        "lateness_days", F.datediff(utc_day("loaded_at"), F.col("date"))
    )


def utc_day(ts: str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))

