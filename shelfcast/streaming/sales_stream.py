"""Structured Streaming jobs over the sales feed.

The feed is read as a file stream with its declared schema; each
micro-batch is merged into keyed tables with ``foreachBatch``. Progress lives
in the query's checkpoint folder, so a stopped job restarts where it left
off. Every merge is a max over (loaded_at, record_id) per key, so a batch
replayed after a failure changes nothing, and late rows and corrections
replace earlier values of their key instead of adding to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import cleaning, features
from shelfcast.schemas import STORE_SALES
from shelfcast.session import limit_task_sizes
from shelfcast.sources import versions
from shelfcast.sources.tables import read_table, staged
from shelfcast.streaming import state
from shelfcast.streaming.state import merge_into, series_bucket


def exact_glob(path: str) -> str:
    """A glob matching exactly ``path``; lets a file stream read a single file."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def sales_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The sales files at ``source`` (a folder, or a glob such as :func:`exact_glob`) as a stream, oldest first."""
    limit_task_sizes(spark)
    reader = spark.readStream.schema(STORE_SALES).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(source)


def _run(stream: DataFrame, handler, checkpoint: str, name: str, every_seconds: int | None = None):
    """Runs the stream: to completion on the files present, or every ``every_seconds`` until stopped.

    With ``every_seconds`` the running query is returned; stop it with
    ``query.stop()``, and a later start resumes from the checkpoint.
    """
    writer = stream.writeStream.queryName(name).foreachBatch(handler).option("checkpointLocation", checkpoint)
    if every_seconds:
        return writer.trigger(processingTime=f"{int(every_seconds)} seconds").start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return None


def load_current_sales(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    buckets: int = 4,
    every_seconds: int | None = None,
):
    """Consumes all new sales files and merges them into the current-state table at ``table``."""

    def merge(batch: DataFrame, _batch_id: int) -> None:
        merge_into(spark, table, batch, buckets)

    return _run(sales_stream(spark, source, files_per_batch), merge, checkpoint, "current_sales_load", every_seconds)


def store_day_totals(current: DataFrame) -> DataFrame:
    """Units, revenue and product rows per (date, store) of current sales."""
    return current.groupBy("date", "store_id").agg(
        F.sum("units_sold").cast("long").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("products"),
    )


def load_store_day_totals(
    spark: SparkSession,
    source: str,
    table: str,
    totals: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    buckets: int = 4,
    every_seconds: int | None = None,
):
    """Keeps per-store daily totals up to date as sales files arrive.

    Each micro-batch is merged into the current-state table; totals are
    recomputed only for the (date, store) pairs the batch touched, from the
    state rows of the touched months, and the totals of those months are
    replaced.
    """

    def merge(batch: DataFrame, _batch_id: int) -> None:
        merge_into(spark, table, batch, buckets)
        days = cleaning.with_sale_date(batch).where(F.col("date").isNotNull()).select("date", "store_id").distinct()
        with staged(spark, days.withColumn("month", F.date_format("date", "yyyy-MM")), "touched_days") as touched:
            months = F.broadcast(touched.select("month").distinct())
            cur = read_table(spark, table).join(months, "month", "left_semi")
            fresh = store_day_totals(cur.join(touched, ["date", "store_id"], "left_semi"))
            fresh = fresh.withColumn("month", F.date_format("date", "yyyy-MM"))
            old = versions.read(spark, totals)
            if old is not None:
                kept = old.join(months, "month", "left_semi").join(touched, ["date", "store_id"], "left_anti")
                fresh = kept.unionByName(fresh)
            versions.write(fresh, totals, ["month"], keep_others=True)

    return _run(sales_stream(spark, source, files_per_batch), merge, checkpoint, "store_day_totals", every_seconds)


def refresh_features(
    spark: SparkSession,
    source: str,
    table: str,
    feature_table: str,
    checkpoint: str,
    weather: DataFrame,
    promos: DataFrame,
    events: DataFrame,
    files_per_batch: int | None = None,
    buckets: int = 4,
    every_seconds: int | None = None,
):
    """Keeps the feature table equal to a full rebuild as sales files arrive.

    Each micro-batch is merged into the current-state table; the series it
    touched are recomputed whole (later rows' lag and trailing mean depend
    on earlier rows) and replace their rows in the feature table, which is
    partitioned by series bucket so only touched buckets are rewritten.
    ``weather``, ``promos`` and ``events`` are the cleaned covariates.
    """

    def merge(batch: DataFrame, _batch_id: int) -> None:
        merge_into(spark, table, batch, buckets)
        sold = cleaning.with_sale_date(batch).where(F.col("date").isNotNull()).select("store_id", "product_id").distinct()
        with staged(spark, sold.withColumn("bucket", series_bucket(buckets)), "touched_series") as series:
            cur = state.state_rows(spark, table).join(series, ["store_id", "product_id"], "left_semi")
            rebuilt = features.fill_defaults(features.joined_features(cur, weather, promos, events))
            rebuilt = rebuilt.select(*features.FEATURE_COLUMNS).withColumn("bucket", series_bucket(buckets))
            old = versions.read(spark, feature_table)
            if old is not None:
                touched_buckets = F.broadcast(series.select("bucket").distinct())
                kept = old.join(touched_buckets, "bucket", "left_semi").join(series, ["store_id", "product_id"], "left_anti")
                rebuilt = kept.unionByName(rebuilt)
            versions.write(rebuilt, feature_table, ["bucket"], f"{buckets} buckets", keep_others=True)

    return _run(sales_stream(spark, source, files_per_batch), merge, checkpoint, "feature_refresh", every_seconds)


__all__ = ["load_current_sales", "load_store_day_totals", "refresh_features"]
