"""A keyed current-state sales table, merged batch by batch.

Layout: partitioned by sale month and by a hash bucket of the series. A batch
rewrites only the (month, bucket) partitions that it changes, so a late row for
an old day rewrites one bucket of that month, not the whole table. Choose
``buckets`` for the size that the data will reach, so that a partition stays a
few GB. New copies of the changed partitions become part of the table all at
once (see :mod:`shelfcast.sources.versions`): a merge that is stopped at any point
loses nothing.

Merging is a max over (loaded_at, record_id) per key, so it is idempotent
and order-insensitive: replaying a batch after a failure, or merging batches
in any split, gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.cleaning import SALES_KEY, current_sales, newest, with_sale_date
from shelfcast.sources import versions
from shelfcast.sources.tables import read_table, staged

# What decides which of a key's rows is current.
VERSION_COLUMNS = (*SALES_KEY, "record_id", "loaded_at")
STATE_COLUMNS = (
    "date",
    "store_id",
    "product_id",
    "record_id",
    "store_name",
    "city",
    "product_name",
    "category",
    "units_sold",
    "unit_price",
    "revenue",
    "stock",
    "loaded_at",
)


def series_bucket(buckets: int):
    return F.pmod(F.xxhash64("store_id", "product_id"), F.lit(buckets)).cast("int")


PARTITION_COLUMNS = ("month", "bucket")
ROW_ORDER = ("store_id", "product_id", "date")


def add_partition(rows: DataFrame, buckets: int) -> DataFrame:
    """Adds the partition columns to dated sales rows."""
    return rows.withColumn("month", F.date_format("date", "yyyy-MM")).withColumn("bucket", series_bucket(buckets))


def prepare_batch(batch: DataFrame, buckets: int, columns: Sequence[str] = STATE_COLUMNS) -> DataFrame:
    """Current state of one batch of raw feed rows, with the partition columns."""
    cur = current_sales(batch, columns=[c for c in columns if c not in SALES_KEY])
    return add_partition(cur.select(*columns), buckets)


def winning_updates(updates: DataFrame, existing: DataFrame) -> DataFrame:
    """Rows of ``updates`` that beat the stored row of their key, or whose key is new.

    A row equal to the stored one (a replayed batch) is not a winner, so
    replays rewrite nothing.
    """
    stored = existing.select(
        *SALES_KEY, F.col("loaded_at").alias("_s_loaded"), F.col("record_id").alias("_s_record")
    )
    cmp = updates.join(stored, list(SALES_KEY), "left")
    newer = (
        F.col("_s_loaded").isNull()
        | (F.col("loaded_at") > F.col("_s_loaded"))
        | ((F.col("loaded_at") == F.col("_s_loaded")) & (F.col("record_id") > F.col("_s_record")))
    )
    return cmp.where(newer).drop("_s_loaded", "_s_record")


def merge_into(spark: SparkSession, path: str, batch: DataFrame, buckets: int = 4) -> None:
    """Merges raw feed rows into the state table at ``path``.

    Rows with an invalid sale day are skipped. For each (date, store,
    product) the row with the latest ``loaded_at`` wins, ties to the larger
    ``record_id``. Only (month, bucket) partitions that receive a winning row
    are rewritten. A batch without rows creates an empty table if there is
    none. A table keeps its number of ``buckets``: merging with another one is
    an error, as the stored rows of a key would not be found.
    """
    layout = f"{buckets} buckets"
    latest_write = versions.latest_write(spark, path)
    if latest_write is None:
        versions.write(prepare_batch(batch, buckets), path, PARTITION_COLUMNS, layout, order=ROW_ORDER)
        return
    if latest_write.layout != layout:
        raise ValueError(f"{path} was written with {latest_write.layout}, not {buckets}; rebuild it to change the number")
    # (month, bucket) pairs are bounded by months x buckets, so broadcasting them is safe.
    dated = add_partition(with_sale_date(batch).where(F.col("date").isNotNull()).select(*STATE_COLUMNS), buckets)
    candidates = F.broadcast(dated.select(*PARTITION_COLUMNS).distinct())
    old = read_table(spark, path).join(candidates, list(PARTITION_COLUMNS), "left_semi")
    # Keys and versions tell what changes, so whole rows are only moved in partitions that do change.
    with staged(spark, winning_updates(prepare_batch(batch, buckets, VERSION_COLUMNS), old), "sales_updates") as winners:
        if winners.isEmpty():
            return
        touched = F.broadcast(winners.select(*PARTITION_COLUMNS).distinct())
        rows = old.unionByName(dated).join(touched, list(PARTITION_COLUMNS), "left_semi")
        versions.write(newest(rows), path, PARTITION_COLUMNS, layout, keep_others=True, order=ROW_ORDER)


def state_rows(spark: SparkSession, path: str) -> DataFrame:
    """The state table's rows in the declared column order."""
    return read_table(spark, path).select(*STATE_COLUMNS)
