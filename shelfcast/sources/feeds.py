"""Scans of the raw daily feeds with their declared schemas.

Parquet scans keep column pruning and filter pushdown: callers select and
filter after ``read_feed`` and Spark pushes both into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.schemas import FEEDS
from shelfcast.session import limit_task_sizes


def feed_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one feed (``store_sales``, ``store_weather``, ...) under ``base_dir``, in tasks of bounded size."""
    if name not in FEEDS:
        raise KeyError(f"unknown feed {name!r}; known: {sorted(FEEDS)}")
    limit_task_sizes(spark)
    return spark.read.schema(FEEDS[name]).parquet(feed_path(base_dir, name))
