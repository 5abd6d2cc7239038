"""Filters, pages, rankings and headline figures over the result tables.

Numbering a sorted result must not pull every row into one task, which a
window without a partition does. :func:`add_position` numbers rows in
parallel: a global sort range-partitions the rows, each partition numbers its
own rows, and per-partition counts (one small row per partition) give the
offsets. Bounded pages use ``orderBy(...).limit(n)``, a distributed top-n.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.config import DEFAULTS
from shelfcast.functions.rules import priority_rank
from shelfcast.sources.tables import materialize

FORECAST_ORDER = ("date", "store_id", "product_id")


def _cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def add_position(df: DataFrame, order: Sequence[Column | str], name: str = "position", kind: str = "int") -> DataFrame:
    """Numbers all rows 1, 2, ... in ``order`` without a single-task window.

    One pass sorts the rows globally (range partitions, each sorted) and
    writes them to the shared folder with their partition id and their
    index inside the partition (from ``monotonically_increasing_id``). Counts
    per partition, one small row each, then give every partition's offset.
    Reading the written rows back, rather than recomputing the sort, keeps
    the partition ids and the counts from the same pass. ``order`` should be
    a total order (end with key columns) so the numbering is stable. ``kind``
    is the type of the numbers; tables of over two billion rows need ``long``.
    """
    order = _cols(order)
    spark = df.sparkSession
    pid = F.spark_partition_id()
    local = df.orderBy(*order).select(
        "*", pid.alias("_pid"), (F.monotonically_increasing_id() - pid.cast("long") * F.lit(1 << 33)).alias("_idx")
    )
    written = materialize(spark, local, "positions")
    counts = written.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition, so ordering all of them in one window is cheap.
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
    )
    numbered = written.join(F.broadcast(offsets), "_pid").withColumn(name, (F.col("_off") + F.col("_idx") + 1).cast(kind))
    return numbered.drop("_pid", "_idx", "_off")


def page(df: DataFrame, order: Sequence[Column | str], limit: int, name: str | None = "position") -> DataFrame:
    """The first ``limit`` rows in ``order``, optionally numbered; a distributed top-n."""
    top = df.orderBy(*_cols(order)).limit(limit)
    if name is None:
        return top
    return top.withColumn(name, F.row_number().over(Window.orderBy(*_cols(order))).cast("int"))


def check_limit(limit: int, low: int = 1, high: int = 1000) -> int:
    if not isinstance(limit, int) or not low <= limit <= high:
        raise ValueError(f"limit must be an integer from {low} to {high}, not {limit!r}")
    return limit


def find(
    forecasts: DataFrame,
    store: str | None = None,
    product: str | None = None,
    category: str | None = None,
    limit: int = 100,
) -> DataFrame:
    """Forecasts matching the given equalities (unset or empty means any), in key order, up to ``limit``."""
    check_limit(limit, 1, 1000)
    cond = F.lit(True)
    for col, value in (("store_id", store), ("product_id", product), ("category", category)):
        if value not in (None, ""):
            cond = cond & (F.col(col) == F.lit(value))
    return page(forecasts.where(cond), FORECAST_ORDER, limit, name=None)


def for_product(forecasts: DataFrame, product: str, limit: int = 100) -> DataFrame:
    """One product's forecasts in key order; an unknown product raises ``LookupError``."""
    check_limit(limit, 1, 1000)
    rows = forecasts.where(F.col("product_id") == F.lit(product))
    if rows.isEmpty():
        raise LookupError(f"no forecasts for product {product!r}")
    return page(rows, ("date", "store_id"), limit, name=None)


def by_priority(
    recs: DataFrame, priority: str | None = None, limit: int = 100, labels: tuple[str, str, str] = DEFAULTS.priority_labels
) -> DataFrame:
    """Recommendations of one priority label, or all, by store and product, up to ``limit``."""
    check_limit(limit, 1, 500)
    if priority is not None and priority not in labels:
        raise ValueError(f"priority must be one of {labels}, not {priority!r}")
    rows = recs if priority is None else recs.where(F.col("priority") == F.lit(priority))
    return page(rows, ("store_id", "product_id"), limit, name=None)


def _member(df: DataFrame, col: str, chosen) -> DataFrame:
    if isinstance(chosen, DataFrame):
        values = chosen.select(F.col(chosen.columns[0]).alias(col)).distinct()
        return df.join(values, col, "left_semi")
    return df.where(F.col(col).isin(list(chosen))) if list(chosen) else df.limit(0)


def select_in(forecasts: DataFrame, stores, products, categories=None) -> DataFrame:
    """Rows whose store and product (and category, when given) are among the chosen values.

    Choices are Python collections or one-column DataFrames; an empty
    choice selects nothing. DataFrame choices are matched with semi-joins, so
    a large choice never passes through the driver.
    """
    out = _member(_member(forecasts, "store_id", stores), "product_id", products)
    if categories is not None:
        out = _member(out, "category", categories)
    return out


def options(df: DataFrame, col: str) -> DataFrame:
    """Sorted distinct non-null values of ``col`` with their position."""
    values = df.where(F.col(col).isNotNull()).select(F.col(col).alias("value")).distinct()
    return add_position(values, ["value"])


def category_demand(forecasts: DataFrame, missing: str = DEFAULTS.missing_category) -> DataFrame:
    """Forecast units per category (null grouped as ``missing``), rounded to cents, largest first."""
    totals = forecasts.groupBy(F.coalesce(F.col("category"), F.lit(missing)).alias("category")).agg(
        F.bround(F.sum("forecast_units"), 2).alias("forecast_units")
    )
    return add_position(totals, [F.col("forecast_units").desc_nulls_last(), F.col("category")], "rank")


def total(df: DataFrame, col: str) -> DataFrame:
    """One row: the sum of non-null ``col``, 0 when there is none."""
    return df.agg(F.coalesce(F.sum(col).cast("double"), F.lit(0.0)).alias("total"))


def active_counts(forecasts: DataFrame) -> DataFrame:
    """Exact distinct products and stores with forecasts."""
    return forecasts.agg(
        F.count_distinct("product_id").cast("long").alias("products"),
        F.count_distinct("store_id").cast("long").alias("stores"),
    )


def kpis(forecasts: DataFrame, recs: DataFrame) -> DataFrame:
    """Headline figures in one row: total forecast, products, stores, total reorder."""
    f = forecasts.agg(
        F.coalesce(F.sum("forecast_units").cast("double"), F.lit(0.0)).alias("total_forecast"),
        F.count_distinct("product_id").cast("long").alias("products"),
        F.count_distinct("store_id").cast("long").alias("stores"),
    )
    return f.withColumn("total_reorder", total(recs, "reorder_units").scalar())


def reorder_order(by_priority: bool = False) -> list[Column]:
    """Largest reorder first (optionally within priority), ties by store and product."""
    keys = [F.col("reorder_units").desc_nulls_last(), F.col("store_id"), F.col("product_id")]
    return [priority_rank("priority"), *keys] if by_priority else keys


def product_timeline(forecasts: DataFrame) -> DataFrame:
    """Forecast units per date and product, summed over stores."""
    return forecasts.groupBy("date", "product_id").agg(F.sum("forecast_units").cast("double").alias("forecast_units"))


def store_reorder_summary(recs: DataFrame, labels: tuple[str, str, str] = DEFAULTS.priority_labels) -> DataFrame:
    """Per store: series planned, series to reorder, units to reorder and urgent series."""
    return recs.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("series"),
        F.count(F.when(F.col("reorder_units") > 0, 1)).alias("series_to_reorder"),
        F.coalesce(F.sum("reorder_units"), F.lit(0.0)).alias("units_to_reorder"),
        F.count(F.when(F.col("priority") == labels[0], 1)).alias("urgent_series"),
    )
