"""One trustworthy row per key from feeds that repeat, correct and re-send rows.

"Pick one row per key" is ``row_number() = 1`` over the key. Spark plans it
with a group limit on each side of the shuffle: every map task keeps only its
best row per key before anything is exchanged, so a key that is delivered
many times is collapsed on the map side and a hot group of copies never lands
whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import iso_date
from shelfcast.functions.numbers import text_number

SALES_KEY = ("date", "store_id", "product_id")
SERIES_KEY = ("store_id", "product_id")


def desc(c: Column | str) -> Column:
    """Ordering term for 'largest first', nulls last."""
    return (F.col(c) if isinstance(c, str) else c).desc_nulls_last()


def asc(c: Column | str) -> Column:
    """Ordering term for 'smallest first', nulls last."""
    return (F.col(c) if isinstance(c, str) else c).asc_nulls_last()


def latest(ts: Column | str) -> Column:
    """Ordering term for 'latest timestamp first', nulls last."""
    return desc(ts)


def pick_one(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, per key, the whole row that sorts first by ``order``.

    ``order`` terms come from :func:`asc`, :func:`desc` and :func:`latest`
    and should end in a unique column, so the choice never depends on row
    order. Output columns keep the input order.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def dedupe_records(sales: DataFrame) -> DataFrame:
    """One row per ``record_id``: repeated deliveries collapse to one.

    Should repeats ever differ, the latest ``loaded_at`` wins, then the
    smallest ``sale_date`` text (nulls last). Nothing else is filtered.
    """
    return pick_one(sales, ["record_id"], [latest("loaded_at"), asc("sale_date")])


def with_sale_date(sales: DataFrame) -> DataFrame:
    """Adds ``date`` parsed strictly from ``sale_date`` (null when invalid)."""
    return sales.withColumn("date", iso_date("sale_date"))


def newest(dated: DataFrame) -> DataFrame:
    """Per (date, store, product) the latest-loaded row, ties to the larger ``record_id``.

    Rows come out sorted by series, so that neighbours are alike and take less
    room in the shuffles and files that follow.
    """
    return pick_one(dated, [*SERIES_KEY, "date"], [latest("loaded_at"), desc("record_id")])


def current_sales(sales: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Current state of the sales feed: one row per (date, store, product).

    Rows whose ``sale_date`` is not an ISO day are skipped. Per key the
    latest-loaded row wins, ties to the larger ``record_id``; the winner's
    columns are kept whole. ``columns`` limits the carried columns, which keeps
    the shuffle narrow when a report needs only a few of them.
    """
    keep = list(columns) if columns is not None else [
        c for c in sales.columns if c not in ("sale_date",) and c not in SALES_KEY
    ]
    for needed in ("loaded_at", "record_id"):
        if needed not in keep:
            keep.append(needed)
    dated = with_sale_date(sales).where(F.col("date").isNotNull())
    return newest(dated.select(*SALES_KEY, *keep))


def latest_weather(weather: DataFrame) -> DataFrame:
    """One reading per (date, store): the latest report, measures parsed to numbers.

    Ties on ``reported_at`` go to the larger parsed temperature, nulls last.
    An aggregation by day and store tells Spark that these are unique, so a
    report that reads no weather skips the join with it.
    """
    parsed = weather.select(
        iso_date("obs_date").alias("date"),
        "store_id",
        "city",
        text_number("temperature").alias("temperature"),
        text_number("rain_mm").alias("rain_mm"),
        "reported_at",
    ).where(F.col("date").isNotNull())
    best = parsed.groupBy("date", "store_id").agg(F.max(F.struct("reported_at", "temperature", "rain_mm", "city")).alias("best"))
    return best.select("date", "store_id", "best.city", "best.temperature", "best.rain_mm", "best.reported_at")


def normalized_promo_type(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(col))


def clean_promotions(promos: DataFrame) -> DataFrame:
    """One promotion row per (date, product) with a normalised promotion type.

    Flag and discount are the largest non-null values of the day; the type is
    that of the row with the largest discount, then the smallest type.
    """
    rows = promos.select(
        iso_date("promo_date").alias("date"),
        "product_id",
        "promo_active",
        "discount",
        normalized_promo_type("promo_type").alias("promo_type"),
    ).where(F.col("date").isNotNull())
    return rows.groupBy("date", "product_id").agg(
        F.max("promo_active").alias("promo_active"),
        F.max("discount").alias("discount"),
        F.min_by("promo_type", F.struct(F.col("discount").isNull(), -F.col("discount"), F.col("promo_type").isNull(), F.col("promo_type"))).alias(
            "promo_type"
        ),
    )


def clean_city_events(events: DataFrame) -> DataFrame:
    """One event row per (date, city): the largest impact and its event name.

    Ties, and days with no impact at all, go to the smallest name.
    """
    rows = events.select(
        iso_date("event_date").alias("date"), "city", "event_name", "event_impact"
    ).where(F.col("date").isNotNull())
    return rows.groupBy("date", "city").agg(
        F.min_by(
            "event_name", F.struct(F.col("event_impact").isNull(), -F.col("event_impact"), F.col("event_name").isNull(), F.col("event_name"))
        ).alias("event_name"),
        F.max("event_impact").alias("event_impact"),
    )
