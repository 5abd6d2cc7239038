"""Ingest writes typed tables and quarantines that together hold every feed row."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shelfcast.plans import quality
from shelfcast.schemas import FEED_DATE_COLUMN
from shelfcast.sources.feeds import read_feed


def test_ingest_splits_every_row_and_reruns_cleanly(spark, smallest_dir, scratch):
    out = os.path.join(scratch, "ingest")
    first = {(r.feed, r.outcome): r.rows for r in quality.ingest_feeds(spark, smallest_dir, out).collect()}
    again = {(r.feed, r.outcome): r.rows for r in quality.ingest_feeds(spark, smallest_dir, out).collect()}
    assert first == again
    for name, date_col in FEED_DATE_COLUMN.items():
        total = read_feed(spark, smallest_dir, name).count()
        assert first.get((name, "valid"), 0) + first.get((name, "quarantined"), 0) == total
        typed = quality.typed_feed(spark, out, name)
        assert typed.schema["date"].dataType.simpleString() == "date"
        assert typed.where(F.col("date").isNull()).count() == 0
        if (name, "quarantined") in first:
            held = quality.quarantined_feed(spark, out, name)
            assert held.where(F.col("reason").isNull()).count() == 0
            assert set(read_feed(spark, smallest_dir, name).columns) <= set(held.columns)
