import datetime as dt

from shelfcast.schemas import STORE_SALES
from shelfcast.session import TASK_SIZES
from shelfcast.sources.feeds import feed_path, read_feed
from shelfcast.streaming.sales_stream import sales_stream


def test_feeds_are_read_in_tasks_of_bounded_size(spark, scratch):
    session = spark.newSession()
    loaded = dt.datetime(2025, 1, 2)
    row = (1, "2025-01-01", "T0000001", "Shop", "Town", "P0000001", "Bread", "bakery", 3, 2.0, 6.0, 9, loaded)
    session.createDataFrame([row], STORE_SALES).write.parquet(feed_path(scratch, "store_sales"))
    assert read_feed(session, scratch, "store_sales").count() == 1
    assert {key: session.conf.get(key) for key in TASK_SIZES} == TASK_SIZES


def test_task_sizes_of_the_session_stay(spark, scratch):
    session = spark.newSession()
    key = "spark.sql.files.maxPartitionBytes"
    session.conf.set(key, "32m")
    session.createDataFrame([], STORE_SALES).write.parquet(feed_path(scratch, "store_sales"))
    read_feed(session, scratch, "store_sales")
    assert session.conf.get(key) == "32m"


def test_streamed_feeds_are_read_in_tasks_of_bounded_size(spark, scratch):
    session = spark.newSession()
    sales_stream(session, scratch)
    assert {key: session.conf.get(key) for key in TASK_SIZES} == TASK_SIZES
