"""Round trips of the CSV exchange files and result tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import forecasts
from shelfcast.schemas import FORECASTS, RECOMMENDATIONS, STORE_SALES
from shelfcast.sources import csv_io, tables

UTC = dt.timezone.utc


def _sales_rows():
    # made-up sales rows with awkward text: quotes, commas, tabs, accents, trailing spaces
    ts = dt.datetime(2025, 3, 1, 4, 5, 6, 123456, tzinfo=UTC)
    return [
        (1, "2025-03-01", "T1", "Shop, \"Main\"", "Town", "P1", "Crème brûlée 1 kg  ", "dairy", 5, 1.5, 7.5, 9, ts),
        (2, "", "T1", "", "Town", "P2", "tea, green", "drinks", None, None, None, None, ts),
        (3, None, "T2", None, "Ville", "P3", "línea\tcon tab", "pantry", -1, 2.25, -2.25, 0, ts),
        (3, None, "T2", None, "Ville", "P3", "línea\tcon tab", "pantry", -1, 2.25, -2.25, 0, ts),
        (4, "\\", "T2", "\"", "a\\\"", "\"\"", "\\,\"x\\\\", ",", 0, 0.0, 0.0, 0, ts),
    ]


def test_csv_round_trip_keeps_every_value(spark, scratch):
    df = spark.createDataFrame(_sales_rows(), STORE_SALES)
    path = os.path.join(scratch, "sales_csv")
    csv_io.write_csv(df, path, single_file=False)
    back = csv_io.read_csv(spark, path, STORE_SALES)
    assert back.schema == STORE_SALES
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_single_file_csv_is_replaced(spark, scratch):
    path = os.path.join(scratch, "metrics")
    first = spark.createDataFrame([("a", 1.0)], "model string, mae double")
    second = spark.createDataFrame([("b", None), ("c", 2.0)], "model string, mae double")
    csv_io.write_csv(first, path)
    csv_io.write_csv(second, path)
    data_files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(data_files) == 1
    text = open(os.path.join(path, data_files[0]), encoding="utf-8").read()
    assert "b," in text and "a," not in text
    back = csv_io.read_csv(spark, path, second.schema)
    assert sorted(back.collect(), key=repr) == sorted(second.collect(), key=repr)


def test_replace_table_and_empty_result(spark, scratch):
    path = os.path.join(scratch, "recommendations")
    rows = [("T1", "P1", "c", 10.0, 5.0, 12.0, 7.0, "ALTA")]
    tables.replace_table(spark.createDataFrame(rows, RECOMMENDATIONS), path)
    tables.replace_table(spark.createDataFrame(rows, RECOMMENDATIONS), path)
    assert tables.read_table(spark, path).count() == 1
    tables.replace_table(spark.createDataFrame([], RECOMMENDATIONS), path)
    cleared = tables.read_table(spark, path)
    assert cleared.count() == 0 and cleared.schema == RECOMMENDATIONS


def test_missing_result_gives_no_rows(spark, scratch):
    df = tables.read_result(spark, scratch, "forecasts")
    assert df.count() == 0 and df.schema == FORECASTS


def test_fallback_reads_export_only_when_table_missing(spark, scratch):
    rows = [("T1", "P1", "c", 10.0, 5.0, 12.0, 7.0, "ALTA")]
    csv_path = os.path.join(scratch, "recs_csv")
    csv_io.write_csv(spark.createDataFrame(rows, RECOMMENDATIONS), csv_path)
    primary = os.path.join(scratch, "recs")
    assert tables.read_with_fallback(spark, primary, csv_path, RECOMMENDATIONS).count() == 1
    tables.replace_table(spark.createDataFrame([], RECOMMENDATIONS), primary)
    assert tables.read_with_fallback(spark, primary, csv_path, RECOMMENDATIONS).count() == 0
    assert tables.read_with_fallback(spark, primary, csv_path, RECOMMENDATIONS, on_empty=True).count() == 1


def test_bulk_load_types_cells_and_counts_rows(spark, scratch):
    exports = os.path.join(scratch, "exports")
    os.makedirs(exports)
    # a made-up metrics export with padded, scientific and unparseable cells
    with open(os.path.join(exports, "model_metrics.csv"), "w", encoding="utf-8") as f:
        f.write("model,mae,rmse,r2,trained_at\nlag_7, 3.5 ,4,n/a,2025-01-01T00:00:00\nmean,1.5e0,,0.5,\n")
    open(os.path.join(exports, "forecasts.csv"), "w").close()
    out = tables.bulk_load(
        spark,
        {"model_metrics": os.path.join(exports, "model_metrics.csv"), "forecasts": os.path.join(exports, "forecasts.csv")},
        os.path.join(scratch, "tables"),
    )
    assert {(r.table_name, r.rows) for r in out.collect()} == {("model_metrics", 2), ("forecasts", 0)}
    loaded = tables.read_table(spark, os.path.join(scratch, "tables", "model_metrics")).orderBy("model").collect()
    assert [(r.model, r.mae, r.rmse, r.r2) for r in loaded] == [("lag_7", 3.5, 4.0, None), ("mean", 1.5, None, 0.5)]


def test_conform_adds_optional_fields_and_rejects_nulls(spark):
    df = spark.createDataFrame(
        [("2025-10-01", "T1", "P1", "c", 3, "extra")],
        "date string, store_id string, product_id string, category string, forecast_units long, note string",
    )
    out = forecasts.conform(df)
    assert out.schema == FORECASTS and out.first().model is None and out.first().forecast_units == 3.0
    with pytest.raises(ValueError, match="category"):
        forecasts.conform(df.drop("category"))
    bad = df.withColumn("store_id", F.lit(None).cast("string"))
    with pytest.raises(Exception, match="store_id"):
        forecasts.conform(bad).collect()
