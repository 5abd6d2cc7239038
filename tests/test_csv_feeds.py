"""Header CSV feeds: columns found by name, types inferred on request, and the dashboard from stored tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shelfcast.plans import common, publishing
from shelfcast.schemas import FEEDS
from shelfcast.sources import csv_io, tables
from shelfcast.sources.feeds import read_feed
from tests.oracle import rows_of

# Cells of one column each, and the type that they have in common.
COLUMNS = {
    "whole": ([" 5", "-7", "+9 ", "", None, "  "], "bigint"),
    "large": (["1", "9223372036854775808", None, None, None, None], "double"),
    "real": (["1", "2.5", "1e3", " -3.25E-2 ", None, ""], "double"),
    "comma": (["1", "2,5", None, None, None, None], "string"),
    "missing": (["1", "n/a", None, None, None, None], "string"),
    "nan": (["1.5", "NaN", None, None, None, None], "string"),
    "point": (["5.", "1", None, None, None, None], "string"),
    "day": (["2025-02-28", "2024-02-29", None, None, None, ""], "date"),
    "no_day": (["2025-02-28", "2025-02-30", None, None, None, None], "string"),
    "padded_day": (["2025-02-28", " 2025-02-27", None, None, None, None], "string"),
    "time": (["2025-02-28T01:02:03Z", "2025-02-28T01:02:03.123456+02:00", "2025-02-28T01:02", None, None, None], "timestamp"),
    "mixed": (["2025-02-28T01:02:03Z", "2025-02-28", None, None, None, None], "string"),
    "blank": (["", " ", None, None, None, None], "string"),
    "words": (["5", "five", None, None, None, None], "string"),
}


@pytest.mark.parametrize("reverse", [False, True])
def test_inferred_types(spark, reverse):
    rows = list(zip(*(cells for cells, _ in COLUMNS.values())))
    text = spark.createDataFrame(rows[::-1] if reverse else rows, ", ".join(f"{name} string" for name in COLUMNS))
    found = {f.name: f.dataType.simpleString() for f in csv_io.infer_types(text)}
    assert found == {name: kind for name, (_, kind) in COLUMNS.items()}


def test_file_is_loaded_with_inferred_or_declared_types(spark, scratch):
    path = os.path.join(scratch, "sizes.csv")
    with open(path, "w", encoding="utf-8") as file:
        file.write('n,"a name",day\n 5 ,"two\nlines, ""q"" ",2025-01-02\n,,\n')
    table = csv_io.read_by_name(spark, path)
    assert [f.dataType.simpleString() for f in table.schema] == ["bigint", "string", "date"]
    assert {(r.n, r["a name"]) for r in table.collect()} == {(5, 'two\nlines, "q" '), (None, None)}
    declared = csv_io.read_by_name(spark, path, table.select(F.col("day").cast("string"), F.col("n").cast("double")).schema)
    assert declared.collect()[0] == ("2025-01-02", 5.0)
    with pytest.raises(ValueError, match="city"):
        csv_io.read_by_name(spark, path, FEEDS["city_events"].add("city2", "string"))


def test_declared_schemas_match_the_inferred_ones(spark, smallest_dir):
    rows = publishing.infer_feed_schema(spark, smallest_dir).collect()
    assert len(rows) == sum(len(FEEDS[name]) for name in publishing.CSV_FEEDS)
    for r in rows:
        field = FEEDS[r.feed][r.position - 1]
        assert field.name == r.column_name
        kind = field.dataType.simpleString()
        if kind != "string":  # text columns may happen to hold only numbers; 0 and 1 are whole numbers
            assert r.data_type == ("bigint" if kind == "int" else kind)


def test_features_from_shuffled_columns(spark, smallest_dir, scratch):
    paths = {}
    for name in publishing.CSV_FEEDS:
        feed = read_feed(spark, smallest_dir, name)
        if name == "store_sales":  # made up: names with line breaks and quotes
            feed = feed.withColumn("product_name", F.concat("product_name", F.lit(' "x",\n 1 ')))
        paths[name] = os.path.join(scratch, name)
        csv_io.write_csv(feed.select(*reversed(feed.columns)).union(feed.select(*reversed(feed.columns)).limit(50)), paths[name], single_file=False)
    built = publishing.features_from_csv(spark, paths, os.path.join(scratch, "features"))
    want = common.feature_table(spark, smallest_dir)
    assert built.dtypes == want.dtypes and rows_of(built.collect()) == rows_of(want.collect())


def test_dashboard_reads_stored_tables_alone(spark, smallest_dir, scratch):
    publishing.publish(spark, publishing._results(spark, smallest_dir), scratch)
    before = {(r.report, r.item): r.value for r in publishing.dashboard(spark, scratch).collect()}
    demand = sum(v for (report, _), v in before.items() if report == "category_demand")
    assert demand == pytest.approx(before["kpi", "total_forecast"], abs=0.05)
    recs = tables.read_result(spark, scratch, "recommendations")
    tables.replace_table(recs.withColumn("reorder_units", F.lit(2.0)), tables.table_path(scratch, "recommendations"))
    after = {(r.report, r.item): r.value for r in publishing.dashboard(spark, scratch).collect()}
    assert after == before | {("kpi", "total_reorder"): 2.0 * recs.count()}
    with pytest.raises(FileNotFoundError):
        publishing.dashboard(spark, os.path.join(scratch, "elsewhere"))


def test_large_exports_are_cut_into_files(spark, scratch):
    rows = spark.range(0, csv_io.ROWS_PER_FILE + 1, 1, 1)
    csv_io.write_csv(rows, f"{scratch}/parts", single_file=False)
    csv_io.write_csv(rows, f"{scratch}/one")
    parts, one = (csv_io.read_csv(spark, f"{scratch}/{name}", rows.schema, multi_line=True) for name in ("parts", "one"))
    assert (len(parts.inputFiles()), len(one.inputFiles())) == (2, 1)
    assert parts.agg(F.count_distinct("id")).first()[0] == csv_io.ROWS_PER_FILE + 1


def test_types_from_exports_in_several_files(spark, smallest_dir, scratch, monkeypatch):
    monkeypatch.setattr(csv_io, "ROWS_PER_FILE", 1000)
    path = publishing.export_feeds(spark, smallest_dir, scratch)["store_sales"]
    typed = csv_io.read_by_name(spark, path)
    assert len(csv_io.read_csv(spark, path).inputFiles()) > 1
    kinds = {field.name: field.dataType.simpleString() for field in typed.schema}
    assert (kinds["record_id"], kinds["unit_price"], kinds["loaded_at"]) == ("bigint", "double", "timestamp")
    assert typed.count() == read_feed(spark, smallest_dir, "store_sales").count()


def test_exported_feeds_are_gzipped(spark, smallest_dir, scratch):
    paths = publishing.export_feeds(spark, smallest_dir, scratch)
    for name, path in paths.items():
        rows = csv_io.read_by_name(spark, path, FEEDS[name])
        assert all(file.endswith(".csv.gz") for file in csv_io.read_csv(spark, path).inputFiles())
        assert rows.exceptAll(read_feed(spark, smallest_dir, name)).isEmpty()


def test_types_of_gzipped_feeds_equal_those_of_plain_ones(spark, smallest_dir, scratch):
    feed = read_feed(spark, smallest_dir, "product_promos")
    for name in ("plain", "gzipped"):
        csv_io.write_csv(feed, f"{scratch}/{name}", single_file=False, compressed=name == "gzipped")
    plain, gzipped = (csv_io.read_by_name(spark, f"{scratch}/{name}") for name in ("plain", "gzipped"))
    size = lambda name: sum(os.path.getsize(f"{scratch}/{name}/{file}") for file in os.listdir(f"{scratch}/{name}") if file.startswith("part-"))
    assert gzipped.schema == plain.schema
    assert 2 * size("gzipped") < size("plain")
