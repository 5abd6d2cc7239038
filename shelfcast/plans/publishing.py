"""Jobs that export, publish and read back the result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import evaluate, features, replenish, reports
from shelfcast.plans import common, modelling, sql
from shelfcast.schemas import FEEDS, MODEL_METRICS, RECOMMENDATIONS, RESULTS, STORE_SALES
from shelfcast.session import job_dir, run_dir
from shelfcast.sources import csv_io, tables, versions
from shelfcast.sources.feeds import read_feed


def csv_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sales feed exported as header CSV and read back with its declared schema."""
    root = run_dir(spark, "csv_scan")
    csv_io.write_csv(common.sales(spark, base_dir), f"{root}/store_sales", single_file=False)
    # Names may hold line breaks.
    return csv_io.read_csv(spark, f"{root}/store_sales", STORE_SALES, multi_line=True)


CSV_FEEDS = ("store_sales", "store_weather", "product_promos", "city_events")


def export_feeds(spark: SparkSession, base_dir: str, folder: str) -> dict[str, str]:
    """Writes the four daily feeds as gzipped header CSV under ``folder`` and returns each one's path."""
    paths = {name: f"{folder}/{name}" for name in CSV_FEEDS}
    for name, path in paths.items():
        csv_io.write_csv(read_feed(spark, base_dir, name), path, single_file=False, compressed=True)
    return paths


def features_from_csv(spark: SparkSession, paths: dict[str, str], out: str) -> DataFrame:
    """The feature table built from header CSV feeds alone, written to the table ``out`` and read back.

    ``paths`` names the CSV of each feed in CSV_FEEDS; columns are found by their names in the header.
    """
    feeds = (csv_io.read_by_name(spark, paths[name], FEEDS[name]) for name in CSV_FEEDS)
    tables.replace_table(features.build_features(*feeds), out)
    return tables.read_table(spark, out)


def csv_feature_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feeds exported as header CSV, and the feature table built from these files."""
    root = run_dir(spark, "csv_feature_job")
    return features_from_csv(spark, export_feeds(spark, base_dir, root), f"{root}/features")


def infer_feed_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """The type of each column of the exported feeds, read back as if no schema were known."""
    paths = export_feeds(spark, base_dir, run_dir(spark, "infer_feed_schema"))
    rows = []
    for name, path in paths.items():
        typed = csv_io.read_by_name(spark, path)
        rows += [(name, k, field.name, field.dataType.simpleString()) for k, field in enumerate(typed.schema, 1)]
    return spark.createDataFrame(rows, "feed string, position int, column_name string, data_type string")


def result_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The forecast table written under a folder and read back by name."""
    root = run_dir(spark, "result_scan")
    tables.replace_table(common.forecast_table(spark, base_dir), tables.table_path(root, "forecasts"))
    return tables.read_result(spark, root, "forecasts")


def fallback_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recommendations published as a table and exported as CSV, read from the table."""
    root = run_dir(spark, "fallback_scan")
    recs = tables.replace_and_read(spark, common.recommendations(spark, base_dir), "recommendations", root)
    csv_io.write_csv(recs, f"{root}/recommendations_csv", single_file=False)
    return tables.read_with_fallback(
        spark, tables.table_path(root, "recommendations"), f"{root}/recommendations_csv", RECOMMENDATIONS
    )


def _baseline_leaderboard(spark: SparkSession, base_dir: str, feature_rows: DataFrame | None = None) -> DataFrame:
    rows = tables.materialize(spark, common.feature_table(spark, base_dir), "features") if feature_rows is None else feature_rows
    stacked = modelling.baseline_predictions(rows.where(F.col("units_sold").isNotNull()))
    return evaluate.leaderboard(evaluate.leaderboard_raw(stacked, modelling.BASELINE_MODELS), modelling.run_stamp())


def csv_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model leaderboard written twice as one header CSV file at one path, read back."""
    path = f"{run_dir(spark, 'csv_sink')}/model_metrics"
    board = tables.replace_and_read(spark, _baseline_leaderboard(spark, base_dir), "model_metrics")
    csv_io.write_csv(board, path)
    csv_io.write_csv(board, path)
    return csv_io.read_csv(spark, path, MODEL_METRICS)


def replace_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recommendations replacing the same table twice; the table after the second replace."""
    root = run_dir(spark, "replace_table")
    recs = tables.replace_and_read(spark, common.recommendations(spark, base_dir), "recommendations_built", root)
    path = tables.table_path(root, "recommendations")
    tables.replace_table(recs, path)
    tables.replace_table(recs, path)
    return tables.read_table(spark, path, RECOMMENDATIONS)


def _results(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The three result tables, computed and staged.

    The feature table (with stock levels) is written once; metrics,
    forecasts and recommendations are all derived from that copy.
    """
    feats = tables.materialize(spark, common.levelled_features(spark, base_dir), "features")
    fc = tables.replace_and_read(spark, common.levelled_forecasts(feats), "forecasts_levelled")
    built = {
        "model_metrics": _baseline_leaderboard(spark, base_dir, feats.drop("stock_level")),
        "forecasts": fc.drop("stock_level"),
        "recommendations": replenish.replenish_levelled(fc),
    }
    return {name: tables.replace_and_read(spark, df, name) for name, df in built.items()}


def bulk_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Result tables exported as CSV, then loaded back cell-typed into tables; rows per table."""
    root = run_dir(spark, "bulk_load")
    exports = {}
    for name, df in _results(spark, base_dir).items():
        exports[name] = f"{root}/exports/{name}"
        csv_io.write_csv(df, exports[name], single_file=False)
    return tables.bulk_load(spark, exports, f"{root}/tables")


def publish(spark: SparkSession, results: dict[str, DataFrame], root: str) -> DataFrame:
    """Replaces each result table under ``root`` whole and reports its published row count.

    Callers pass results that are already computed and staged, so a failure
    while computing leaves every published table as it was.
    """
    counts = None
    for name, df in results.items():
        path = tables.table_path(root, name)
        tables.replace_table(df, path)
        part = tables.read_table(spark, path, RESULTS[name]).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.col("rows").cast("long").alias("rows")
        )
        counts = part if counts is None else counts.unionByName(part)
    return counts


def publish_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metrics, forecasts and recommendations published whole, with their row counts."""
    return publish(spark, _results(spark, base_dir), job_dir(spark, "published", base_dir))


def dashboard(spark: SparkSession, root: str) -> DataFrame:
    """All figures of the dashboard from the result tables under ``root``: (report, item, value).

    Nothing else is read, so the figures change when a table is replaced, and only then.
    """
    metrics, fc, recs = (tables.read_table(spark, tables.table_path(root, name), RESULTS[name]) for name in RESULTS)
    kpis = reports.kpis(fc, recs)
    items = F.explode(F.array(*(F.struct(F.lit(c).alias("item"), F.col(c).cast("double").alias("value")) for c in kpis.columns)))
    demand = reports.category_demand(fc).select("category", F.col("forecast_units").cast("double"))
    errors = F.explode(F.array(*(F.struct(F.lit(c.upper()).alias("report"), F.col(c).alias("value")) for c in ("mae", "rmse"))))
    return (
        kpis.select(items.alias("i")).select(F.lit("kpi").alias("report"), "i.item", "i.value")
        .union(demand.select(F.lit("category_demand"), "*"))
        .union(metrics.select("model", errors.alias("e")).select("e.report", "model", "e.value"))
    )


def published_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dashboard's figures from the published tables; they are published first if they never were."""
    root = job_dir(spark, "published", base_dir)
    if any(versions.latest_write(spark, tables.table_path(root, name)) is None for name in RESULTS):
        publish_results(spark, base_dir).collect()
    return dashboard(spark, root)


CSV_SCAN_SQL = "SELECT * FROM store_sales"

PUBLISHED_COUNTS_SQL = f"""
WITH {sql.RECOMMENDATIONS}
SELECT 'model_metrics' AS table_name, 3::BIGINT AS rows
UNION ALL SELECT 'forecasts', count(*)::BIGINT FROM forecasts
UNION ALL SELECT 'recommendations', count(*)::BIGINT FROM recommendations
"""

CSV_FEATURES_SQL = f"WITH {sql.FEATURE_TABLE} SELECT * FROM feature_table"

PUBLISHED_DASHBOARD_SQL = f"""
WITH {sql.RECOMMENDATIONS}, {modelling.TEST_ROWS}, {modelling.BOARD}
SELECT 'kpi' AS report, 'total_forecast' AS item, coalesce(sum(forecast_units), 0)::DOUBLE AS value FROM forecasts
UNION ALL SELECT 'kpi', 'products', count(DISTINCT product_id) FROM forecasts
UNION ALL SELECT 'kpi', 'stores', count(DISTINCT store_id) FROM forecasts
UNION ALL SELECT 'kpi', 'total_reorder', coalesce(sum(reorder_units), 0) FROM recommendations
UNION ALL SELECT 'category_demand', coalesce(category, 'Sin categoria'), round_even(sum(forecast_units), 2) FROM forecasts GROUP BY 2
UNION ALL SELECT 'MAE', model, round_even(mae, 3) FROM raw
UNION ALL SELECT 'RMSE', model, round_even(rmse, 3) FROM raw
"""
