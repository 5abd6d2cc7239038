"""Modelling jobs: indices, feature vectors, regressors, metrics and selection.

The quick evaluation jobs score three baseline forecasters that need no
training (the lag, the trailing mean and the training mean) so that the
metric and selection logic can be checked exactly; the regressor jobs train
``pyspark.ml`` models on the same feature rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.config import DEFAULTS
from shelfcast.functions.dates import iso_date
from shelfcast.operators import backtest, evaluate, features, models
from shelfcast.sources.tables import materialize
from shelfcast.plans import common, sql
from shelfcast.sources import tables

# Baseline forecasters, in tie-breaking order.
BASELINE_MODELS = ("lag_7", "trailing_mean", "training_mean")
TEST_KEY = ("date", "store_id", "product_id", "units_sold")
BASELINE_INPUTS = ("units_lag_7", "units_mean_7")


def index_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Index of every product, store and category value, fitted on the training rows."""
    ft = materialize(spark, common.feature_table(spark, base_dir), "index_categories")
    train, _ = features.time_split(ft, DEFAULTS.cutoff)
    return models.index_table(train, ft)


def _index_sql(col: str) -> str:
    return f"""
SELECT '{col}' AS column_name, v.value, coalesce(i.idx, (SELECT count(*) FROM idx_{col}))::DOUBLE AS idx
FROM (SELECT DISTINCT {col} AS value FROM feature_table) v LEFT JOIN idx_{col} i ON i.value = v.value"""


def _index_cte(col: str) -> str:
    return f"""
idx_{col} AS (
  SELECT value, (row_number() OVER (ORDER BY n DESC, value) - 1)::DOUBLE AS idx FROM (
    SELECT {col} AS value, count(*) AS n FROM feature_table WHERE date < DATE '2025-10-01' AND {col} IS NOT NULL GROUP BY 1))"""


INDEX_CATEGORIES_SQL = f"""
WITH {sql.FEATURE_TABLE}, {_index_cte('product_id')}, {_index_cte('store_id')}, {_index_cte('category')}
{_index_sql('product_id')}
UNION ALL {_index_sql('store_id')}
UNION ALL {_index_sql('category')}
"""


def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each feature row's fifteen model inputs as one array of doubles (nulls as NaN)."""
    ft = materialize(spark, common.feature_table(spark, base_dir), "assemble_features")
    train, _ = features.time_split(ft, DEFAULTS.cutoff)
    vec = models.feature_vectors(train, ft)
    return models.features_as_array(vec).select("date", "store_id", "product_id", "features")


def _train_and_score(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    ft = materialize(spark, common.feature_table(spark, base_dir), "model_rows")
    train, test = features.time_split(ft, DEFAULTS.cutoff)
    model = models.fit(train, name, DEFAULTS)
    return models.score(model, models.model_rows(test)).select(*TEST_KEY, "prediction")


def random_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random forest of daily units: 90 trees of depth 9, test rows predicted."""
    return _train_and_score(spark, base_dir, "random_forest")


def boosted_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gradient-boosted trees of daily units: 45 rounds of depth 6, test rows predicted."""
    return _train_and_score(spark, base_dir, "boosted_trees")


def linear_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordinary least squares of daily units on the fifteen features, test rows predicted."""
    return _train_and_score(spark, base_dir, "linear_regression")


def _labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    return common.feature_table(spark, base_dir).where(F.col("units_sold").isNotNull())


def _labelled_once(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled feature rows written once, for jobs that read them in two branches.

    The training mean and the scored test rows both come from these rows;
    reading one written copy avoids building the features twice. Only the
    columns that the baseline forecasters read are written, so Spark can leave
    out joins that add nothing to them.
    """
    return materialize(spark, _labelled(spark, base_dir).select(*TEST_KEY, *BASELINE_INPUTS), "labelled_features")


def training_mean_scored(labelled: DataFrame, cutoff: dt.date = DEFAULTS.cutoff) -> DataFrame:
    """Test rows predicted by the mean label of the training rows (a scalar subquery)."""
    train, test = features.time_split(labelled, cutoff)
    return test.withColumn("prediction", train.agg(F.avg(F.col("units_sold").cast("double"))).scalar())


def fit_and_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training-mean model fitted on training rows and scored on the test rows."""
    scored = training_mean_scored(_labelled_once(spark, base_dir))
    return scored.select(*TEST_KEY, "prediction", F.lit("training_mean").alias("model"))


TEST_ROWS = """
labelled AS (SELECT * FROM feature_table WHERE units_sold IS NOT NULL),
test AS (SELECT *, units_mean_7 AS prediction FROM labelled WHERE date >= DATE '2025-10-01')"""

FIT_AND_SCORE_SQL = f"""
WITH {sql.FEATURE_TABLE}, {TEST_ROWS}
SELECT date, store_id, product_id, units_sold,
       (SELECT avg(units_sold::DOUBLE) FROM labelled WHERE date < DATE '2025-10-01') AS prediction, 'training_mean' AS model
FROM test
"""


def _trailing_mean_test(spark: SparkSession, base_dir: str) -> DataFrame:
    _, test = features.time_split(_labelled(spark, base_dir), DEFAULTS.cutoff)
    return test.withColumn("prediction", F.col("units_mean_7"))


def mae(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean absolute error of the trailing-mean forecaster on the test rows."""
    return evaluate.evaluate(_trailing_mean_test(spark, base_dir)).select("rows", "mae")


MAE_SQL = f"""
WITH {sql.FEATURE_TABLE}, {TEST_ROWS}
SELECT count(*)::BIGINT AS rows, avg(abs(units_sold - prediction)) AS mae FROM test
"""


def rmse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Root mean squared error of the trailing-mean forecaster on the test rows."""
    return evaluate.evaluate(_trailing_mean_test(spark, base_dir)).select("rows", "rmse")


RMSE_SQL = f"""
WITH {sql.FEATURE_TABLE}, {TEST_ROWS}
SELECT count(*)::BIGINT AS rows, sqrt(avg((units_sold - prediction) ^ 2)) AS rmse FROM test
"""


def r2(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of the variance of units on the test rows that the trailing-mean forecaster explains."""
    return evaluate.evaluate(_trailing_mean_test(spark, base_dir)).select("rows", "r2")


R2_SQL = f"""
WITH {sql.FEATURE_TABLE}, {TEST_ROWS}
SELECT count(*)::BIGINT AS rows,
       1 - sum((units_sold - prediction) ^ 2) / nullif(sum((units_sold - (SELECT avg(units_sold::DOUBLE) FROM test)) ^ 2), 0) AS r2 FROM test
"""


def forecast_bias_alert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of seven or more rows in which a series' trailing-mean forecast missed in the same direction."""
    return evaluate.one_sided_runs(_trailing_mean_test(spark, base_dir), min_days=7)


FORECAST_BIAS_ALERT_SQL = f"""
WITH {sql.FEATURE_TABLE}, {TEST_ROWS},
signed AS (SELECT store_id, product_id, date, units_sold - prediction AS error, sign(units_sold - prediction) AS side,
  row_number() OVER (PARTITION BY store_id, product_id ORDER BY date)
  - row_number() OVER (PARTITION BY store_id, product_id, sign(units_sold - prediction) ORDER BY date) AS run FROM test)
SELECT store_id, product_id, min(date) AS first_date, max(date) AS last_date, count(*)::BIGINT AS days, avg(error) AS mean_error
FROM signed WHERE side <> 0 GROUP BY store_id, product_id, side, run HAVING count(*) >= 7
"""


def baseline_predictions(labelled: DataFrame, cutoff: dt.date = DEFAULTS.cutoff) -> DataFrame:
    """Test rows stacked once per baseline forecaster: (key, units_sold, model, prediction)."""
    scored = training_mean_scored(labelled, cutoff).withColumnRenamed("prediction", "training_mean")
    wide = scored.select(
        *TEST_KEY,
        F.col("units_lag_7").cast("double").alias("lag_7"),
        F.col("units_mean_7").cast("double").alias("trailing_mean"),
        "training_mean",
    )
    return evaluate.stack_predictions(wide, BASELINE_MODELS, TEST_KEY)


def _baseline_board(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    stacked = baseline_predictions(_labelled_once(spark, base_dir))
    return stacked, evaluate.leaderboard_raw(stacked, BASELINE_MODELS)


def run_stamp() -> str:
    """Local time of the run to the second, as ISO text."""
    return dt.datetime.now().replace(microsecond=0).isoformat()


def model_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rounded holdout metrics per baseline forecaster, written as the metrics table."""
    _, raw = _baseline_board(spark, base_dir)
    return tables.replace_and_read(spark, evaluate.leaderboard(raw, run_stamp()), "model_metrics")


BOARD = """
stacked AS (
  SELECT date, store_id, product_id, units_sold, 'lag_7' AS model, units_lag_7::DOUBLE AS prediction, 1 AS ord FROM test
  UNION ALL SELECT date, store_id, product_id, units_sold, 'trailing_mean', units_mean_7, 2 FROM test
  UNION ALL SELECT date, store_id, product_id, units_sold, 'training_mean',
         (SELECT avg(units_sold::DOUBLE) FROM labelled WHERE date < DATE '2025-10-01'), 3 FROM test),
raw AS (
  SELECT model, min(ord) AS ord, avg(abs(units_sold - prediction)) AS mae, sqrt(avg((units_sold - prediction) ^ 2)) AS rmse,
         CASE WHEN var_pop(units_sold) > 0 THEN 1 - sum((units_sold - prediction) ^ 2) / (var_pop(units_sold) * count(*)) END AS r2
  FROM stacked GROUP BY model),
winner AS (SELECT arg_min(model, (rmse, ord)) AS model FROM raw WHERE isfinite(rmse))"""

MODEL_LEADERBOARD_SQL = f"""
WITH {sql.FEATURE_TABLE}, {TEST_ROWS}, {BOARD}
SELECT model, round_even(mae, 3) AS mae, round_even(rmse, 3) AS rmse, round_even(r2, 4) AS r2 FROM raw
"""


def best_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test rows with the predictions of the baseline forecaster of lowest RMSE."""
    stacked, raw = _baseline_board(spark, base_dir)
    return evaluate.winner_predictions(stacked, raw).select(*TEST_KEY, "model", "prediction")


BEST_MODEL_SQL = f"""
WITH {sql.FEATURE_TABLE}, {TEST_ROWS}, {BOARD}
SELECT date, store_id, product_id, units_sold, model, prediction FROM stacked WHERE model = (SELECT model FROM winner)
"""


def model_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leaderboard rows labelled selected, baseline (the training mean) or comparison."""
    _, raw = _baseline_board(spark, base_dir)
    return evaluate.add_status(raw, baseline="training_mean")


MODEL_STATUS_SQL = f"""
WITH {sql.FEATURE_TABLE}, {TEST_ROWS}, {BOARD}
SELECT model, round_even(mae, 3) AS mae, round_even(rmse, 3) AS rmse, round_even(r2, 4) AS r2,
       CASE WHEN model = (SELECT model FROM winner) THEN 'selected' WHEN model = 'training_mean' THEN 'baseline'
            ELSE 'comparison' END AS status
FROM raw
"""


def metric_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rounded MAE and RMSE as one row per model and metric."""
    _, raw = _baseline_board(spark, base_dir)
    return evaluate.compare(evaluate.round_metrics(raw))


METRIC_COMPARISON_SQL = f"""
WITH {sql.FEATURE_TABLE}, {TEST_ROWS}, {BOARD}
SELECT model, 'MAE' AS metric, round_even(mae, 3) AS value FROM raw
UNION ALL SELECT model, 'RMSE', round_even(rmse, 3) FROM raw
"""


BACKTEST_FIRST_ORIGIN = dt.date(2025, 10, 1)
BACKTEST_LAST_ORIGIN = dt.date(2025, 12, 25)


def rolling_origin_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training-mean model re-fitted at weekly origins and scored on the following week."""
    return backtest.rolling_origin_mean(_labelled_once(spark, base_dir), BACKTEST_FIRST_ORIGIN, BACKTEST_LAST_ORIGIN)


ROLLING_ORIGIN_SQL = f"""
WITH {sql.FEATURE_TABLE},
labelled AS (SELECT * FROM feature_table WHERE units_sold IS NOT NULL),
origins AS (SELECT unnest(generate_series(DATE '2025-10-01', DATE '2025-12-25', INTERVAL 7 DAY))::DATE AS origin),
means AS (SELECT o.origin, (SELECT avg(units_sold::DOUBLE) FROM labelled l WHERE l.date < o.origin) AS m FROM origins o),
scored AS (SELECT m.origin, l.units_sold - m.m AS e FROM means m JOIN labelled l ON l.date >= m.origin AND l.date <= m.origin + 6)
SELECT o.origin, count(s.e)::BIGINT AS rows, avg(abs(s.e)) AS mae, sqrt(avg(s.e ^ 2)) AS rmse
FROM origins o LEFT JOIN scored s USING (origin) GROUP BY o.origin
"""


def recursive_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fourteen days past the data per series, each day's trailing mean fed back as history."""
    # The latest valid sale day is the same before and after the dedupe, so it
    # comes from a one-column scan instead of a second dedupe.
    last_day = common.sales(spark, base_dir).select(iso_date("sale_date").alias("d")).agg(F.max("d")).scalar()
    return backtest.recursive_mean_forecast(common.current(spark, base_dir, columns=["units_sold"]), last_day=last_day)


def category_forecast_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout error of the trailing-mean forecast per category, with its bias."""
    return evaluate.accuracy_by(_trailing_mean_test(spark, base_dir), "category")


CATEGORY_FORECAST_ACCURACY_SQL = f"""
WITH {sql.FEATURE_TABLE}, {TEST_ROWS}
SELECT category, count(*)::BIGINT AS rows, avg(abs(prediction - units_sold)) AS mae,
       sqrt(avg((prediction - units_sold) ^ 2)) AS rmse, avg(prediction - units_sold) AS bias
FROM test GROUP BY category
"""
