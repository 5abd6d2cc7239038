"""The forward forecast: the two weeks after the data, and the reorders that follow from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.config import DEFAULTS, ForecastConfig
from shelfcast.operators import forecasts, forward, replenish
from shelfcast.plans import common
from shelfcast.session import job_dir
from shelfcast.sources import tables
from shelfcast.sources.feeds import read_feed

MODEL = "linear_regression"


def run(spark: SparkSession, base_dir: str, out_root: str, config: ForecastConfig = DEFAULTS) -> DataFrame:
    """Fits the model on all past days, forecasts the coming ones and publishes forecasts and recommendations.

    Replaces the tables ``forecasts`` and ``recommendations`` under
    ``out_root`` and returns the unrounded predictions with each day's inputs.
    """
    history = tables.materialize(spark, common.feature_table(spark, base_dir), "forward_history")
    model = forward.fit_linear(history, config=config)
    plans = (read_feed(spark, base_dir, name) for name in ("weather_outlook", "planned_promos", "planned_events"))
    days = forward.coming_days(forward.series_ends(history), history.agg(F.max("date")).scalar(), *plans)
    ahead = tables.materialize(spark, forward.forecast_ahead(model, days), "forward_forecast")

    published = tables.replace_and_read(spark, forecasts.to_forecasts(ahead, MODEL), "forecasts", out_root)
    plan = replenish.replenish(published, history, config.horizon_days, config.cover, config.urgent_ratio)
    tables.replace_table(plan, tables.table_path(out_root, "recommendations"))
    return ahead.select(
        "store_id", "product_id", "date", "temperature", "rain_mm", "promo_active", "discount", "event_impact", "prediction"
    )


def forward_forecast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Demand of every series on each of the fourteen days after the data, with reorders planned from it."""
    return run(spark, base_dir, job_dir(spark, "forward_forecast_job", base_dir))
