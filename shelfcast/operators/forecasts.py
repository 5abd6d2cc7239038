"""Forecast tables: the trailing-mean forecaster, the reporting band and export.

The trailing-mean forecaster predicts each day as the mean of the series'
previous rows. It needs no training, so it serves as a quick forecast and as
a baseline that any trained model should beat.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.config import DEFAULTS
from shelfcast.functions import rules
from shelfcast.schemas import FORECASTS, FORECASTS_REQUIRED


def trailing_mean_forecast(features: DataFrame, cutoff: dt.date = DEFAULTS.cutoff) -> DataFrame:
    """Feature rows from ``cutoff`` on with ``prediction`` = the filled trailing mean."""
    return features.where(F.col("date") >= F.lit(cutoff)).withColumn("prediction", F.col("units_mean_7").cast("double"))


def add_band(
    df: DataFrame,
    prediction: str = "prediction",
    low: float = DEFAULTS.band_low,
    high: float = DEFAULTS.band_high,
) -> DataFrame:
    """Rounded forecast plus a fixed band, each rounded from the unrounded prediction."""
    return (
        df.withColumn("forecast_units", rules.whole_units(prediction))
        .withColumn("lower", rules.band(prediction, low))
        .withColumn("upper", rules.band(prediction, high))
    )


def to_forecasts(
    scored: DataFrame, model: str | Column, prediction: str = "prediction", carry: tuple[str, ...] = ()
) -> DataFrame:
    """The published forecast table: text date, ids, category, rounded forecast, band, model.

    ``model`` is a model name, or a column holding it; ``carry`` names extra
    columns kept after the published ones.
    """
    banded = add_band(scored, prediction)
    return banded.select(
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        "store_id",
        "product_id",
        "category",
        "forecast_units",
        "lower",
        "upper",
        (model if isinstance(model, Column) else F.lit(model)).alias("model"),
        *carry,
    )


def conform(df: DataFrame, schema: T.StructType = FORECASTS, required: tuple[str, ...] = FORECASTS_REQUIRED) -> DataFrame:
    """Rows shaped to ``schema``: declared fields only, cast to their types.

    Absent optional fields are added as null; a missing required field is an
    error at once; a null in a required field fails the job when the rows are
    computed, naming the column.
    """
    present = set(df.columns)
    missing = [f for f in required if f not in present]
    if missing:
        raise ValueError(f"required fields missing: {missing}")
    cols = []
    for field in schema.fields:
        if field.name in present:
            c = F.col(field.name).cast(field.dataType)
            if field.name in required:
                c = F.when(c.isNull(), F.raise_error(F.lit(f"null in required field {field.name}"))).otherwise(c).cast(field.dataType)
            cols.append(c.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)
