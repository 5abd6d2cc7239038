"""shelfcast: demand forecasting and stock replenishment for store chains, on Spark.

The library turns raw daily feeds of a store chain (sales, weather, promotions,
local events) into model features, compares demand regressors on a time
holdout, and converts the chosen forecasts into prioritised reorder quantities
and reporting tables. Every step is a DataFrame transformation, so the same
code runs on a laptop session and on a large cluster.

Layout:

- ``sources``    declared-schema readers and writers (Parquet feeds, CSV, result tables)
- ``functions``  column expressions (strict date parsing, numeric text, business rules)
- ``operators``  DataFrame -> DataFrame building blocks
- ``plans``      ready-made jobs, one function ``(spark, base_dir) -> DataFrame`` per report
- ``streaming``  incremental loads driven by Structured Streaming
"""

from shelfcast.config import DEFAULTS, ForecastConfig

__all__ = ["DEFAULTS", "ForecastConfig"]
