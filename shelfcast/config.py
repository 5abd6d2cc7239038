"""Business constants of the forecasting and replenishment jobs, in one place.

Every operator takes these as keyword arguments; the defaults below are the
chain's standard settings.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class ForecastConfig:
    # First day of the holdout: training rows are dated before it, test rows on or after it.
    cutoff: dt.date = dt.date(2025, 10, 1)
    # Replenishment horizon in calendar days, counted from the first forecast day.
    horizon_days: int = 7
    # Rows looked back by the lag feature and the trailing-mean feature.
    lag_rows: int = 7
    mean_rows: int = 7
    # Forecast band as shares of the prediction.
    band_low: float = 0.82
    band_high: float = 1.18
    # Target stock covers this multiple of horizon demand.
    cover: float = 1.20
    # A reorder above this share of demand is urgent.
    urgent_ratio: float = 0.55
    # Priority labels: urgent, positive reorder, nothing to reorder.
    priority_labels: tuple[str, str, str] = ("ALTA", "MEDIA", "BAJA")
    # Regressor settings.
    forest_trees: int = 90
    forest_depth: int = 9
    boost_iterations: int = 45
    boost_depth: int = 6
    seed: int = 42
    # Tasks that the training rows are dealt to; 0 takes one per core of the
    # session (spark.default.parallelism). Seeded trees draw their samples per task, so
    # set a number to get the same trees on clusters of different sizes.
    training_partitions: int = 0
    # Histogram bins per input of the tree models. Heavy-tailed inputs (stock
    # on spike days) need fine bins, or ordinary high days share a bin, and a
    # leaf, with rare spikes.
    tree_bins: int = 1024
    # Memory per task for the tree learners' split statistics.
    tree_memory_mb: int = 128
    # Name of the model reported as the baseline in the leaderboard.
    baseline_model: str = "linear_regression"
    # Label for a missing category in category totals.
    missing_category: str = "Sin categoria"
    # Model inputs, in vector order.
    features: tuple[str, ...] = field(
        default=(
            "product_idx",
            "store_idx",
            "category_idx",
            "year",
            "month",
            "day_of_week",
            "is_weekend",
            "temperature",
            "rain_mm",
            "promo_active",
            "discount",
            "event_impact",
            "units_lag_7",
            "units_mean_7",
            "stock",
        )
    )


DEFAULTS = ForecastConfig()
