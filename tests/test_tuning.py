"""What data sources add to the linear model, and the choice of the forest's size."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from shelfcast.config import DEFAULTS
from shelfcast.operators import linear
from shelfcast.plans import common
from shelfcast.sources.tables import materialize

CUTOFF = DEFAULTS.cutoff


@pytest.fixture(scope="module")
def rows(spark, smallest_dir):
    return materialize(spark, common.feature_table(spark, smallest_dir), "test_tuning")


def test_constant_and_repeated_inputs(spark):
    data = spark.createDataFrame([(float(k), 2.0 * k, 2024, 3 * k + 1) for k in range(20)], "a double, b double, c int, units_sold long")
    products = linear.feature_products(data, ["a", "b", "c"])
    errors = linear.errors_by_fit(products, data, {"all": ["a", "b", "c"], "none": []}).collect()
    assert {r.fit: r.rows for r in errors} == {"all": 20, "none": 20}
    assert next(r.rmse for r in errors if r.fit == "all") == pytest.approx(0, abs=1e-9)
    with pytest.raises(ValueError, match="no rows"):
        linear.feature_products(data.limit(0), ["a"])
