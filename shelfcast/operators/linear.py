"""Least squares from one table of feature products.

The sums of products of all inputs (and the label) hold all that least squares
needs to know about the training rows. They are added up in one distributed
pass; after that any choice of inputs is fitted from this small table, without
reading a row again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class FeatureProducts:
    """Means and covariances of some inputs and, last, the label."""

    inputs: tuple[str, ...]
    means: np.ndarray
    covariances: np.ndarray

    def fit(self, inputs: Sequence[str]) -> tuple[float, dict[str, float]]:
        """Intercept and weights of the least-squares fit on ``inputs``; among equal fits, the one with the smallest scaled weights."""
        at = [self.inputs.index(c) for c in inputs]
        scale = np.sqrt(np.diag(self.covariances)[at])
        scale[scale == 0] = 1.0
        scaled = self.covariances[np.ix_(at, at)] / np.outer(scale, scale)
        weights = np.linalg.lstsq(scaled, self.covariances[at, -1] / scale, rcond=1e-11)[0] / scale
        return float(self.means[-1] - weights @ self.means[at]), dict(zip(inputs, weights.tolist()))


def feature_products(rows: DataFrame, inputs: Sequence[str], label: str = "units_sold") -> FeatureProducts:
    """Adds up the products of all pairs of ``inputs`` and the label over ``rows``, which hold no nulls there."""
    names = [*inputs, label]
    # Counting from the values of some row keeps the sums small, for example for years.
    origin = rows.select(*(F.col(c).cast("double") for c in names)).first()
    if origin is None:
        raise ValueError("there are no rows to fit")
    x = [F.col(c).cast("double") - F.lit(value) for c, value in zip(names, origin)]
    pairs = [(i, j) for i in range(len(x)) for j in range(i, len(x))]
    sums = rows.agg(F.count(F.lit(1)), *(F.sum(c) for c in x), *(F.sum(x[i] * x[j]) for i, j in pairs)).first()
    n, first, products = sums[0], np.array(sums[1 : len(x) + 1]), sums[len(x) + 1 :]
    moments = np.zeros((len(x), len(x)))
    for (i, j), value in zip(pairs, products):
        moments[i, j] = moments[j, i] = value / n
    return FeatureProducts(tuple(inputs), np.array(origin) + first / n, moments - np.outer(first, first) / n**2)


def predict(intercept: float, weights: Mapping[str, float]) -> Column:
    """The fitted value of a row."""
    value = F.lit(intercept)
    for name, weight in weights.items():
        value = value + F.lit(weight) * F.col(name)
    return value


def errors_by_fit(products: FeatureProducts, test: DataFrame, fits: Mapping[str, Sequence[str]], label: str = "units_sold") -> DataFrame:
    """(fit, rows, mae, rmse) on ``test`` of one least-squares fit per entry of ``fits``, which names its inputs."""
    values = [F.struct(F.lit(name).alias("fit"), predict(*products.fit(inputs)).alias("value")) for name, inputs in fits.items()]
    scored = test.select(F.col(label).cast("double").alias("label"), F.explode(F.array(*values)).alias("of"))
    miss = F.col("of.value") - F.col("label")
    return scored.groupBy("of.fit").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.abs(miss)).alias("mae"), F.sqrt(F.avg(miss * miss)).alias("rmse")
    )
