"""Replenishment and forecast-reporting rules as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.config import DEFAULTS


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def whole_units(x: Column | str) -> Column:
    """Round half away from zero to a whole number, as a double."""
    return F.round(_c(x).cast("double"), 0)


def band(prediction: Column | str, share: float) -> Column:
    """A fixed share of the unrounded prediction, rounded to whole units; never clamped."""
    return whole_units(_c(prediction) * F.lit(share))


def target_stock(demand: Column | str, cover: float = DEFAULTS.cover) -> Column:
    """Stock that covers horizon demand with a safety margin."""
    return whole_units(_c(demand) * F.lit(cover))


def reorder_units(target: Column | str, stock: Column | str) -> Column:
    """Target minus stock when the target is higher, else 0; unknown stock gives 0."""
    t, s = _c(target), _c(stock)
    return F.when(t > s, t - s).otherwise(F.lit(0.0)).cast("double")


def priority(
    reorder: Column | str,
    demand: Column | str,
    ratio: float = DEFAULTS.urgent_ratio,
    labels: tuple[str, str, str] = DEFAULTS.priority_labels,
) -> Column:
    """Urgent when the reorder exceeds ``ratio`` of demand, normal when positive, else none."""
    r, d = _c(reorder), _c(demand)
    urgent, normal, none = labels
    return F.when(r > F.lit(ratio) * d, F.lit(urgent)).when(r > F.lit(0), F.lit(normal)).otherwise(F.lit(none))


def priority_rank(p: Column | str, labels: tuple[str, str, str] = DEFAULTS.priority_labels) -> Column:
    """0 for urgent, 1 for normal, 2 for none, 3 for anything else."""
    c = _c(p)
    return F.when(c == labels[0], 0).when(c == labels[1], 1).when(c == labels[2], 2).otherwise(3)


def net_revenue(units: Column | str, price: Column | str, discount: Column | str) -> Column:
    """Units x price x (1 - discount), half-even to cents, as a double.

    The product is taken in decimal arithmetic, so a value that is exactly
    halfway in decimal (22 x 3.63 x 0.75 = 59.895) rounds as written rather
    than by its nearest binary double.
    """
    exact = (
        _c(units).cast("decimal(20,0)")
        * _c(price).cast("decimal(20,8)")
        * (F.lit(1).cast("decimal(20,8)") - _c(discount).cast("decimal(20,8)"))
    )
    return F.bround(exact, 2).cast("double")
