"""Strict parsing of date text from the daily feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DAY_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def iso_date(text: Column | str) -> Column:
    """``yyyy-MM-dd`` text naming a real day as a date, anything else as null.

    Padded text, other layouts and impossible days (``2025-02-30``) give null
    instead of failing the job.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(ISO_DAY_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def day_of_week(date: Column | str) -> Column:
    """1 = Sunday ... 7 = Saturday."""
    return F.dayofweek(date)


def weekend_flag(date: Column | str) -> Column:
    """1 on Saturday or Sunday, else 0 (also for a null date)."""
    return F.when(F.dayofweek(date).isin(1, 7), F.lit(1)).otherwise(F.lit(0))
