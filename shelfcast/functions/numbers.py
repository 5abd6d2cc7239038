"""Reading numbers from provider text cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cell with a point: optional sign, digits, point, digits, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+\.[0-9]+([eE][+-]?[0-9]+)?$"
# A cell without a point: optional sign and digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _trimmed(text: Column | str) -> Column:
    c = F.col(text) if isinstance(text, str) else text
    return F.trim(c)


def is_numeric_text(text: Column | str) -> Column:
    t = _trimmed(text)
    return F.when(t.contains("."), t.rlike(DECIMAL_PATTERN)).otherwise(t.rlike(INTEGER_PATTERN))


def text_number(text: Column | str) -> Column:
    """The cell as a double: trimmed, empty to null, unparseable to null."""
    t = _trimmed(text)
    return F.when(is_numeric_text(t), t.try_cast("double"))


def leftover_text(text: Column | str) -> Column:
    """The trimmed cell when it is non-empty and not a number, else null."""
    t = _trimmed(text)
    return F.when((t != F.lit("")) & ~is_numeric_text(t), t)


def typed_cell(text: Column | str) -> Column:
    """A text cell typed per its content, as ``struct<long, double, text>``.

    Integer text fills ``long``; decimal text fills ``double``; other
    non-empty text stays in ``text``; empty text and null give all nulls.
    """
    t = _trimmed(text)
    is_int = ~t.contains(".") & t.rlike(INTEGER_PATTERN)
    is_dec = t.contains(".") & t.rlike(DECIMAL_PATTERN)
    return F.struct(
        F.when(is_int, t.try_cast("long")).alias("long"),
        F.when(is_dec, t.try_cast("double")).alias("double"),
        F.when((t != F.lit("")) & ~(is_int | is_dec), t).alias("text"),
    )
