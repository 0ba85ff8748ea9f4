"""Money and rounding expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(10,2)"
RATE = "decimal(5,2)"


def to_decimal(col: Column, type_name: str = MONEY) -> Column:
    """Cast to a decimal, rounding half up; null when it does not fit."""
    return col.try_cast(type_name)


def pct(part: Column, whole: Column, digits: int = 1) -> Column:
    """100 * part / whole rounded half to even; 0.0 when whole is zero or null."""
    ratio = F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))
    return F.coalesce(F.bround(ratio, digits), F.lit(0.0))
