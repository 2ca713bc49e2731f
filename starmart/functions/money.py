"""Money rounding.

Amounts are rounded to cents the way NumPy rounds: scale by 100, round half to even, scale back, all in
double arithmetic. Spark's ``round`` rounds half up and ``bround`` rounds the decimal expansion, and both
disagree with that on values such as 0.545 or 2.675, so the builders use ``rint`` instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(col: Column | str) -> Column:
    """Round a double to two decimals, ties to even on the scaled value: ``rint(x * 100) / 100``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.rint(c * F.lit(100.0)) / F.lit(100.0)


def money(col: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """``round2`` of a double, stored as an exact decimal (``decimal(12,2)`` by default)."""
    return round2(col).cast(f"decimal({precision},{scale})")
