"""Daily and monthly series: spines, gap filling and running products.

Series here are calendar-sized (one row per day or month of a bounded window), so ordered windows over
the whole series are cheap. ``by`` partitions them when there are many series (currencies, indexes).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _lit_date(x: str | dt.date | Column) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        x = dt.date.fromisoformat(x)
    return F.lit(x)


def date_spine(spark: SparkSession, start, end, col: str = "d") -> DataFrame:
    """Every day from ``start`` to ``end`` inclusive. Rejects ``start > end``.

    ``start`` and ``end`` are dates, ISO strings or Columns over a one-row frame.
    """
    if not isinstance(start, Column) and not isinstance(end, Column):
        s = dt.date.fromisoformat(start) if isinstance(start, str) else start
        e = dt.date.fromisoformat(end) if isinstance(end, str) else end
        if s > e:
            raise ValueError(f"date_spine start {s} is after end {e}")
    one = spark.range(1)
    return one.select(F.explode(F.sequence(_lit_date(start), _lit_date(end))).alias(col))


def spine_between(
    bounds: DataFrame, lo: str, hi: str, col: str = "d", step: str | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Expand a one-row frame of bounds into a spine; empty when either bound is null.

    ``step`` is a SQL interval such as ``'1 month'``; days by default. ``keep`` names bound columns to
    carry onto every spine row.
    """
    ok = bounds.where(F.col(lo).isNotNull() & F.col(hi).isNotNull() & (F.col(lo) <= F.col(hi)))
    seq = (
        F.sequence(F.col(lo), F.col(hi))
        if step is None
        else F.sequence(F.col(lo), F.col(hi), F.expr(f"interval {step}"))
    )
    return ok.select(F.explode(seq).alias(col), *keep)


def month_spine(bounds: DataFrame, lo: str, hi: str, col: str = "period") -> DataFrame:
    """Every first-of-month date between two first-of-month bounds of a one-row frame."""
    return spine_between(bounds, lo, hi, col, step="1 month")


def fill_forward_backward(
    df: DataFrame, cols: Sequence[str], order: str, by: Sequence[str] = ()
) -> DataFrame:
    """Fill nulls with the last earlier non-null value, then the leading gap with the first value.

    Both fills use frames anchored at an unbounded edge, which Spark evaluates in one pass.
    """
    w = Window.partitionBy(*by).orderBy(order)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    out = df
    for c in cols:
        out = out.withColumn(
            c, F.coalesce(F.last(c, ignorenulls=True).over(upto), F.first(c, ignorenulls=True).over(whole))
        )
    return out


def running_product(col: str | Column, order: str, by: Sequence[str] = ()) -> Column:
    """Product of ``col`` over this and all earlier rows in ``order``; nulls are skipped.

    ``product`` multiplies in row order, so the result equals a sequential cumulative product bit for
    bit, which ``exp(sum(log(x)))`` does not.
    """
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return F.product(col).over(w)
