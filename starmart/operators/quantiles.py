"""Exact nearest-rank quantiles without collecting a group into one task.

``p_q`` of a group is the smallest value ``v`` with at least ``q`` of the group's values ``<= v``: the
value at rank ``ceil(q * n)`` in sorted order. A percentile aggregate would buffer every distinct value
of a group in one task, which fails when one group holds a third of all rows. Instead:

1. count rows per (group, bucket) with ``bucket = floor(value / width)``, an aggregate that combines
   map-side, and locate the bucket holding the target rank with a running sum over each group's
   buckets (one row per occupied bucket);
2. count the distinct values of only that bucket and locate the value at the remaining rank.

Both passes are joins and aggregates on bounded inputs; nulls in group columns form their own group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _rank_expr(n: F.Column, q_num: int, q_den: int) -> F.Column:
    # ceil(q * n) in integer arithmetic, so 0.9 * 10 is 9 and not 9.000000000000002.
    return ((n * q_num + (q_den - 1)) / q_den).cast("long")


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    quantiles: Sequence[tuple[str, int, int]],
    bucket_width: float = 1.0,
) -> DataFrame:
    """One row per group: ``group_cols``, ``n`` and one column per ``(name, numerator, denominator)``.

    ``(p50, 1, 2)`` asks for the median, ``(p90, 9, 10)`` for the 90th percentile. Null values are
    ignored.
    """
    g = list(group_cols)
    vals = df.select(*g, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    vals = vals.withColumn("_b", F.floor(F.col("_v") / F.lit(bucket_width)))
    sizes = vals.groupBy(*g).agg(F.count(F.lit(1)).alias("n"))

    targets = sizes.select(
        *g,
        "n",
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("_q"), _rank_expr(F.col("n"), a, b).alias("_k")) for name, a, b in quantiles])
        ).alias("_t"),
    ).select(*g, "n", "_t._q", "_t._k")

    hist = vals.groupBy(*g, "_b").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("_cum", F.sum("_c").over(w)).withColumn("_before", F.col("_cum") - F.col("_c"))

    def same_group(a: DataFrame, b: DataFrame):
        return [a[c].eqNullSafe(b[c]) for c in g]

    t, h = targets.alias("t"), hist.alias("h")
    located = t.join(h, same_group(t, h) + [F.col("h._before") < F.col("t._k"), F.col("t._k") <= F.col("h._cum")]).select(
        *[F.col(f"t.{c}").alias(c) for c in g], "t._q", "h._b", (F.col("t._k") - F.col("h._before")).alias("_r")
    )

    v, lo = vals.alias("v"), located.alias("l")
    in_bucket = (
        v.join(lo, same_group(v, lo) + [F.col("v._b") == F.col("l._b")])
        .groupBy(*[F.col(f"l.{c}").alias(c) for c in g], F.col("l._q").alias("_q"), F.col("l._r").alias("_r"), F.col("v._v").alias("_v"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    w2 = Window.partitionBy(*g, "_q").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    picked = (
        in_bucket.withColumn("_cum", F.sum("_c").over(w2))
        .where((F.col("_cum") - F.col("_c") < F.col("_r")) & (F.col("_r") <= F.col("_cum")))
        .groupBy(*g)
        .pivot("_q", [name for name, _, _ in quantiles])
        .agg(F.first("_v"))
    )
    s, p = sizes.alias("s"), picked.alias("p")
    return s.join(p, same_group(s, p), "left").select(
        *[F.col(f"s.{c}").alias(c) for c in g], F.col("s.n").alias("n"), *[F.col(f"p.{name}").alias(name) for name, _, _ in quantiles]
    )
