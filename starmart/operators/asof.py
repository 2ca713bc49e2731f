"""What had happened before a moment: running totals of events, as of each query's own time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def totals_before(queries: DataFrame, events: DataFrame, by: str, at: str, measures: Sequence[str]) -> DataFrame:
    """Add to every row of ``queries`` the sums of ``measures`` over the ``events`` of its ``by`` value strictly before ``at``.

    Sums run within each day, and over the days before it from one row per day. So a value that a large share of all
    events carry is spread over as many tasks as there are days. Sums are 0 without earlier events, and null where
    ``by`` is null.
    """
    asked = queries.select(by, at, F.lit(0).alias("_event"), F.struct(*queries.columns).alias("_query"), *(F.lit(0).cast("long").alias(m) for m in measures))
    rows = asked.unionByName(events.select(by, at, F.lit(1).alias("_event"), *(F.col(m).cast("long").alias(m) for m in measures)), allowMissingColumns=True)
    rows = rows.withColumn("_day", F.to_date(at))

    earlier_days = Window.partitionBy(by).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(by, "_day").agg(*(F.sum(m).alias(m) for m in measures))
    days = days.select(by, "_day", *(F.coalesce(F.sum(m).over(earlier_days), F.lit(0)).alias(f"_{m}") for m in measures))

    # Queries come before the events of their own moment, which they must not count.
    same_day = Window.partitionBy(by, "_day").orderBy(at, "_event").rowsBetween(Window.unboundedPreceding, 0)
    inside = rows.select(by, "_day", "_event", "_query", *(F.sum(m).over(same_day).alias(m) for m in measures)).where(F.col("_event") == 0)
    return inside.join(days, [by, "_day"], "left").select("_query.*", *((F.col(m) + F.col(f"_{m}")).alias(m) for m in measures))
