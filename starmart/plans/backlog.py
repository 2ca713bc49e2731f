"""The daily backlog: orders placed, awaiting delivery and overdue per customer state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.plans.facts import DELIVERED

ENDED_UNDELIVERED = ("canceled", "unavailable")


def delivery_backlog_daily(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders placed, awaiting delivery and overdue at the end of each day, per customer state.

    Every order adds one to a count on the day it enters it and takes one away on the day it leaves, and running sums
    give the counts. The changes are summed per state and day before the shuffle, so that all later steps work on a
    table as large as the calendar times the states. An order whose delivery is dated before its purchase never waits.

    Canceled and unavailable orders are left out, and so are delivered ones without a delivery date. All days between
    the first and the last purchase appear for every state, null included; null stands for orders without a customer.
    """
    status, bought = F.col("order_status"), F.to_date("order_purchase_timestamp")
    delivered, promised = F.to_date("order_delivered_customer_date"), F.to_date("order_estimated_delivery_date")
    ended = F.coalesce(status.isin(*ENDED_UNDELIVERED) | ((status == DELIVERED) & delivered.isNull()), F.lit(False))
    states = customers.groupBy("customer_id").agg(F.min_by("customer_state", "ord").alias("state"))

    overdue_on = F.when(promised.isNotNull(), F.greatest(bought, F.date_add(promised, 1)))
    changes = [
        (bought, 1, 1, 0),
        (F.when(delivered.isNotNull(), F.greatest(bought, delivered)), 0, -1, 0),
        (overdue_on, 0, 0, 1),
        (F.when(delivered.isNotNull() & overdue_on.isNotNull(), F.greatest(overdue_on, delivered)), 0, 0, -1),
    ]
    fields = ("changed", "placed", "awaiting", "overdue")
    steps = F.array(*(F.struct(*(F.lit(v).alias(n) for n, v in zip(fields, change, strict=True))) for change in changes))
    daily = (
        orders.where(~ended).withColumn("steps", steps).join(states, "customer_id", "left")
        .select("state", F.inline("steps")).where(F.col("changed").isNotNull())
        .groupBy("state", "changed").agg(*(F.sum(c).alias(c) for c in fields[1:]))
    )

    purchase_day = F.when(F.col("placed") > 0, F.col("changed"))
    bounded = daily.withColumns({"first": F.min(purchase_day).over(Window.partitionBy()), "last": F.max(purchase_day).over(Window.partitionBy())})
    in_order = Window.partitionBy("state").orderBy("changed")
    counts = bounded.where(F.col("changed") <= F.col("last")).select(
        "state",
        "changed",
        "placed",
        *(F.sum(c).over(in_order).alias(c) for c in fields[2:]),
        F.when(F.row_number().over(in_order) == 1, F.col("first")).otherwise(F.col("changed")).alias("since"),
        F.coalesce(F.date_sub(F.lead("changed").over(in_order), 1), F.col("last")).alias("until"),
    )
    # Counts hold until the state's next change; a state's days before its first order count nothing.
    days = counts.withColumn("day", F.explode(F.sequence("since", "until")))
    known = F.col("day") >= F.col("changed")
    return days.select(
        "day",
        "state",
        F.when(F.col("day") == F.col("changed"), F.col("placed")).otherwise(0).alias("placed"),
        *(F.when(known, F.col(c)).otherwise(0).alias(c) for c in fields[2:]),
    )


# ---------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB): counts every day and state on its own.

DELIVERY_BACKLOG_DAILY_SQL = """
WITH states AS (
  SELECT customer_id, customer_state AS state FROM (SELECT *, row_number() OVER () AS ord FROM customers)
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ord) = 1),
counted AS (
  SELECT s.state, CAST(order_purchase_timestamp AS DATE) AS bought, CAST(order_delivered_customer_date AS DATE) AS delivered,
         CAST(order_estimated_delivery_date AS DATE) AS promised
  FROM order_headers o LEFT JOIN states s ON s.customer_id = o.customer_id
  WHERE coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
    AND NOT (coalesce(order_status, '') = 'delivered' AND order_delivered_customer_date IS NULL)),
days AS (SELECT CAST(unnest(generate_series(min(bought), max(bought), INTERVAL 1 DAY)) AS DATE) AS day FROM counted),
grid AS (SELECT day, state FROM days, (SELECT DISTINCT state FROM counted))
SELECT g.day, g.state,
       count(*) FILTER (WHERE c.bought = g.day) AS placed,
       count(c.bought) FILTER (WHERE c.delivered IS NULL OR c.delivered > g.day) AS awaiting,
       count(c.bought) FILTER (WHERE (c.delivered IS NULL OR c.delivered > g.day) AND c.promised < g.day) AS overdue
FROM grid g LEFT JOIN counted c ON c.state IS NOT DISTINCT FROM g.state AND c.bought <= g.day
GROUP BY ALL"""
