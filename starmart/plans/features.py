"""What was known of an order's seller and buyer at the moment of purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.asof import totals_before
from starmart.plans.facts import delivery_measures


def order_features_asof(orders: DataFrame, order_items: DataFrame, customers: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per order and seller with the seller's record and the buyer's orders before the purchase.

    Each fact about an earlier order counts from the moment it became known: the order from its purchase, its
    delivery and reviews from their own dates. So nothing dated at the purchase or later changes a row, and models
    trained on these rows learn only from what will be known when they are used.
    """
    is_delivered, _, is_late = delivery_measures(F.col("order_status"), F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date"))
    headers = orders.select(
        "order_id", "customer_id", F.col("order_purchase_timestamp").alias("at"), F.when(is_delivered, F.col("order_delivered_customer_date")).alias("delivered_at"), is_late.alias("late")
    )
    sold = order_items.select("order_id", "seller_id").distinct().join(headers, "order_id")

    def event(moment, **measures):
        named = {"seller_orders": 0, "seller_delivered": 0, "seller_late": 0, "scores": 0, "score_sum": 0} | measures
        return F.struct(F.greatest("at", moment).alias("at"), *(F.lit(v).cast("long").alias(n) if isinstance(v, int) else v.cast("long").alias(n) for n, v in named.items()))

    known = F.array(event(F.col("at"), seller_orders=1), F.when(F.col("delivered_at").isNotNull(), event(F.col("delivered_at"), seller_delivered=1, seller_late=F.col("late"))))
    own = sold.select("seller_id", F.explode(known).alias("event")).where(F.col("event").isNotNull())
    filed = reviews.distinct().select("order_id", "review_score", F.col("review_creation_date").alias("filed_at"))
    rated = sold.join(filed, "order_id").where(F.col("filed_at").isNotNull() & F.col("review_score").isNotNull()).select(
        "seller_id", event(F.col("filed_at"), scores=1, score_sum=F.col("review_score")).alias("event")
    )
    measures = ["seller_orders", "seller_delivered", "seller_late", "scores", "score_sum"]
    sellers = totals_before(sold.select("order_id", "seller_id", "at"), own.unionByName(rated).select("seller_id", "event.*"), "seller_id", "at", measures)

    persons = customers.groupBy("customer_id").agg(F.min_by("customer_unique_id", "ord").alias("person"))
    bought = headers.join(persons, "customer_id", "left").select("order_id", "person", "at")
    buyers = totals_before(bought, bought.select("person", "at", F.lit(1).alias("person_orders")), "person", "at", ["person_orders"])
    return sellers.join(buyers.select("order_id", "person_orders"), "order_id").select(
        "order_id",
        "seller_id",
        *measures[:3],
        F.when(F.col("scores") > 0, F.col("score_sum") / F.col("scores")).alias("seller_score"),
        "person_orders",
    )


# ---------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB): compares every order with all earlier ones of its seller and buyer.

ORDER_FEATURES_ASOF_SQL = """
WITH persons AS (
  SELECT customer_id, customer_unique_id AS person FROM (SELECT *, row_number() OVER () AS ord FROM customers)
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ord) = 1),
headers AS (
  SELECT o.order_id, p.person, order_purchase_timestamp AS bought_at,
         CASE WHEN order_status = 'delivered' THEN order_delivered_customer_date END AS delivered_at,
         date_diff('microsecond', order_estimated_delivery_date, order_delivered_customer_date) >= 86400000000 AS late
  FROM order_headers o LEFT JOIN persons p USING (customer_id)),
sold AS (SELECT DISTINCT order_id, seller_id, bought_at, delivered_at, late FROM order_items JOIN headers USING (order_id)),
before AS (
  SELECT a.order_id, a.seller_id, count(b.order_id) AS seller_orders, count(*) FILTER (WHERE b.delivered_at < a.bought_at) AS seller_delivered,
         count(*) FILTER (WHERE b.delivered_at < a.bought_at AND b.late) AS seller_late
  FROM sold a LEFT JOIN sold b ON b.seller_id = a.seller_id AND b.bought_at < a.bought_at GROUP BY ALL),
scores AS (
  SELECT a.order_id, a.seller_id, avg(r.review_score) AS seller_score
  FROM sold a JOIN sold b ON b.seller_id = a.seller_id AND b.bought_at < a.bought_at
  JOIN (SELECT DISTINCT * FROM reviews) r ON r.order_id = b.order_id AND r.review_creation_date < a.bought_at GROUP BY ALL),
buyers AS (
  SELECT a.order_id, CASE WHEN a.person IS NOT NULL THEN count(b.order_id) END AS person_orders
  FROM headers a LEFT JOIN headers b ON b.person = a.person AND b.bought_at < a.bought_at GROUP BY a.order_id, a.person)
SELECT order_id, seller_id, seller_orders, seller_delivered, seller_late, seller_score, person_orders
FROM before LEFT JOIN scores USING (order_id, seller_id) JOIN buyers USING (order_id)"""
