"""The three facts: order lines, payments and reviews.

Lookups that depend only on the order (status, purchase day, daily rate, price index, customer record
and its location) are resolved at order grain first. Order grain is smaller than line grain, and the
calendar-sized sides are broadcast, so the line-grain data shuffles once on ``order_id``; the
keep-first window on ``(order_id, item_no)`` reuses that partitioning.

Builders return *staged* facts (wide types, rounded doubles); ``schema.conform`` casts for publishing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import round2
from starmart.functions.timing import elapsed_days_floor, elapsed_hours
from starmart.operators.dedup import first_occurrence, keep_first
from starmart.operators.keys import dense_key
from starmart.plans import dimensions as D

DELIVERED = "delivered"


@dataclass
class Dimensions:
    """Staged (or published) dimensions plus the monthly price index the order-line fact needs.

    A fact build only reads the dimensions it looks up (see ``FACT_DEPENDENCIES``); the others may be
    left out.
    """

    dim_customer: DataFrame | None = None
    dim_product: DataFrame | None = None
    dim_location: DataFrame | None = None
    dim_fx_rate: DataFrame | None = None
    dim_date: DataFrame | None = None
    dim_seller: DataFrame | None = None
    dim_order_status: DataFrame | None = None
    price_index: DataFrame | None = None
    fx_days: int = D.window_days(*D.FX_WINDOW)

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "dim_customer": self.dim_customer,
            "dim_product": self.dim_product,
            "dim_location": self.dim_location,
            "dim_fx_rate": self.dim_fx_rate,
            "dim_date": self.dim_date,
            "dim_seller": self.dim_seller,
            "dim_order_status": self.dim_order_status,
        }


# The dimensions (and price index) each fact looks up.
FACT_DEPENDENCIES = {
    "fact_order_item": (
        "dim_customer", "dim_product", "dim_location", "dim_fx_rate", "dim_date", "dim_seller", "dim_order_status",
        "price_index",
    ),
    "fact_payment": ("dim_customer", "dim_date", "dim_fx_rate"),
    "fact_review": ("dim_customer", "dim_date"),
}


def build_dimensions(x, fx_window: tuple[str, str] = D.FX_WINDOW) -> Dimensions:
    """All seven dimensions and the price index from an ``Extracts`` folder."""
    return Dimensions(
        dim_customer=D.dim_customer(x.customers),
        dim_product=D.dim_product(x.products, x.table("category_names", positioned=False)),
        dim_location=D.dim_location(x.geolocation),
        dim_fx_rate=D.dim_fx_rate(x.table("rate_payloads", positioned=False), *fx_window),
        dim_date=D.dim_date(x.table("order_headers", positioned=False), x.table("reviews", positioned=False)),
        dim_seller=D.dim_seller(x.sellers),
        dim_order_status=D.dim_order_status(x.table("order_headers", positioned=False)),
        price_index=D.monthly_price_index(x.table("inflation", positioned=False)),
        fx_days=D.window_days(*fx_window),
    )


def delivery_measures(status: Column, delivered_at: Column, estimated_at: Column, delivered: str = DELIVERED):
    """``is_delivered``, ``delay_days`` and ``is_late`` of an order.

    ``is_delivered``: status is exactly ``delivered`` (null gives false). ``delay_days``: whole days from
    the estimate to the delivery, floored, for delivered orders with both timestamps. ``is_late``:
    ``delay_days > 0``, false when the delay is null.
    """
    is_delivered = F.coalesce(status == F.lit(delivered), F.lit(False))
    delay = F.when(is_delivered, elapsed_days_floor(estimated_at, delivered_at))
    is_late = F.coalesce(delay > 0, F.lit(False))
    return is_delivered, delay, is_late


def _bounded_broadcast(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= D.BROADCAST_ROW_LIMIT else df


def _orders(orders: DataFrame) -> DataFrame:
    return orders.select(
        "order_id",
        "customer_id",
        F.col("order_status").alias("status"),
        F.col("order_purchase_timestamp").alias("purchased_at"),
        F.col("order_delivered_customer_date").alias("delivered_at"),
        F.col("order_estimated_delivery_date").alias("estimated_at"),
        F.to_date("order_purchase_timestamp").alias("purchase_day"),
    )


def _purchase_day_keys(dims: Dimensions) -> tuple[DataFrame, DataFrame]:
    cal = dims.dim_date.select("time_sk", F.col("cal_date").alias("purchase_day"))
    fx = _bounded_broadcast(
        dims.dim_fx_rate.select("fx_sk", F.col("rate_date").alias("purchase_day"), F.round(F.col("rate").cast("double"), 6).alias("rate")),
        dims.fx_days,
    )
    return cal, fx


def first_locations(dim_location: DataFrame) -> DataFrame:
    """The lowest ``geo_sk`` of each exact (zip, city, state) triple (an aggregate, so hot zips are cheap)."""
    return dim_location.groupBy("zip", "city", "state").agg(F.min("geo_sk").alias("geo_sk"))


def located_customers(dims: Dimensions) -> DataFrame:
    """Customer records with the first location of their exact (zip, city, state); unmatched records drop."""
    return dims.dim_customer.join(first_locations(dims.dim_location), ["zip", "city", "state"]).select(
        "customer_id", "customer_sk", "geo_sk"
    )


def order_item_candidates(order_items: DataFrame, orders: DataFrame, dims: Dimensions) -> DataFrame:
    """Every (line, customer record) pair that passes all lookups of the order-line fact."""
    cal, fx = _purchase_day_keys(dims)
    cpi = dims.price_index.select(F.col("period").alias("purchase_month"), "cpi", "base_cpi")
    order_side = (
        _orders(orders)
        .join(dims.dim_order_status.select("status_sk", "status"), "status")
        .join(cal, "purchase_day")
        .join(fx, "purchase_day")
        .withColumn("purchase_month", F.trunc("purchase_day", "month"))
        .join(cpi, "purchase_month", "left")
        .join(located_customers(dims), "customer_id")
    )
    lines = order_items.select(
        "ord",
        "order_id",
        F.col("order_item_id").alias("item_no"),
        "product_id",
        "seller_id",
        "price",
        "freight_value",
    )
    return (
        lines.join(dims.dim_product.select("product_id", "product_sk"), "product_id")
        .join(dims.dim_seller.select("seller_id", "seller_sk"), "seller_id")
        .join(order_side, "order_id")
    )


def order_item_measures(first: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Measures of kept order lines: rounded, converted and inflation-adjusted prices and delivery flags.

    ``keep`` names extra columns to carry through (such as the purchase day of a daily batch).
    """
    is_delivered, delay, is_late = delivery_measures(F.col("status"), F.col("delivered_at"), F.col("estimated_at"))
    price = round2("price")
    return first.select(
        *keep,
        "ord",
        "order_id",
        "item_no",
        "customer_sk",
        "product_sk",
        "seller_sk",
        "time_sk",
        "geo_sk",
        "fx_sk",
        "status_sk",
        price.alias("price"),
        round2(price * F.col("rate")).alias("price_converted"),
        round2(price * (F.col("base_cpi") / F.col("cpi"))).alias("price_real"),
        round2("freight_value").alias("freight"),
        delay.alias("delay_days"),
        is_late.alias("is_late"),
        is_delivered.alias("is_delivered"),
    )


def first_order_item_candidates(candidates: DataFrame) -> DataFrame:
    """The first candidate per (order_id, item_no) by line position, then customer key."""
    return keep_first(candidates, ["order_id", "item_no"], ["ord", "customer_sk"])


def fact_order_item(order_items: DataFrame, orders: DataFrame, dims: Dimensions) -> DataFrame:
    """Order-line fact: the first candidate per (order_id, item_no) by line position, then customer key."""
    first = first_order_item_candidates(order_item_candidates(order_items, orders, dims))
    return dense_key(order_item_measures(first), "order_item_sk", "ord", key_type="bigint", materialize=True).drop("ord")


def fact_payment(payments: DataFrame, orders: DataFrame, dims: Dimensions, dedupe: bool = True) -> DataFrame:
    """Payment fact, distinct after projection (two equal vouchers of one order become one row).

    ``dedupe=False`` keeps every payment row; the distinct form understates totals when one order has
    equal real payments, and is the default because the published warehouse defines the fact that way.
    """
    cal, fx = _purchase_day_keys(dims)
    order_side = (
        _orders(orders)
        .select("order_id", "customer_id", "purchase_day")
        .join(cal, "purchase_day")
        .join(fx, "purchase_day")
        .join(dims.dim_customer.select("customer_id", "customer_sk"), "customer_id")
    )
    amount = round2("payment_value")
    rows = (
        payments.select(
            "ord", "order_id", "payment_type", F.col("payment_installments").alias("installments"), "payment_value"
        )
        .join(order_side, "order_id")
        .select(
            "ord",
            "order_id",
            "customer_sk",
            "time_sk",
            "fx_sk",
            "payment_type",
            amount.alias("amount"),
            round2(amount * F.col("rate")).alias("amount_converted"),
            "installments",
        )
    )
    cols = ["order_id", "customer_sk", "time_sk", "fx_sk", "payment_type", "amount", "amount_converted", "installments"]
    if dedupe:
        rows = first_occurrence(rows, cols)
    return dense_key(rows, "payment_sk", "ord", tiebreak=["customer_sk"], key_type="bigint", materialize=True).drop("ord")


def fact_review(reviews: DataFrame, orders: DataFrame, dims: Dimensions) -> DataFrame:
    """Review fact: one row per review id, with the number of joined reviews of its order.

    ``review_count`` is counted over the joined rows before de-duplication, so repeated rows and
    customer fan-out count. The first row per review id by position, then customer key, survives.
    """
    cal = dims.dim_date.select("time_sk", F.col("cal_date").alias("creation_day"))
    records = dims.dim_customer.groupBy("customer_id").agg(F.count(F.lit(1)).alias("records"))
    order_side = (
        orders.select("order_id", "customer_id")
        .join(records, "customer_id")
        .join(dims.dim_customer.select("customer_id", "customer_sk"), "customer_id")
    )
    joined = (
        reviews.select(
            "ord",
            "review_id",
            "order_id",
            "review_score",
            "review_creation_date",
            "review_answer_timestamp",
            F.to_date("review_creation_date").alias("creation_day"),
        )
        .join(order_side, "order_id")
        .join(cal, "creation_day")
    )
    # Every review of an order meets every record of its customer, so the joined rows need no counting. The
    # reviews are counted as an aggregate joined back (not a window): an order with a huge number of reviews is
    # combined map-side and its join can be split by adaptive skew handling.
    per_order = (
        reviews.select("order_id", "review_id", F.to_date("review_creation_date").alias("creation_day"))
        .join(cal.select("creation_day"), "creation_day", "left_semi")
        .groupBy("order_id").agg(F.count("review_id").alias("reviews"))
    )
    joined = joined.join(per_order, "order_id").withColumn("review_count", F.col("reviews") * F.col("records"))
    first = keep_first(joined, ["review_id"], ["ord", "customer_sk"]).select(
        "ord",
        "review_id",
        "order_id",
        "customer_sk",
        "time_sk",
        F.col("review_score").alias("score"),
        "review_count",
        round2(elapsed_hours("review_creation_date", "review_answer_timestamp")).alias("response_hours"),
    )
    return dense_key(first, "review_sk", "ord", key_type="bigint", materialize=True).drop("ord")


# ---------------------------------------------------------------------------------------------------
# Rows the inner lookups discard.

ITEM_LOOKUPS = ("order", "customer", "product", "seller", "status", "location", "date", "rate")
PAYMENT_LOOKUPS = ("order", "customer", "date", "rate")
REVIEW_LOOKUPS = ("order", "customer", "date")


def _first_failure(checks: list[tuple[str, Column]]) -> Column:
    out = None
    for name, ok in checks:
        cond = ~F.coalesce(ok, F.lit(False))
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def _order_flags(orders: DataFrame, dims: Dimensions) -> DataFrame:
    """Per order: which order-level lookups succeed. One row per order, found with left joins."""
    cal, fx = _purchase_day_keys(dims)
    customers = dims.dim_customer.groupBy("customer_id").agg(F.lit(True).alias("has_customer"))
    located = located_customers(dims).groupBy("customer_id").agg(F.lit(True).alias("has_location"))
    return (
        _orders(orders)
        .join(customers, "customer_id", "left")
        .join(located, "customer_id", "left")
        .join(dims.dim_order_status.select("status", F.lit(True).alias("has_status")), "status", "left")
        .join(cal.select("purchase_day", F.lit(True).alias("has_date")), "purchase_day", "left")
        .join(fx.select("purchase_day", F.lit(True).alias("has_rate")), "purchase_day", "left")
        .select("order_id", F.lit(True).alias("has_order"), "has_customer", "has_location", "has_status", "has_date", "has_rate")
    )


def lookup_rejects(x, dims: Dimensions) -> DataFrame:
    """Source rows of order_items, payments and reviews that their fact's lookups drop.

    ``failed_lookup`` is the first lookup, in the fact's lookup order, that no candidate passes; rows
    removed only by de-duplication are not rejects. ``row_index`` is the row's position in its extract.
    """
    orders = x.table("order_headers", positioned=False)
    flags = _order_flags(orders, dims)
    products = dims.dim_product.groupBy("product_id").agg(F.lit(True).alias("has_product"))
    sellers = dims.dim_seller.groupBy("seller_id").agg(F.lit(True).alias("has_seller"))
    cal = dims.dim_date.select(F.col("cal_date").alias("creation_day"), F.lit(True).alias("has_creation_day"))

    items = (
        x.order_items.select("ord", "order_id", "product_id", "seller_id")
        .join(flags, "order_id", "left")
        .join(products, "product_id", "left")
        .join(sellers, "seller_id", "left")
    )
    items = items.select(
        F.lit("order_items").alias("source_table"),
        F.col("ord").alias("row_index"),
        "order_id",
        _first_failure(
            [
                ("order", F.col("has_order")),
                ("customer", F.col("has_customer")),
                ("product", F.col("has_product")),
                ("seller", F.col("has_seller")),
                ("status", F.col("has_status")),
                ("location", F.col("has_location")),
                ("date", F.col("has_date")),
                ("rate", F.col("has_rate")),
            ]
        ).alias("failed_lookup"),
    )
    pays = x.payments.select("ord", "order_id").join(flags, "order_id", "left").select(
        F.lit("payments").alias("source_table"),
        F.col("ord").alias("row_index"),
        "order_id",
        _first_failure(
            [
                ("order", F.col("has_order")),
                ("customer", F.col("has_customer")),
                ("date", F.col("has_date")),
                ("rate", F.col("has_rate")),
            ]
        ).alias("failed_lookup"),
    )
    revs = (
        x.reviews.select("ord", "order_id", F.to_date("review_creation_date").alias("creation_day"))
        .join(flags.select("order_id", "has_order", "has_customer"), "order_id", "left")
        .join(cal, "creation_day", "left")
        .select(
            F.lit("reviews").alias("source_table"),
            F.col("ord").alias("row_index"),
            "order_id",
            _first_failure(
                [
                    ("order", F.col("has_order")),
                    ("customer", F.col("has_customer")),
                    ("date", F.col("has_creation_day")),
                ]
            ).alias("failed_lookup"),
        )
    )
    return items.unionByName(pays).unionByName(revs).where(F.col("failed_lookup").isNotNull())


# ---------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

R2 = "(round_even(({x}) * 100, 0) / 100)"


def _r2(x: str) -> str:
    return R2.format(x=x)


FACT_CTES_SQL = D.WAREHOUSE_CTES_SQL + f""",
geo_first AS (SELECT zip, city, state, min(geo_sk) AS geo_sk FROM d_location GROUP BY ALL),
cust_loc AS (
  SELECT c.customer_id, c.customer_sk, g.geo_sk FROM d_customer c
  JOIN geo_first g ON c.zip = g.zip AND c.city = g.city AND c.state = g.state),
item_orders AS (
  SELECT o.order_id, o.order_status, o.order_delivered_customer_date AS delivered_at,
         o.order_estimated_delivery_date AS estimated_at, s.status_sk, t.time_sk, f.fx_sk, f.rate,
         c.cpi, c.base_cpi, cl.customer_sk, cl.geo_sk
  FROM order_headers o
  JOIN d_status s ON s.status = o.order_status
  JOIN d_date t ON t.cal_date = CAST(o.order_purchase_timestamp AS DATE)
  JOIN d_fx f ON f.rate_date = CAST(o.order_purchase_timestamp AS DATE)
  LEFT JOIN d_cpi c ON c.period = CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE)
  JOIN cust_loc cl ON cl.customer_id = o.customer_id),
item_firsts AS (
  SELECT i.ord, i.order_id, i.order_item_id AS item_no, io.customer_sk, p.product_sk, sl.seller_sk,
         io.time_sk, io.geo_sk, io.fx_sk, io.status_sk, io.rate, io.cpi, io.base_cpi, i.price, i.freight_value,
         io.order_status, io.delivered_at, io.estimated_at
  FROM src_items i
  JOIN d_product p ON p.product_id = i.product_id
  JOIN d_seller sl ON sl.seller_id = i.seller_id
  JOIN item_orders io ON io.order_id = i.order_id
  QUALIFY row_number() OVER (PARTITION BY i.order_id, i.order_item_id ORDER BY i.ord, io.customer_sk) = 1),
f_item AS (
  SELECT CAST(row_number() OVER (ORDER BY ord) AS BIGINT) AS order_item_sk, order_id,
         CAST(item_no AS TINYINT) AS item_no, customer_sk, product_sk, seller_sk, time_sk, geo_sk, fx_sk, status_sk,
         CAST({_r2('price')} AS DECIMAL(12,2)) AS price,
         CAST({_r2(_r2('price') + ' * rate')} AS DECIMAL(12,2)) AS price_converted,
         CAST({_r2(_r2('price') + ' * (base_cpi / cpi)')} AS DECIMAL(12,2)) AS price_real,
         CAST({_r2('freight_value')} AS DECIMAL(12,2)) AS freight,
         CAST(CASE WHEN order_status = 'delivered'
                   THEN floor(date_diff('microsecond', estimated_at, delivered_at) / 86400000000.0) END AS SMALLINT) AS delay_days,
         coalesce(order_status = 'delivered'
                  AND floor(date_diff('microsecond', estimated_at, delivered_at) / 86400000000.0) > 0, false) AS is_late,
         coalesce(order_status = 'delivered', false) AS is_delivered
  FROM item_firsts),
pay_orders AS (
  SELECT o.order_id, c.customer_sk, t.time_sk, f.fx_sk, f.rate
  FROM order_headers o
  JOIN d_customer c ON c.customer_id = o.customer_id
  JOIN d_date t ON t.cal_date = CAST(o.order_purchase_timestamp AS DATE)
  JOIN d_fx f ON f.rate_date = CAST(o.order_purchase_timestamp AS DATE)),
pay_rows AS (
  SELECT p.ord, p.order_id, po.customer_sk, po.time_sk, po.fx_sk, p.payment_type,
         {_r2('p.payment_value')} AS amount, {_r2(_r2('p.payment_value') + ' * po.rate')} AS amount_converted,
         p.payment_installments AS installments
  FROM src_payments p JOIN pay_orders po ON po.order_id = p.order_id),
f_payment AS (
  SELECT CAST(row_number() OVER (ORDER BY min(ord), customer_sk) AS BIGINT) AS payment_sk, order_id, customer_sk,
         time_sk, fx_sk, payment_type, CAST(amount AS DECIMAL(12,2)) AS amount,
         CAST(amount_converted AS DECIMAL(12,2)) AS amount_converted, CAST(installments AS TINYINT) AS installments
  FROM pay_rows GROUP BY order_id, customer_sk, time_sk, fx_sk, payment_type, amount, amount_converted, installments),
rev_joined AS (
  SELECT r.ord, r.review_id, r.order_id, c.customer_sk, t.time_sk, r.review_score,
         r.review_creation_date, r.review_answer_timestamp,
         count(r.review_id) OVER (PARTITION BY r.order_id) AS review_count
  FROM src_reviews r
  JOIN order_headers o ON o.order_id = r.order_id
  JOIN d_customer c ON c.customer_id = o.customer_id
  JOIN d_date t ON t.cal_date = CAST(r.review_creation_date AS DATE)),
rev_firsts AS (
  SELECT * FROM rev_joined QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ord, customer_sk) = 1),
f_review AS (
  SELECT CAST(row_number() OVER (ORDER BY ord) AS BIGINT) AS review_sk, review_id, order_id, customer_sk, time_sk,
         CAST(review_score AS TINYINT) AS score, CAST(review_count AS TINYINT) AS review_count,
         CAST({_r2("date_diff('microsecond', review_creation_date, review_answer_timestamp) / 3600000000.0")} AS DECIMAL(8,2)) AS response_hours
  FROM rev_firsts)
"""

FACT_ORDER_ITEM_SQL = FACT_CTES_SQL + "SELECT * FROM f_item"
FACT_PAYMENT_SQL = FACT_CTES_SQL + "SELECT * FROM f_payment"
FACT_REVIEW_SQL = FACT_CTES_SQL + "SELECT * FROM f_review"

LOOKUP_REJECTS_SQL = FACT_CTES_SQL + """,
flags AS (
  SELECT o.order_id,
         EXISTS (SELECT 1 FROM d_customer c WHERE c.customer_id = o.customer_id) AS has_customer,
         EXISTS (SELECT 1 FROM cust_loc cl WHERE cl.customer_id = o.customer_id) AS has_location,
         EXISTS (SELECT 1 FROM d_status s WHERE s.status = o.order_status) AS has_status,
         EXISTS (SELECT 1 FROM d_date t WHERE t.cal_date = CAST(o.order_purchase_timestamp AS DATE)) AS has_date,
         EXISTS (SELECT 1 FROM d_fx f WHERE f.rate_date = CAST(o.order_purchase_timestamp AS DATE)) AS has_rate
  FROM order_headers o),
rej_items AS (
  SELECT 'order_items' AS source_table, i.ord AS row_index, i.order_id,
         CASE WHEN f.order_id IS NULL THEN 'order' WHEN NOT f.has_customer THEN 'customer'
              WHEN NOT EXISTS (SELECT 1 FROM d_product p WHERE p.product_id = i.product_id) THEN 'product'
              WHEN NOT EXISTS (SELECT 1 FROM d_seller s WHERE s.seller_id = i.seller_id) THEN 'seller'
              WHEN NOT f.has_status THEN 'status' WHEN NOT f.has_location THEN 'location'
              WHEN NOT f.has_date THEN 'date' WHEN NOT f.has_rate THEN 'rate' END AS failed_lookup
  FROM src_items i LEFT JOIN flags f ON f.order_id = i.order_id),
rej_payments AS (
  SELECT 'payments' AS source_table, p.ord AS row_index, p.order_id,
         CASE WHEN f.order_id IS NULL THEN 'order' WHEN NOT f.has_customer THEN 'customer'
              WHEN NOT f.has_date THEN 'date' WHEN NOT f.has_rate THEN 'rate' END AS failed_lookup
  FROM src_payments p LEFT JOIN flags f ON f.order_id = p.order_id),
rej_reviews AS (
  SELECT 'reviews' AS source_table, r.ord AS row_index, r.order_id,
         CASE WHEN f.order_id IS NULL THEN 'order' WHEN NOT f.has_customer THEN 'customer'
              WHEN NOT EXISTS (SELECT 1 FROM d_date t WHERE t.cal_date = CAST(r.review_creation_date AS DATE)) THEN 'date'
         END AS failed_lookup
  FROM src_reviews r LEFT JOIN flags f ON f.order_id = r.order_id)
SELECT * FROM (SELECT * FROM rej_items UNION ALL SELECT * FROM rej_payments UNION ALL SELECT * FROM rej_reviews)
WHERE failed_lookup IS NOT NULL"""

LOOKUP_REJECT_SUMMARY_SQL = LOOKUP_REJECTS_SQL.replace(
    "SELECT * FROM (SELECT * FROM rej_items UNION ALL SELECT * FROM rej_payments UNION ALL SELECT * FROM rej_reviews)\nWHERE failed_lookup IS NOT NULL",
    "SELECT source_table, failed_lookup, count(*) AS rows, count(DISTINCT order_id) AS orders FROM ("
    "SELECT * FROM rej_items UNION ALL SELECT * FROM rej_payments UNION ALL SELECT * FROM rej_reviews)\n"
    "WHERE failed_lookup IS NOT NULL GROUP BY source_table, failed_lookup",
)

FACT_PAYMENT_ALL_ROWS_SQL = FACT_CTES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY ord, customer_sk) AS BIGINT) AS payment_sk, order_id, customer_sk, time_sk, fx_sk,
       payment_type, CAST(amount AS DECIMAL(12,2)) AS amount, CAST(amount_converted AS DECIMAL(12,2)) AS amount_converted,
       CAST(installments AS TINYINT) AS installments
FROM pay_rows"""
