"""Person-level reports: repeat buying, cohorts, RFM, delivery-time quantiles and location matching.

A *person* is the ``customer_unique_id`` of the first customers row (in file order) that carries an
order's ``customer_id``; orders whose customer has no row are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import money
from starmart.functions.text import normal_city, normal_state, normal_zip
from starmart.functions.timing import elapsed_hours, months_between_floor
from starmart.operators.quantiles import exact_quantiles
from starmart.plans import dimensions as D

DELIVERED = "delivered"


def first_customer_rows(customers: DataFrame) -> DataFrame:
    """Per ``customer_id``: person and state of its first row (an aggregate, no window)."""
    return customers.groupBy("customer_id").agg(
        F.min_by(F.struct("customer_unique_id", "customer_state"), "ord").alias("_first")
    ).select("customer_id", F.col("_first.customer_unique_id").alias("person_id"), F.col("_first.customer_state").alias("state"))


def person_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """``person_id, order_id, purchased_at`` for orders whose customer has a row."""
    return orders.select("order_id", "customer_id", F.col("order_purchase_timestamp").alias("purchased_at")).join(
        first_customer_rows(customers).select("customer_id", "person_id"), "customer_id"
    ).select("person_id", "order_id", "purchased_at")


def repeat_customer_rate(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """How many persons placed exactly n orders, and their share of all persons."""
    per_person = person_orders(orders, customers).groupBy("person_id").agg(F.count_distinct("order_id").alias("n"))
    dist = per_person.groupBy(F.col("n").cast("int").alias("orders_per_person")).agg(F.count(F.lit(1)).alias("persons"))
    total = per_person.select(F.count(F.lit(1))).scalar()
    return dist.select("orders_per_person", "persons", (F.col("persons") / total).cast("double").alias("share"))


def customer_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Persons of each first-purchase month active at each later month offset."""
    months = (
        person_orders(orders, customers)
        .select("person_id", F.trunc(F.to_date("purchased_at"), "month").alias("m"))
        .where(F.col("m").isNotNull())
        .distinct()
    )
    cohorts = months.groupBy("person_id").agg(F.min("m").alias("cohort_month"))
    active = months.join(cohorts, "person_id").select(
        "cohort_month", months_between_floor("cohort_month", "m").alias("month_offset"), "person_id"
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (
        active.groupBy("cohort_month", "month_offset")
        .agg(F.count(F.lit(1)).alias("persons"))
        .join(sizes, "cohort_month")
        .select("cohort_month", "month_offset", "persons", "cohort_size")
    )


def customer_rfm(orders: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Recency (days before the latest purchase day), frequency (orders) and monetary value per person.

    Monetary value sums each distinct payment row's value rounded to cents (ties to even), exactly.
    """
    po = person_orders(orders, customers)
    ref_day = orders.select(F.max(F.to_date("order_purchase_timestamp"))).scalar()
    pay_per_order = (
        payments.drop("ord").distinct().groupBy("order_id").agg(F.sum(money("payment_value")).alias("_paid"))
    )
    per_order = po.groupBy("person_id", "order_id").agg(F.max(F.to_date("purchased_at")).alias("_day"))
    return (
        per_order.join(pay_per_order, "order_id", "left")
        .groupBy("person_id")
        .agg(
            F.max("_day").alias("last_purchase"),
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("_paid"), F.lit(0)).cast("decimal(22,2)").alias("monetary"),
        )
        .select(
            "person_id",
            "last_purchase",
            F.datediff(ref_day, F.col("last_purchase")).cast("int").alias("recency_days"),
            "orders",
            "monetary",
        )
    )


def delivered_hours_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders (status exactly ``delivered``, delivery time present) with hours and state."""
    return (
        orders.where((F.col("order_status") == DELIVERED) & F.col("order_delivered_customer_date").isNotNull())
        .join(first_customer_rows(customers).select("customer_id", "state"), "customer_id")
        .select("state", elapsed_hours("order_purchase_timestamp", "order_delivered_customer_date").alias("hours"))
    )


def delivery_time_percentiles(orders: DataFrame, customers: DataFrame, bucket_hours: float = 1.0) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of delivery hours per customer state."""
    q = exact_quantiles(
        delivered_hours_by_state(orders, customers), ["state"], "hours", [("p50", 1, 2), ("p90", 9, 10)], bucket_hours
    )
    return q.select("state", F.col("n").alias("orders"), F.col("p50").alias("p50_hours"), F.col("p90").alias("p90_hours"))


def approx_delivery_quantiles(orders: DataFrame, customers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of delivery hours per state (rank error about 1/accuracy)."""
    return (
        delivered_hours_by_state(orders, customers)
        .groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.percentile_approx("hours", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select("state", "orders", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"))
    )


def approx_daily_buyers(orders: DataFrame, customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buying persons per purchase day."""
    return (
        person_orders(orders, customers)
        .groupBy(F.to_date("purchased_at").alias("purchase_date"))
        .agg(F.approx_count_distinct("person_id", rsd).cast("double").alias("buyers_estimate"))
        .where(F.col("purchase_date").isNotNull())
    )


def customer_location_match(dim_customer: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Each customer record's first exact location point and the number of points with its triple."""
    loc = dim_location.groupBy("zip", "city", "state").agg(
        F.min("geo_sk").alias("geo_sk"), F.count(F.lit(1)).alias("points")
    )
    return dim_customer.join(loc, ["zip", "city", "state"], "left").select(
        "customer_sk", "geo_sk", F.coalesce(F.col("points"), F.lit(0)).cast("bigint").alias("points")
    )


def location_match_normalized(dim_customer: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Location match on normalised zip, city and state, beside whether the exact match succeeds."""
    norm = [normal_zip("zip").alias("nz"), normal_city("city").alias("nc"), normal_state("state").alias("ns")]
    loc = dim_location.select("geo_sk", *norm).groupBy("nz", "nc", "ns").agg(F.min("geo_sk").alias("geo_sk"))
    exact = dim_location.groupBy("zip", "city", "state").agg(F.lit(True).alias("exact"))
    cust = dim_customer.select("customer_sk", "zip", "city", "state", *norm)
    return (
        cust.join(loc, ["nz", "nc", "ns"], "left")
        .join(exact, ["zip", "city", "state"], "left")
        .select("customer_sk", "geo_sk", F.coalesce(F.col("exact"), F.lit(False)).alias("exact"))
    )


# ---------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over views named after the extracts.

_PERSONS = """
WITH c AS (SELECT *, row_number() OVER () - 1 AS ord FROM customers),
fc AS (SELECT customer_id, arg_min_null(customer_unique_id, ord) AS person_id, arg_min_null(customer_state, ord) AS state
       FROM c GROUP BY customer_id),
po AS (SELECT fc.person_id, o.order_id, o.order_purchase_timestamp AS purchased_at
       FROM order_headers o JOIN fc USING (customer_id))"""

REPEAT_CUSTOMER_RATE_SQL = _PERSONS + """,
pp AS (SELECT person_id, count(DISTINCT order_id) AS n FROM po GROUP BY person_id)
SELECT CAST(n AS INTEGER) AS orders_per_person, count(*) AS persons, count(*) / (SELECT count(*) FROM pp) AS share
FROM pp GROUP BY n"""

CUSTOMER_COHORT_RETENTION_SQL = _PERSONS + """,
pm AS (SELECT DISTINCT person_id, CAST(date_trunc('month', purchased_at) AS DATE) AS m FROM po WHERE purchased_at IS NOT NULL),
co AS (SELECT person_id, min(m) AS cohort_month FROM pm GROUP BY person_id),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM co GROUP BY cohort_month)
SELECT co.cohort_month,
       CAST((year(pm.m) - year(co.cohort_month)) * 12 + month(pm.m) - month(co.cohort_month) AS INTEGER) AS month_offset,
       count(*) AS persons, sz.cohort_size
FROM pm JOIN co USING (person_id) JOIN sz USING (cohort_month)
GROUP BY co.cohort_month, month_offset, sz.cohort_size"""

CUSTOMER_RFM_SQL = _PERSONS + """,
ref AS (SELECT max(CAST(order_purchase_timestamp AS DATE)) AS r FROM order_headers),
pay AS (SELECT order_id, sum(CAST(round_even(payment_value * 100, 0) / 100 AS DECIMAL(12,2))) AS paid
        FROM (SELECT DISTINCT * FROM payments) GROUP BY order_id),
per_order AS (SELECT person_id, order_id, max(CAST(purchased_at AS DATE)) AS day FROM po GROUP BY person_id, order_id)
SELECT person_id, max(day) AS last_purchase, CAST((SELECT r FROM ref) - max(day) AS INTEGER) AS recency_days,
       count(*) AS orders, CAST(coalesce(sum(paid), 0) AS DECIMAL(22,2)) AS monetary
FROM per_order LEFT JOIN pay USING (order_id) GROUP BY person_id"""

DELIVERY_TIME_PERCENTILES_SQL = _PERSONS + """,
dh AS (SELECT fc.state, date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_customer_date) / 3600000000.0 AS hours
       FROM order_headers o JOIN fc USING (customer_id)
       WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL),
rk AS (SELECT state, hours, row_number() OVER (PARTITION BY state ORDER BY hours) AS rn,
              count(*) OVER (PARTITION BY state) AS n FROM dh)
SELECT state, max(n) AS orders, min(hours) FILTER (WHERE rn = (n + 1) // 2) AS p50_hours,
       min(hours) FILTER (WHERE rn = (9 * n + 9) // 10) AS p90_hours
FROM rk GROUP BY state"""

_LOC_OVER_DIMS = D.WAREHOUSE_CTES_SQL

CUSTOMER_LOCATION_MATCH_SQL = _LOC_OVER_DIMS + """,
loc AS (SELECT zip, city, state, min(geo_sk) AS geo_sk, count(*) AS points FROM d_location GROUP BY zip, city, state)
SELECT c.customer_sk, l.geo_sk, coalesce(l.points, 0) AS points
FROM d_customer c LEFT JOIN loc l ON l.zip = c.zip AND l.city = c.city AND l.state = c.state"""

_NZ = "CASE WHEN length(trim({z})) >= 5 THEN trim({z}) ELSE lpad(trim({z}), 5, '0') END"
_NC = "strip_accents(lower(regexp_replace(trim({c}), ' +', ' ', 'g')))"
_NS = "upper(trim({s}))"

LOCATION_MATCH_NORMALIZED_SQL = _LOC_OVER_DIMS + f""",
nl AS (SELECT {_NZ.format(z="zip")} AS nz, {_NC.format(c="city")} AS nc, {_NS.format(s="state")} AS ns, min(geo_sk) AS geo_sk
       FROM d_location GROUP BY 1, 2, 3),
ex AS (SELECT DISTINCT zip, city, state FROM d_location)
SELECT c.customer_sk, nl.geo_sk, ex.zip IS NOT NULL AS exact
FROM d_customer c
LEFT JOIN nl ON nl.nz = {_NZ.format(z="c.zip")} AND nl.nc = {_NC.format(c="c.city")} AND nl.ns = {_NS.format(s="c.state")}
LEFT JOIN ex ON ex.zip = c.zip AND ex.city = c.city AND ex.state = c.state"""
