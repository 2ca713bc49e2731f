"""Reports over the published warehouse tables.

Every report takes a mapping of table name to DataFrame (the ten published tables) and returns a lazy
DataFrame. Money sums are exact decimal sums (``decimal(22,2)``); ratios are doubles and null when the
denominator is zero. Reports aggregate the facts first and join the (smaller) result to dimensions where
that gives the same answer.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.geo import haversine_km
from starmart.functions.timing import elapsed_hours
from starmart.plans.facts import FACT_CTES_SQL

Tables = Mapping[str, DataFrame]


def _dsum(col: str) -> F.Column:
    return F.sum(F.col(col)).cast("decimal(22,2)")


def _ratio(num: F.Column, den: F.Column) -> F.Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def _with_month(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    return fact.join(dim_date.select("time_sk", "year", "month", "cal_date"), "time_sk")


def payments_by_quarter_type(t: Tables) -> DataFrame:
    """Payments per purchase year, quarter and type, in source and converted currency."""
    return (
        t["fact_payment"]
        .join(t["dim_date"].select("time_sk", "year", "quarter"), "time_sk")
        .groupBy("year", "quarter", "payment_type")
        .agg(F.count(F.lit(1)).alias("payments"), _dsum("amount").alias("amount"), _dsum("amount_converted").alias("amount_converted"))
    )


def seller_late_delivery_rate(t: Tables) -> DataFrame:
    """Per seller id: lines, delivered lines, late lines and the late share of delivered lines."""
    per_sk = t["fact_order_item"].groupBy("seller_sk").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("is_delivered").alias("delivered_lines"),
        F.count_if("is_late").alias("late_lines"),
    )
    return (
        per_sk.join(t["dim_seller"].select("seller_sk", "seller_id"), "seller_sk")
        .groupBy("seller_id")
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("lines", "delivered_lines", "late_lines")])
        .withColumn("late_share", _ratio(F.col("late_lines"), F.col("delivered_lines")))
    )


def delay_vs_review_score(t: Tables) -> DataFrame:
    """Review count and mean score of reviewed orders by days late (negative: early)."""
    delays = t["fact_order_item"].where(F.col("delay_days").isNotNull()).select("order_id", "delay_days").distinct()
    return (
        delays.join(t["fact_review"].select("order_id", "score"), "order_id")
        .groupBy(F.col("delay_days").cast("int").alias("delay_days"))
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.count(F.lit(1)).alias("reviews"),
            F.avg(F.col("score").cast("double")).alias("avg_score"),
        )
    )


def _seller_orders(t: Tables) -> DataFrame:
    return (
        t["fact_order_item"].select("seller_sk", "order_id").distinct()
        .join(t["dim_seller"].select("seller_sk", "seller_id"), "seller_sk")
        .select("seller_id", "order_id")
        .distinct()
    )


def seller_rating_summary(t: Tables) -> DataFrame:
    """Per seller id: distinct reviews of orders holding its lines, mean score and low scores."""
    linked = _seller_orders(t).join(t["fact_review"].select("order_id", "review_id", "score"), "order_id")
    per_review = linked.select("seller_id", "review_id", "score").distinct()
    return per_review.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(F.col("score").cast("double")).alias("avg_score"),
        F.count_if(F.col("score") <= 2).alias("low_scores"),
    )


def zip_centroids(t: Tables) -> DataFrame:
    """Mean position of the distinct location points of each zip."""
    return t["dim_location"].groupBy("zip").agg(
        F.count(F.lit(1)).alias("points"), F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude")
    )


def seller_customer_distance(t: Tables, orders: DataFrame) -> DataFrame:
    """Per fact line: great-circle km between seller and customer zip centroids, and delivery hours."""
    cz = zip_centroids(t)
    seller = t["dim_seller"].select("seller_sk", "zip").join(
        cz.select("zip", F.col("latitude").alias("s_lat"), F.col("longitude").alias("s_lng")), "zip", "left"
    ).drop("zip")
    cust = t["dim_customer"].select("customer_sk", "zip").join(
        cz.select("zip", F.col("latitude").alias("c_lat"), F.col("longitude").alias("c_lng")), "zip", "left"
    ).drop("zip")
    times = orders.select(
        "order_id",
        elapsed_hours("order_purchase_timestamp", "order_delivered_customer_date").alias("_hours"),
    )
    return (
        t["fact_order_item"].select("order_id", "item_no", "seller_sk", "customer_sk", "is_delivered")
        .join(seller, "seller_sk", "left")
        .join(cust, "customer_sk", "left")
        .join(times, "order_id", "left")
        .select(
            "order_id",
            "item_no",
            haversine_km(F.col("s_lat"), F.col("s_lng"), F.col("c_lat"), F.col("c_lng")).alias("distance_km"),
            F.when(F.col("is_delivered"), F.col("_hours")).alias("delivery_hours"),
        )
    )


def review_response_by_month(t: Tables) -> DataFrame:
    """Monthly review volume, answered reviews, mean answer hours and answers dated before creation."""
    h = F.col("response_hours")
    return (
        _with_month(t["fact_review"], t["dim_date"])
        .groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count(h).alias("answered"),
            F.avg(h.cast("double")).alias("avg_response_hours"),
            F.count_if(h < 0).alias("negative"),
        )
    )


def seller_monthly_scorecard(t: Tables) -> DataFrame:
    """Per seller id and purchase month: lines, revenue, late share and mean review score."""
    lines = _with_month(t["fact_order_item"], t["dim_date"]).join(
        t["dim_seller"].select("seller_sk", "seller_id"), "seller_sk"
    )
    base = lines.groupBy("seller_id", "year", "month").agg(
        F.count(F.lit(1)).alias("lines"),
        _dsum("price").alias("revenue"),
        _ratio(F.count_if("is_late"), F.count_if("is_delivered")).alias("late_share"),
    )
    reviewed = (
        lines.select("seller_id", "year", "month", "order_id").distinct()
        .join(t["fact_review"].select("order_id", "review_sk", "score"), "order_id")
        .select("seller_id", "year", "month", "review_sk", "score")
        .distinct()
        .groupBy("seller_id", "year", "month")
        .agg(F.avg(F.col("score").cast("double")).alias("avg_score"))
    )
    return base.join(reviewed, ["seller_id", "year", "month"], "left").select(
        "seller_id", "year", "month", "lines", "revenue", "late_share", "avg_score"
    )


def monthly_revenue_by_state(t: Tables) -> DataFrame:
    """Monthly line revenue per customer-record state: source, converted, inflation-adjusted, freight."""
    per = _with_month(t["fact_order_item"], t["dim_date"]).groupBy("year", "month", "customer_sk").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.sum(c).alias(c) for c in ("price", "price_converted", "price_real", "freight")],
    )
    return (
        per.join(t["dim_customer"].select("customer_sk", "state"), "customer_sk")
        .groupBy("year", "month", "state")
        .agg(
            F.sum("lines").cast("bigint").alias("lines"),
            _dsum("price").alias("revenue"),
            _dsum("price_converted").alias("revenue_converted"),
            _dsum("price_real").alias("revenue_real"),
            _dsum("freight").alias("freight"),
        )
    )


def category_sales_ranking(t: Tables, top: int = 10) -> DataFrame:
    """Top categories per purchase month by inflation-adjusted revenue (rank 1 = highest)."""
    groups = (
        _with_month(t["fact_order_item"], t["dim_date"])
        .join(t["dim_product"].select("product_sk", "category", "category_en"), "product_sk")
        .groupBy("year", "month", "category")
        .agg(_dsum("price_real").alias("revenue_real"), F.count(F.lit(1)).alias("lines"), F.max("category_en").alias("category_en"))
    )
    w = Window.partitionBy("year", "month").orderBy(F.col("revenue_real").desc_nulls_last(), F.col("category").asc_nulls_last())
    return (
        groups.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("year", "month", F.col("rank").cast("int"), "category", "category_en", "revenue_real", "lines")
    )


def top_sellers_by_revenue(t: Tables, top: int = 20) -> DataFrame:
    """The sellers with the highest line revenue; ranks 1..top."""
    per = (
        t["fact_order_item"].groupBy("seller_sk").agg(F.sum("price").alias("revenue"), F.count(F.lit(1)).alias("lines"))
        .join(t["dim_seller"].select("seller_sk", "seller_id"), "seller_sk")
        .groupBy("seller_id")
        .agg(_dsum("revenue").alias("revenue"), F.sum("lines").cast("bigint").alias("lines"))
    )
    best = per.orderBy(F.col("revenue").desc(), F.col("seller_id").asc()).limit(top)
    w = Window.orderBy(F.col("revenue").desc(), F.col("seller_id").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "seller_id", "revenue", "lines")


def real_vs_nominal_revenue(t: Tables) -> DataFrame:
    """Monthly nominal and inflation-adjusted line revenue and their ratio."""
    return (
        _with_month(t["fact_order_item"], t["dim_date"])
        .groupBy("year", "month")
        .agg(_dsum("price").alias("revenue"), _dsum("price_real").alias("revenue_real"))
        .withColumn("ratio", _ratio(F.col("revenue_real"), F.col("revenue")))
    )


def running_revenue_by_month(t: Tables) -> DataFrame:
    """Monthly converted revenue with its running total (a window over the month rows only)."""
    monthly = (
        _with_month(t["fact_order_item"], t["dim_date"])
        .groupBy("year", "month")
        .agg(_dsum("price_converted").alias("revenue_converted"))
    )
    w = Window.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("cumulative", F.sum("revenue_converted").over(w).cast("decimal(22,2)"))


def fx_exposure_monthly(t: Tables) -> DataFrame:
    """Per month of the rate window: rate statistics beside payment totals of that month."""
    rates = t["dim_fx_rate"].groupBy(F.trunc("rate_date", "month").alias("month")).agg(
        F.count(F.lit(1)).cast("int").alias("days"),
        F.avg(F.col("rate").cast("double")).alias("avg_rate"),
        F.min("rate").cast("decimal(10,6)").alias("min_rate"),
        F.max("rate").cast("decimal(10,6)").alias("max_rate"),
    )
    pays = (
        _with_month(t["fact_payment"], t["dim_date"])
        .groupBy(F.trunc("cal_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("payments"), _dsum("amount").alias("amount"), _dsum("amount_converted").alias("amount_converted"))
    )
    z = F.lit(0).cast("decimal(22,2)")
    return rates.join(pays, "month", "left").select(
        "month",
        "days",
        "avg_rate",
        "min_rate",
        "max_rate",
        F.coalesce(F.col("payments"), F.lit(0)).cast("bigint").alias("payments"),
        F.coalesce(F.col("amount"), z).alias("amount"),
        F.coalesce(F.col("amount_converted"), z).alias("amount_converted"),
    )


def payment_mix_by_installments(t: Tables) -> DataFrame:
    """Payment count, total and share of all payments per type and number of installments."""
    f = t["fact_payment"]
    total = f.select(F.count(F.lit(1))).scalar()
    return f.groupBy("payment_type", "installments").agg(
        F.count(F.lit(1)).alias("payments"), _dsum("amount").alias("amount")
    ).withColumn("share", (F.col("payments") / total).cast("double"))


def freight_share_by_route(t: Tables) -> DataFrame:
    """Freight relative to price per seller-state to customer-state route."""
    per = t["fact_order_item"].groupBy("seller_sk", "customer_sk").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("freight").alias("freight"), F.sum("price").alias("revenue")
    )
    return (
        per.join(t["dim_seller"].select("seller_sk", F.col("state").alias("seller_state")), "seller_sk")
        .join(t["dim_customer"].select("customer_sk", F.col("state").alias("customer_state")), "customer_sk")
        .groupBy("seller_state", "customer_state")
        .agg(F.sum("lines").cast("bigint").alias("lines"), _dsum("freight").alias("freight"), _dsum("revenue").alias("revenue"))
        .withColumn("freight_share", _ratio(F.col("freight"), F.col("revenue")))
    )


def business_id_conflicts(t: Tables) -> DataFrame:
    """Business ids held by more than one row of their dimension, with the lowest key among them."""
    out = None
    for table, id_col, key in (
        ("dim_customer", "customer_id", "customer_sk"),
        ("dim_product", "product_id", "product_sk"),
        ("dim_seller", "seller_id", "seller_sk"),
    ):
        part = (
            t[table].groupBy(F.col(id_col).alias("business_id"))
            .agg(F.count(F.lit(1)).alias("rows"), F.min(key).cast("int").alias("first_sk"))
            .where(F.col("rows") > 1)
            .select(F.lit(table).alias("table_name"), "business_id", "rows", "first_sk")
        )
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB), over the fact and dimension CTEs of ``facts.FACT_CTES_SQL``.

def _over_facts(ctes: str, select: str) -> str:
    return FACT_CTES_SQL + (",\n" + ctes if ctes else "") + "\n" + select


_DIV = "CASE WHEN {d} <> 0 THEN CAST({n} AS DOUBLE) / CAST({d} AS DOUBLE) END"

PAYMENTS_BY_QUARTER_TYPE_SQL = _over_facts("", """
SELECT t.year, t.quarter, p.payment_type, count(*) AS payments,
       CAST(sum(p.amount) AS DECIMAL(22,2)) AS amount, CAST(sum(p.amount_converted) AS DECIMAL(22,2)) AS amount_converted
FROM f_payment p JOIN d_date t USING (time_sk) GROUP BY t.year, t.quarter, p.payment_type""")

SELLER_LATE_DELIVERY_RATE_SQL = _over_facts("", f"""
SELECT s.seller_id, count(*) AS lines, count(*) FILTER (WHERE f.is_delivered) AS delivered_lines,
       count(*) FILTER (WHERE f.is_late) AS late_lines,
       {_DIV.format(n="count(*) FILTER (WHERE f.is_late)", d="count(*) FILTER (WHERE f.is_delivered)")} AS late_share
FROM f_item f JOIN d_seller s USING (seller_sk) GROUP BY s.seller_id""")

DELAY_VS_REVIEW_SCORE_SQL = _over_facts(
    "od AS (SELECT DISTINCT order_id, delay_days FROM f_item WHERE delay_days IS NOT NULL)",
    """SELECT CAST(od.delay_days AS INTEGER) AS delay_days, count(DISTINCT od.order_id) AS orders, count(*) AS reviews,
       avg(CAST(r.score AS DOUBLE)) AS avg_score
FROM od JOIN f_review r USING (order_id) GROUP BY od.delay_days""")

SELLER_RATING_SUMMARY_SQL = _over_facts(
    """so AS (SELECT DISTINCT s.seller_id, f.order_id FROM f_item f JOIN d_seller s USING (seller_sk)),
sr AS (SELECT DISTINCT so.seller_id, r.review_id, r.score FROM so JOIN f_review r USING (order_id))""",
    """SELECT seller_id, count(*) AS reviews, avg(CAST(score AS DOUBLE)) AS avg_score,
       count(*) FILTER (WHERE score <= 2) AS low_scores
FROM sr GROUP BY seller_id""")

_ZC = "zc AS (SELECT zip, count(*) AS points, avg(latitude) AS latitude, avg(longitude) AS longitude FROM d_location GROUP BY zip)"

ZIP_CENTROIDS_SQL = _over_facts(_ZC, "SELECT zip, points, latitude, longitude FROM zc")

SELLER_CUSTOMER_DISTANCE_SQL = _over_facts(_ZC, """
SELECT f.order_id, f.item_no,
       2 * 6371.0 * asin(sqrt(pow(sin((radians(cz.latitude) - radians(sz.latitude)) / 2), 2)
         + cos(radians(sz.latitude)) * cos(radians(cz.latitude))
           * pow(sin((radians(cz.longitude) - radians(sz.longitude)) / 2), 2))) AS distance_km,
       CASE WHEN f.is_delivered THEN date_diff('microsecond', o.order_purchase_timestamp,
            o.order_delivered_customer_date) / 3600000000.0 END AS delivery_hours
FROM f_item f JOIN d_seller s USING (seller_sk) JOIN d_customer c USING (customer_sk)
LEFT JOIN zc sz ON sz.zip = s.zip LEFT JOIN zc cz ON cz.zip = c.zip
JOIN order_headers o ON o.order_id = f.order_id""")

REVIEW_RESPONSE_BY_MONTH_SQL = _over_facts("", """
SELECT d.year, d.month, count(*) AS reviews, count(r.response_hours) AS answered,
       avg(CAST(r.response_hours AS DOUBLE)) AS avg_response_hours,
       count(*) FILTER (WHERE r.response_hours < 0) AS negative
FROM f_review r JOIN d_date d USING (time_sk) GROUP BY d.year, d.month""")

SELLER_MONTHLY_SCORECARD_SQL = _over_facts(
    f"""sl AS (SELECT s.seller_id, d.year, d.month, f.order_id, f.price, f.is_late, f.is_delivered
           FROM f_item f JOIN d_seller s USING (seller_sk) JOIN d_date d USING (time_sk)),
base AS (SELECT seller_id, year, month, count(*) AS lines, CAST(sum(price) AS DECIMAL(22,2)) AS revenue,
         {_DIV.format(n="count(*) FILTER (WHERE is_late)", d="count(*) FILTER (WHERE is_delivered)")} AS late_share
         FROM sl GROUP BY seller_id, year, month),
rv AS (SELECT seller_id, year, month, avg(CAST(score AS DOUBLE)) AS avg_score FROM (
         SELECT DISTINCT o.seller_id, o.year, o.month, r.review_sk, r.score
         FROM (SELECT DISTINCT seller_id, year, month, order_id FROM sl) o JOIN f_review r USING (order_id))
       GROUP BY seller_id, year, month)""",
    """SELECT b.seller_id, b.year, b.month, b.lines, b.revenue, b.late_share, rv.avg_score
FROM base b LEFT JOIN rv USING (seller_id, year, month)""")

MONTHLY_REVENUE_BY_STATE_SQL = _over_facts("", """
SELECT d.year, d.month, c.state, count(*) AS lines, CAST(sum(f.price) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(f.price_converted) AS DECIMAL(22,2)) AS revenue_converted,
       CAST(sum(f.price_real) AS DECIMAL(22,2)) AS revenue_real, CAST(sum(f.freight) AS DECIMAL(22,2)) AS freight
FROM f_item f JOIN d_date d USING (time_sk) JOIN d_customer c USING (customer_sk)
GROUP BY d.year, d.month, c.state""")

CATEGORY_SALES_RANKING_SQL = _over_facts(
    """g AS (SELECT d.year, d.month, p.category, CAST(sum(f.price_real) AS DECIMAL(22,2)) AS revenue_real,
         count(*) AS lines, max(p.category_en) AS category_en
         FROM f_item f JOIN d_date d USING (time_sk) JOIN d_product p USING (product_sk)
         GROUP BY d.year, d.month, p.category),
rk AS (SELECT *, CAST(row_number() OVER (PARTITION BY year, month
         ORDER BY revenue_real DESC NULLS LAST, category ASC NULLS LAST) AS INTEGER) AS rank FROM g)""",
    "SELECT year, month, rank, category, category_en, revenue_real, lines FROM rk WHERE rank <= 10")

TOP_SELLERS_BY_REVENUE_SQL = _over_facts(
    """ps AS (SELECT s.seller_id, CAST(sum(f.price) AS DECIMAL(22,2)) AS revenue, count(*) AS lines
          FROM f_item f JOIN d_seller s USING (seller_sk) GROUP BY s.seller_id)""",
    """SELECT CAST(row_number() OVER (ORDER BY revenue DESC, seller_id ASC) AS INTEGER) AS rank, seller_id, revenue, lines
FROM ps ORDER BY revenue DESC, seller_id ASC LIMIT 20""")

REAL_VS_NOMINAL_REVENUE_SQL = _over_facts("", f"""
SELECT d.year, d.month, CAST(sum(f.price) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(f.price_real) AS DECIMAL(22,2)) AS revenue_real,
       {_DIV.format(n="CAST(sum(f.price_real) AS DECIMAL(22,2))", d="CAST(sum(f.price) AS DECIMAL(22,2))")} AS ratio
FROM f_item f JOIN d_date d USING (time_sk) GROUP BY d.year, d.month""")

RUNNING_REVENUE_BY_MONTH_SQL = _over_facts(
    """m AS (SELECT d.year, d.month, CAST(sum(f.price_converted) AS DECIMAL(22,2)) AS revenue_converted
         FROM f_item f JOIN d_date d USING (time_sk) GROUP BY d.year, d.month)""",
    """SELECT year, month, revenue_converted,
       CAST(sum(revenue_converted) OVER (ORDER BY year, month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(22,2)) AS cumulative
FROM m""")

FX_EXPOSURE_MONTHLY_SQL = _over_facts(
    """rm AS (SELECT CAST(date_trunc('month', rate_date) AS DATE) AS month, CAST(count(*) AS INTEGER) AS days,
          avg(CAST(CAST(rate AS DECIMAL(10,6)) AS DOUBLE)) AS avg_rate,
          min(CAST(rate AS DECIMAL(10,6))) AS min_rate, max(CAST(rate AS DECIMAL(10,6))) AS max_rate
          FROM d_fx GROUP BY 1),
pm AS (SELECT CAST(date_trunc('month', d.cal_date) AS DATE) AS month, count(*) AS payments,
          CAST(sum(p.amount) AS DECIMAL(22,2)) AS amount, CAST(sum(p.amount_converted) AS DECIMAL(22,2)) AS amount_converted
          FROM f_payment p JOIN d_date d USING (time_sk) GROUP BY 1)""",
    """SELECT rm.month, rm.days, rm.avg_rate, rm.min_rate, rm.max_rate, coalesce(pm.payments, 0) AS payments,
       CAST(coalesce(pm.amount, 0) AS DECIMAL(22,2)) AS amount,
       CAST(coalesce(pm.amount_converted, 0) AS DECIMAL(22,2)) AS amount_converted
FROM rm LEFT JOIN pm USING (month)""")

PAYMENT_MIX_BY_INSTALLMENTS_SQL = _over_facts("", """
SELECT payment_type, installments, count(*) AS payments, CAST(sum(amount) AS DECIMAL(22,2)) AS amount,
       count(*) / (SELECT count(*) FROM f_payment) AS share
FROM f_payment GROUP BY payment_type, installments""")

FREIGHT_SHARE_BY_ROUTE_SQL = _over_facts("", f"""
SELECT s.state AS seller_state, c.state AS customer_state, count(*) AS lines,
       CAST(sum(f.freight) AS DECIMAL(22,2)) AS freight, CAST(sum(f.price) AS DECIMAL(22,2)) AS revenue,
       {_DIV.format(n="CAST(sum(f.freight) AS DECIMAL(22,2))", d="CAST(sum(f.price) AS DECIMAL(22,2))")} AS freight_share
FROM f_item f JOIN d_seller s USING (seller_sk) JOIN d_customer c USING (customer_sk)
GROUP BY s.state, c.state""")

BUSINESS_ID_CONFLICTS_SQL = _over_facts("", """
SELECT 'dim_customer' AS table_name, customer_id AS business_id, count(*) AS rows, CAST(min(customer_sk) AS INTEGER) AS first_sk
FROM d_customer GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_product', product_id, count(*), CAST(min(product_sk) AS INTEGER) FROM d_product GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_seller', seller_id, count(*), CAST(min(seller_sk) AS INTEGER) FROM d_seller GROUP BY seller_id HAVING count(*) > 1""")


def payment_dedup_loss(t: Tables, all_payments: DataFrame) -> DataFrame:
    """Per purchase month: joined payment rows, rows kept by the distinct-after-projection payment fact,
    rows collapsed, and the amount the collapse removes (equal real payments of one order count once).

    ``all_payments`` is the payment fact built without de-duplication.
    """
    cal = t["dim_date"].select("time_sk", "year", "month")
    every = all_payments.join(cal, "time_sk").groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("payment_rows"), _dsum("amount").alias("amount_all")
    )
    kept = t["fact_payment"].join(cal, "time_sk").groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("fact_rows"), _dsum("amount").alias("amount_fact")
    )
    return every.join(kept, ["year", "month"]).select(
        "year",
        "month",
        "payment_rows",
        "fact_rows",
        (F.col("payment_rows") - F.col("fact_rows")).alias("collapsed_rows"),
        "amount_all",
        "amount_fact",
        (F.col("amount_all") - F.col("amount_fact")).cast("decimal(22,2)").alias("amount_lost"),
    )


def lookup_reject_summary(rejects: DataFrame) -> DataFrame:
    """Rows dropped by the fact lookups, per source extract and first failed lookup."""
    return rejects.groupBy("source_table", "failed_lookup").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("order_id").alias("orders")
    )


PAYMENT_DEDUP_LOSS_SQL = _over_facts(
    """pa AS (SELECT d.year, d.month, count(*) AS payment_rows,
               CAST(sum(CAST(p.amount AS DECIMAL(12,2))) AS DECIMAL(22,2)) AS amount_all
        FROM pay_rows p JOIN d_date d USING (time_sk) GROUP BY d.year, d.month),
pf AS (SELECT d.year, d.month, count(*) AS fact_rows, CAST(sum(p.amount) AS DECIMAL(22,2)) AS amount_fact
        FROM f_payment p JOIN d_date d USING (time_sk) GROUP BY d.year, d.month)""",
    """SELECT pa.year, pa.month, pa.payment_rows, pf.fact_rows, pa.payment_rows - pf.fact_rows AS collapsed_rows,
       pa.amount_all, pf.amount_fact, CAST(pa.amount_all - pf.amount_fact AS DECIMAL(22,2)) AS amount_lost
FROM pa JOIN pf USING (year, month)""")
