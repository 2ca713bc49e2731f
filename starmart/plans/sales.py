"""Sales over the star schema: a cube with all subtotals, and a price index of the products sold."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.series import running_product
from starmart.plans.facts import FACT_CTES_SQL
from starmart.plans.reports import Tables

AMOUNTS = {"revenue": "price", "revenue_converted": "price_converted", "revenue_real": "price_real"}
_LINES_PER_TASK = 1 << 15
CUBE_KEYS = ("time_level", "year", "quarter", "all_states", "state", "all_categories", "category")


def sales_cube(t: Tables) -> DataFrame:
    """Lines, distinct orders and revenue by time, customer state and product category, with every subtotal.

    Time is a quarter, a year or all of it; ``all_states`` and ``all_categories`` mark totals over those axes. Orders
    don't add up over categories. So lines are first dealt by order, which holds few of them, and each task forms the
    twelve levels of its own orders; what is shuffled afterwards are sums per level, not copies of lines. The number
    of tasks follows that of lines, so that a task's orders and their levels fit in memory at any size.
    """
    tasks = max(2, t["fact_order_item"].count() // _LINES_PER_TASK)
    lines = (
        t["fact_order_item"].select("order_id", "time_sk", "customer_sk", "product_sk", *AMOUNTS.values())
        .join(t["dim_date"].select("time_sk", "year", "quarter"), "time_sk")
        .join(t["dim_customer"].select("customer_sk", "state"), "customer_sk")
        .join(t["dim_product"].select("product_sk", "category"), "product_sk")
        .drop("time_sk", "customer_sk", "product_sk")
        .repartition(tasks, "order_id")
    )

    def level(time: str, states: bool, categories: bool) -> F.Column:
        none = F.lit(None)
        return F.struct(
            F.lit(time).alias("time_level"),
            (F.col("year") if time != "all" else none.cast("smallint")).alias("year"),
            (F.col("quarter") if time == "quarter" else none.cast("tinyint")).alias("quarter"),
            F.lit(states).alias("all_states"),
            (none.cast("string") if states else F.col("state")).alias("state"),
            F.lit(categories).alias("all_categories"),
            (none.cast("string") if categories else F.col("category")).alias("category"),
        )

    levels = F.array(*(level(*choice) for choice in product(("quarter", "year", "all"), (False, True), (False, True))))
    per_order = lines.select("order_id", *AMOUNTS.values(), F.inline(levels)).groupBy("order_id", *CUBE_KEYS).agg(
        F.count(F.lit(1)).alias("lines"), *(F.sum(column).alias(name) for name, column in AMOUNTS.items())
    )
    return per_order.groupBy(*CUBE_KEYS).agg(
        F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("orders"), *(F.sum(name).cast("decimal(22,2)").alias(name) for name in AMOUNTS)
    )


def like_for_like_price_index(t: Tables) -> DataFrame:
    """Monthly index of the prices of products sold in two successive months, beside the consumer price index.

    A product's price is the mean over its lines of a month. ``change`` is the geometric mean of the products' price
    ratios to the month before, so a product sold in one month only never moves it. Months without such a product keep
    the index; all months from the first to the last purchase appear.
    """
    months = t["dim_date"].select("time_sk", F.trunc("cal_date", "month").alias("month"))
    sold = t["fact_order_item"].join(months, "time_sk").groupBy("product_sk", "month").agg(F.sum("price").alias("total"), F.count("price").alias("n"))
    prices = sold.join(t["dim_product"].select("product_sk", "product_id"), "product_sk").groupBy("product_id", "month").agg(
        (F.sum("total").cast("double") / F.sum("n")).alias("price")
    )
    history = Window.partitionBy("product_id").orderBy("month")
    before = F.when(F.lag("month").over(history) == F.add_months("month", -1), F.lag("price").over(history))
    ratio = F.when((F.col("price") > 0) & (F.col("before") > 0), F.col("price") / F.col("before"))
    monthly = prices.withColumn("before", before).groupBy("month").agg(F.count(ratio).alias("matched"), F.exp(F.avg(F.log(ratio))).alias("change"))

    # From here on there is one row per month.
    in_order = Window.orderBy("month")
    last = F.coalesce(F.add_months(F.lead("month").over(in_order), -1), F.col("month"))
    filled = monthly.withColumn("last", last).select(
        F.explode(F.sequence("month", "last", F.expr("interval 1 month"))).alias("day"), "month", "matched", "change"
    )
    own = F.col("day") == F.col("month")
    series = filled.select(F.col("day").alias("month"), F.when(own, F.col("matched")).otherwise(0).alias("matched"), F.when(own, F.col("change")).alias("change"))
    consumer = t["price_index"].select(F.col("period").alias("month"), "cpi")
    return series.join(consumer, "month", "left").select(
        "month",
        "matched",
        "change",
        (100 * running_product(F.coalesce("change", F.lit(1.0)), "month")).alias("price_index"),
        (100 * F.col("cpi") / F.first("cpi").over(in_order)).alias("cpi_index"),
    )


# ---------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

SALES_CUBE_SQL = FACT_CTES_SQL + """,
sales AS (
  SELECT f.*, d.year, d.quarter, c.state, p.category FROM f_item f
  JOIN d_date d USING (time_sk) JOIN d_customer c USING (customer_sk) JOIN d_product p USING (product_sk))
SELECT CASE WHEN grouping(quarter) = 0 THEN 'quarter' WHEN grouping(year) = 0 THEN 'year' ELSE 'all' END AS time_level,
       year, quarter, grouping(state) = 1 AS all_states, state, grouping(category) = 1 AS all_categories, category,
       count(*) AS lines, count(DISTINCT order_id) AS orders, CAST(sum(price) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(price_converted) AS DECIMAL(22,2)) AS revenue_converted, CAST(sum(price_real) AS DECIMAL(22,2)) AS revenue_real
FROM sales
GROUP BY GROUPING SETS (
  (year, quarter, state, category), (year, quarter, state), (year, quarter, category), (year, quarter),
  (year, state, category), (year, state), (year, category), (year), (state, category), (state), (category), ())
HAVING count(*) > 0"""

LIKE_FOR_LIKE_PRICE_INDEX_SQL = FACT_CTES_SQL + """,
prices AS (
  SELECT p.product_id, CAST(date_trunc('month', d.cal_date) AS DATE) AS month, CAST(sum(f.price) AS DOUBLE) / count(*) AS price
  FROM f_item f JOIN d_date d USING (time_sk) JOIN d_product p USING (product_sk) GROUP BY ALL),
changes AS (
  SELECT a.month, count(*) AS matched, exp(avg(ln(a.price / b.price))) AS change
  FROM prices a JOIN prices b ON b.product_id = a.product_id AND b.month = a.month - INTERVAL 1 MONTH
  WHERE a.price > 0 AND b.price > 0 GROUP BY a.month),
months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM prices)
SELECT m.month, coalesce(c.matched, 0) AS matched, c.change,
       100 * product(coalesce(c.change, 1)) OVER (ORDER BY m.month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price_index,
       100 * i.cpi / first_value(i.cpi) OVER (ORDER BY m.month) AS cpi_index
FROM months m LEFT JOIN changes c USING (month) LEFT JOIN d_cpi i ON i.period = m.month"""
