"""What changed between extracts: versions of customer records and statuses of orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.history import record_changes
from starmart.operators.keys import dense_key


def dimension_history(customer_extracts: DataFrame) -> DataFrame:
    """Every version of each customer record with the days on which it held (a type-2 dimension).

    A version begins on the day of the extract that brought it and ends on the day before the next one; the last
    version of a customer is current and has no end. Keys 1..N follow the file order of the versions' first rows.
    """
    values = ["zip", "city", "state"]
    records = customer_extracts.select(
        "customer_id",
        "extract_date",
        F.col("customer_zip_code_prefix").alias("zip"),
        F.col("customer_city").alias("city"),
        F.col("customer_state").alias("state"),
        "ord",
    )
    versions = record_changes(records, "customer_id", values, "extract_date")
    following = F.lead("extract_date").over(Window.partitionBy("customer_id").orderBy("extract_date", "ord"))
    dated = versions.select(
        "customer_id", *values, F.col("extract_date").alias("valid_from"), F.date_sub(following, 1).alias("valid_to"), "ord"
    ).withColumn("is_current", F.col("valid_to").isNull())
    return dense_key(dated, "customer_sk", "ord", materialize=True).drop("ord")


def order_status_history(order_extracts: DataFrame) -> DataFrame:
    """Every order's first status and each change of it, numbered per order, with the day of the extract that told it."""
    changes = record_changes(order_extracts, "order_id", ["order_status"], "extract_date")
    per_order = Window.partitionBy("order_id").orderBy("extract_date", "ord")
    return changes.select(
        "order_id",
        F.row_number().over(per_order).alias("change_no"),
        F.col("extract_date").alias("changed_on"),
        F.lag("order_status").over(per_order).alias("previous_status"),
        F.col("order_status").alias("status"),
    )


# ---------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

DIMENSION_HISTORY_SQL = """
WITH records AS (
  SELECT customer_id, extract_date, customer_zip_code_prefix AS zip, customer_city AS city, customer_state AS state, min(ord) AS ord
  FROM (SELECT *, row_number() OVER () AS ord FROM customer_extracts) GROUP BY ALL),
compared AS (
  SELECT *, row_number() OVER w AS n, lag(zip) OVER w AS zip0, lag(city) OVER w AS city0, lag(state) OVER w AS state0
  FROM records WINDOW w AS (PARTITION BY customer_id ORDER BY extract_date)),
versions AS (
  SELECT * FROM compared
  WHERE n = 1 OR zip IS DISTINCT FROM zip0 OR city IS DISTINCT FROM city0 OR state IS DISTINCT FROM state0)
SELECT CAST(row_number() OVER (ORDER BY ord) AS INTEGER) AS customer_sk, customer_id, zip, city, state,
       extract_date AS valid_from,
       lead(extract_date) OVER (PARTITION BY customer_id ORDER BY extract_date) - 1 AS valid_to,
       lead(extract_date) OVER (PARTITION BY customer_id ORDER BY extract_date) IS NULL AS is_current
FROM versions"""

ORDER_STATUS_HISTORY_SQL = """
WITH states AS (SELECT DISTINCT order_id, extract_date, order_status FROM order_extracts),
compared AS (
  SELECT *, row_number() OVER w AS n, lag(order_status) OVER w AS before
  FROM states WINDOW w AS (PARTITION BY order_id ORDER BY extract_date))
SELECT order_id, CAST(row_number() OVER (PARTITION BY order_id ORDER BY extract_date) AS INTEGER) AS change_no,
       extract_date AS changed_on, before AS previous_status, order_status AS status
FROM compared WHERE n = 1 OR order_status IS DISTINCT FROM before"""
