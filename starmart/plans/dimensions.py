"""The seven dimensions of the star schema.

Every builder takes extract frames that carry ``ord`` (source position, see ``starmart.sources``) and
returns a *staged* dimension: declared column names with wide types; ``schema.conform`` casts for
publishing. Keys of record dimensions follow the first occurrence of each distinct record in file order;
calendar keys are day offsets; status keys follow binary text order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import MONTH_NAMES_PL, SEASONS_PL, month_name, quarter_label, season_of_month
from starmart.operators.dedup import first_occurrence
from starmart.operators.keys import dense_key, small_domain_key
from starmart.operators.series import date_spine, fill_forward_backward, running_product, spine_between
from starmart.sources.rate_feed import latest_quotes

# Default exchange-rate window (inclusive): the span the rate feed was requested for.
FX_WINDOW = ("2016-09-04", "2018-10-17")

# Calendar-sized tables below this many rows are broadcast to the fact-side joins.
BROADCAST_ROW_LIMIT = 1_000_000


def dim_customer(customers: DataFrame) -> DataFrame:
    """Distinct customer records (the person id is ignored), keyed 1..N by first occurrence."""
    rows = customers.select(
        "customer_id",
        F.col("customer_zip_code_prefix").alias("zip"),
        F.col("customer_city").alias("city"),
        F.col("customer_state").alias("state"),
        "ord",
    )
    distinct = first_occurrence(rows, ["customer_id", "zip", "city", "state"])
    return dense_key(distinct, "customer_sk", "ord", materialize=True).drop("ord")


def dim_product(products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Products with their English category; de-duplicated after the translation and keyed.

    A null or untranslated category keeps the product with a null English name.
    """
    names = category_names.select(
        F.col("product_category_name").alias("category"),
        F.col("product_category_name_english").alias("category_en"),
    )
    rows = products.select(
        "product_id",
        F.col("product_category_name").alias("category"),
        F.col("product_weight_g").alias("weight_g"),
        F.col("product_length_cm").alias("length_cm"),
        F.col("product_height_cm").alias("height_cm"),
        F.col("product_width_cm").alias("width_cm"),
        "ord",
    ).join(names, "category", "left")
    cols = ["product_id", "category", "category_en", "weight_g", "length_cm", "height_cm", "width_cm"]
    return dense_key(first_occurrence(rows, cols), "product_sk", "ord", materialize=True).select("product_sk", *cols)


def dim_location(geolocation: DataFrame) -> DataFrame:
    """Distinct (zip, latitude, longitude, city, state) points, keyed by first occurrence."""
    rows = geolocation.select(
        F.col("geolocation_zip_code_prefix").alias("zip"),
        F.col("geolocation_lat").alias("latitude"),
        F.col("geolocation_lng").alias("longitude"),
        F.col("geolocation_city").alias("city"),
        F.col("geolocation_state").alias("state"),
        "ord",
    )
    cols = ["zip", "latitude", "longitude", "city", "state"]
    return dense_key(first_occurrence(rows, cols), "geo_sk", "ord", materialize=True).select("geo_sk", *cols)


def dim_seller(sellers: DataFrame) -> DataFrame:
    """Distinct seller records, keyed by first occurrence."""
    rows = sellers.select(
        "seller_id",
        F.col("seller_zip_code_prefix").alias("zip"),
        F.col("seller_city").alias("city"),
        F.col("seller_state").alias("state"),
        "ord",
    )
    cols = ["seller_id", "zip", "city", "state"]
    return dense_key(first_occurrence(rows, cols), "seller_sk", "ord", materialize=True).select("seller_sk", *cols)


def dim_order_status(orders: DataFrame) -> DataFrame:
    """Distinct non-null status codes, exactly as written, keyed in binary text order."""
    statuses = orders.select(F.col("order_status").alias("status")).where(F.col("status").isNotNull()).distinct()
    return small_domain_key(statuses, "status_sk", [F.col("status")])


def calendar(days: DataFrame, first_day, month_labels=MONTH_NAMES_PL, season_labels=SEASONS_PL) -> DataFrame:
    """Calendar attributes of a frame of days ``d``; ``time_sk`` = days since ``first_day`` + 1."""
    d = F.col("d")
    return days.select(
        (F.datediff(d, first_day) + 1).cast("int").alias("time_sk"),
        d.alias("cal_date"),
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        month_name(F.month(d), month_labels).alias("month_name"),
        F.quarter(d).alias("quarter"),
        quarter_label(F.quarter(d)).alias("quarter_label"),
        season_of_month(F.month(d), season_labels).alias("season"),
        F.year(d).alias("year"),
    )


def dim_date(orders: DataFrame, reviews: DataFrame, month_labels=MONTH_NAMES_PL, season_labels=SEASONS_PL) -> DataFrame:
    """Every day from the earliest to the latest purchase or review-creation day.

    Delivery dates do not widen the range. The bounds are one aggregate row; the spine is generated
    from it, so nothing is collected to the driver.
    """
    days = orders.select(F.to_date("order_purchase_timestamp").alias("x")).unionByName(
        reviews.select(F.to_date("review_creation_date").alias("x"))
    )
    bounds = days.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    spine = spine_between(bounds, "lo", "hi", "d", keep=["lo"])
    return calendar(spine, F.col("lo"), month_labels, season_labels)


def window_days(start: str, end: str) -> int:
    return (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days + 1


def dim_fx_rate(payloads: DataFrame, start: str = FX_WINDOW[0], end: str = FX_WINDOW[1]) -> DataFrame:
    """One rate per day of ``[start, end]``: the day's quote, else the latest earlier quote in the window,
    else (before the first quote) the first quote. ``fx_sk`` numbers the days in date order.

    Both sides are bounded by the window parameters (one row per day), so the join and the fill run on
    calendar-sized data.
    """
    spark = payloads.sparkSession
    s, e = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    quotes = (
        latest_quotes(payloads)
        .where(F.col("quote_date").between(F.lit(s), F.lit(e)))
        .select(F.col("quote_date").alias("d"), "rate")
    )
    spine = date_spine(spark, start, end, "d")
    filled = fill_forward_backward(spine.join(quotes, "d", "left"), ["rate"], "d")
    return filled.select(
        (F.datediff(F.col("d"), F.lit(s)) + 1).cast("int").alias("fx_sk"),
        F.col("d").alias("rate_date"),
        "rate",
    )


def monthly_price_index(inflation: DataFrame) -> DataFrame:
    """Consumer price index from monthly percent changes, on a gap-free monthly spine.

    ``cpi`` is the running product of ``1 + pct/100`` over the months present, in period order, the
    first month included; an absent month repeats the previous value. ``base_cpi`` is the latest cpi.
    """
    monthly = inflation.select(
        F.to_date(F.col("period"), "MM/yyyy").alias("period"), F.col("monthly_pct").cast("double").alias("pct")
    )
    bounds = monthly.agg(F.min("period").alias("lo"), F.max("period").alias("hi"))
    spine = spine_between(bounds, "lo", "hi", "period", step="1 month")
    series = spine.join(monthly, "period", "left").withColumn(
        "cpi", running_product(F.lit(1.0) + F.col("pct") / F.lit(100.0), "period")
    )
    whole = Window.orderBy("period").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return series.withColumn("base_cpi", F.last("cpi").over(whole)).select("period", "pct", "cpi", "base_cpi")


# ---------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over views named after the extracts. ``row_number() OVER ()`` numbers a
# view's rows in scan order, which is file order for these single-file extracts.

POSITIONED_EXTRACTS_SQL = """
src_customers AS (SELECT *, row_number() OVER () - 1 AS ord FROM customers),
src_products AS (SELECT *, row_number() OVER () - 1 AS ord FROM products),
src_geolocation AS (SELECT *, row_number() OVER () - 1 AS ord FROM geolocation),
src_sellers AS (SELECT *, row_number() OVER () - 1 AS ord FROM sellers),
src_items AS (SELECT *, row_number() OVER () - 1 AS ord FROM order_items),
src_payments AS (SELECT *, row_number() OVER () - 1 AS ord FROM payments),
src_reviews AS (SELECT *, row_number() OVER () - 1 AS ord FROM reviews)
"""

DIMENSIONS_SQL = """
d_customer AS (
  SELECT CAST(row_number() OVER (ORDER BY min(ord)) AS INTEGER) AS customer_sk,
         customer_id, customer_zip_code_prefix AS zip, customer_city AS city, customer_state AS state
  FROM src_customers GROUP BY customer_id, customer_zip_code_prefix, customer_city, customer_state),
d_product AS (
  SELECT CAST(row_number() OVER (ORDER BY min(p.ord)) AS INTEGER) AS product_sk, p.product_id,
         p.product_category_name AS category, n.product_category_name_english AS category_en,
         p.product_weight_g AS weight_g, p.product_length_cm AS length_cm,
         p.product_height_cm AS height_cm, p.product_width_cm AS width_cm
  FROM src_products p LEFT JOIN category_names n ON p.product_category_name = n.product_category_name
  GROUP BY ALL),
d_location AS (
  SELECT CAST(row_number() OVER (ORDER BY min(ord)) AS INTEGER) AS geo_sk,
         geolocation_zip_code_prefix AS zip, geolocation_lat AS latitude, geolocation_lng AS longitude,
         geolocation_city AS city, geolocation_state AS state
  FROM src_geolocation GROUP BY ALL),
d_seller AS (
  SELECT CAST(row_number() OVER (ORDER BY min(ord)) AS INTEGER) AS seller_sk, seller_id,
         seller_zip_code_prefix AS zip, seller_city AS city, seller_state AS state
  FROM src_sellers GROUP BY ALL),
d_status AS (
  SELECT CAST(row_number() OVER (ORDER BY status) AS INTEGER) AS status_sk, status
  FROM (SELECT DISTINCT order_status AS status FROM order_headers WHERE order_status IS NOT NULL)),
date_bounds AS (
  SELECT min(x) AS lo, max(x) AS hi FROM (
    SELECT CAST(order_purchase_timestamp AS DATE) AS x FROM order_headers
    UNION ALL SELECT CAST(review_creation_date AS DATE) FROM reviews)),
d_date AS (
  SELECT CAST(d - lo AS INTEGER) + 1 AS time_sk, d AS cal_date,
         CAST(day(d) AS TINYINT) AS day, CAST(month(d) AS TINYINT) AS month,
         ['Styczeń','Luty','Marzec','Kwiecień','Maj','Czerwiec','Lipiec','Sierpień','Wrzesień',
          'Październik','Listopad','Grudzień'][month(d)] AS month_name,
         CAST(quarter(d) AS TINYINT) AS quarter, 'Q' || CAST(quarter(d) AS VARCHAR) AS quarter_label,
         CASE WHEN month(d) IN (3,4,5) THEN 'Wiosna' WHEN month(d) IN (6,7,8) THEN 'Lato'
              WHEN month(d) IN (9,10,11) THEN 'Jesień' ELSE 'Zima' END AS season,
         CAST(year(d) AS SMALLINT) AS year
  FROM (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d, lo FROM date_bounds)),
quotes_all AS (
  SELECT p.fetched_at, r.no AS quote_no, CAST(r.effectiveDate AS DATE) AS quote_date, r.mid AS rate
  FROM (SELECT fetched_at,
               unnest(from_json(body, '{"rates":[{"no":"VARCHAR","effectiveDate":"VARCHAR","mid":"DOUBLE"}]}').rates) AS r
        FROM rate_payloads WHERE http_status = 200 AND json_valid(body)
          AND json_type(body, '$.rates') = 'ARRAY') p),
quotes AS (
  SELECT quote_date, arg_max(quote_no, fetched_at) AS quote_no, arg_max(rate, fetched_at) AS rate,
         max(fetched_at) AS fetched_at
  FROM quotes_all GROUP BY quote_date),
fx_spine AS (
  SELECT CAST(unnest(generate_series(DATE '2016-09-04', DATE '2018-10-17', INTERVAL 1 DAY)) AS DATE) AS d),
fx_joined AS (
  SELECT s.d, q.rate FROM fx_spine s LEFT JOIN quotes q ON q.quote_date = s.d),
d_fx AS (
  SELECT CAST(d - DATE '2016-09-04' AS INTEGER) + 1 AS fx_sk, d AS rate_date,
         coalesce(last_value(rate IGNORE NULLS) OVER (ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                  first_value(rate IGNORE NULLS) OVER (ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS rate
  FROM fx_joined),
cpi_in AS (SELECT CAST(strptime(period, '%m/%Y') AS DATE) AS period, CAST(monthly_pct AS DOUBLE) AS pct FROM inflation),
cpi_spine AS (
  SELECT CAST(unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH)) AS DATE) AS period FROM cpi_in),
cpi_series AS (
  SELECT s.period, c.pct,
         product(1 + c.pct / 100) OVER (ORDER BY s.period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cpi
  FROM cpi_spine s LEFT JOIN cpi_in c ON c.period = s.period),
d_cpi AS (
  SELECT period, pct, cpi, last_value(cpi) OVER (ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS base_cpi
  FROM cpi_series)
"""

WAREHOUSE_CTES_SQL = "WITH " + POSITIONED_EXTRACTS_SQL.strip() + ",\n" + DIMENSIONS_SQL.strip() + "\n"

DIM_CUSTOMER_SQL = WAREHOUSE_CTES_SQL + "SELECT * FROM d_customer"
DIM_PRODUCT_SQL = WAREHOUSE_CTES_SQL + "SELECT * FROM d_product"
DIM_LOCATION_SQL = WAREHOUSE_CTES_SQL + "SELECT * FROM d_location"
DIM_SELLER_SQL = WAREHOUSE_CTES_SQL + "SELECT * FROM d_seller"
DIM_ORDER_STATUS_SQL = WAREHOUSE_CTES_SQL + "SELECT * FROM d_status"
DIM_DATE_SQL = WAREHOUSE_CTES_SQL + "SELECT * FROM d_date"
DIM_FX_RATE_SQL = WAREHOUSE_CTES_SQL + "SELECT fx_sk, rate_date, CAST(rate AS DECIMAL(10,6)) AS rate FROM d_fx"
MONTHLY_PRICE_INDEX_SQL = WAREHOUSE_CTES_SQL + "SELECT * FROM d_cpi"
RATE_QUOTES_SQL = WAREHOUSE_CTES_SQL + "SELECT quote_date, quote_no, rate, fetched_at FROM quotes"
