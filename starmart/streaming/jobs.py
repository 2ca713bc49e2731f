"""Streaming jobs. Each runs over what has arrived, appends to its sink and can be restarted from its
checkpoint: sinks are exactly-once (file sinks with their commit log, or per-epoch folders that a
replayed epoch overwrites), so a restart never counts a row twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.money import money
from starmart.plans import dimensions as D
from starmart.plans.facts import delivery_measures
from starmart.operators.series import date_spine, fill_forward_backward
from starmart.session import read_if_present
from starmart.sources.rate_feed import classify_payloads
from starmart.streaming.common import (
    first_seen_updates,
    latest_epoch,
    new_in_batch,
    run_to_completion,
    stream_extract,
)


def review_dedup(spark: SparkSession, source: str, out: str, glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Pass on each review id the first time it is seen; accepted rows are appended to ``out/accepted``.

    Each batch's newly seen ids are written to their own ``batch=<id>`` folder, which a replay of the
    same batch rewrites with the same rows, so the output is exactly-once.
    """
    reviews = stream_extract(spark, source, "reviews", glob, max_files)
    values = ["order_id", "review_score", "review_creation_date"]
    updates = first_seen_updates(reviews, ["review_id"], values)

    def append_new(batch: DataFrame, epoch: int) -> None:
        new_in_batch(batch, ["review_id"]).write.mode("overwrite").parquet(f"{out}/accepted/batch={epoch}")

    run_to_completion(updates.writeStream.outputMode("update").foreachBatch(append_new), f"{out}/_checkpoint")
    return _read_or_empty(spark, f"{out}/accepted", reviews.select("review_id", *values).schema).drop("batch")


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    found = read_if_present(spark, path, schema)
    return spark.createDataFrame([], schema) if found is None else found


def late_delivery_alerts(spark: SparkSession, source: str, out: str, glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Append an alert for every order delivered after its estimated date (stateless)."""
    orders = stream_extract(spark, source, "order_headers", glob, max_files)
    _, delay, is_late = delivery_measures(
        F.col("order_status"), F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    )
    alerts = orders.where(is_late).select(
        "order_id", F.to_date("order_purchase_timestamp").alias("purchase_date"), delay.cast("int").alias("delay_days")
    )
    run_to_completion(alerts.writeStream.format("parquet").outputMode("append"), f"{out}/_checkpoint", f"{out}/alerts")
    return _read_or_empty(spark, f"{out}/alerts", alerts.schema)


def daily_line_revenue(
    spark: SparkSession, source: str, orders: DataFrame, out: str, glob: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Daily line count and revenue per purchase day, with late lines updating earlier days.

    A streaming aggregate remembers the first line of every (order_id, order_item_id). Each batch takes
    the lines first seen in it, joins the static orders, writes them to ``lines/batch=<id>``, and writes
    the new daily totals (previous totals plus this batch, a calendar-sized table) to
    ``daily/epoch=<id>``. A replayed batch rewrites the same folders, so nothing is counted twice.
    """
    lines = stream_extract(spark, source, "order_items", glob, max_files)
    keys = ["order_id", "order_item_id"]
    updates = first_seen_updates(lines, keys, ["price"])
    days = orders.select("order_id", F.to_date("order_purchase_timestamp").alias("purchase_date"))

    def add_batch(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        new = new_in_batch(batch, keys).join(days, "order_id").select(
            *keys, "purchase_date", money("price").alias("price")
        )
        new.write.mode("overwrite").parquet(f"{out}/lines/batch={epoch}")
        added = session.read.parquet(f"{out}/lines/batch={epoch}").groupBy("purchase_date").agg(
            F.count(F.lit(1)).alias("lines"), F.sum("price").cast("decimal(22,2)").alias("revenue")
        )
        empty = session.createDataFrame([], added.schema)
        prev = _read_or_empty(session, f"{out}/daily/epoch={epoch - 1}", added.schema) if epoch > 0 else empty
        total = prev.unionByName(added).groupBy("purchase_date").agg(
            F.sum("lines").cast("bigint").alias("lines"), F.sum("revenue").cast("decimal(22,2)").alias("revenue")
        )
        total.write.mode("overwrite").parquet(f"{out}/daily/epoch={epoch}")

    run_to_completion(updates.writeStream.outputMode("update").foreachBatch(add_batch), f"{out}/_checkpoint")
    return latest_epoch(spark, f"{out}/daily")


def rate_upsert(
    spark: SparkSession,
    source: str,
    out: str,
    start: str = D.FX_WINDOW[0],
    end: str = D.FX_WINDOW[1],
    glob: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Keep the daily rate table current as feed payloads arrive; later fetches override earlier quotes.

    Failed payloads are appended to ``out/quarantine``. Good payloads feed a streaming aggregate of the
    latest quote per date (state bounded by the calendar); every epoch rewrites the filled daily table.
    """
    payloads = stream_extract(spark, source, "rate_payloads", glob, max_files)
    classified = classify_payloads(payloads)
    quarantine = classified.where(F.col("reason").isNotNull()).select("window_start", "window_end", "fetched_at", "http_status", "reason", "body")
    run_to_completion(quarantine.writeStream.format("parquet").outputMode("append"), f"{out}/_checkpoint_quarantine", f"{out}/quarantine")

    quotes = classified.where(F.col("reason").isNull()).select("fetched_at", F.inline("_parsed.rates")).where(F.col("mid").isNotNull()).select(
        F.to_date("effectiveDate").alias("quote_date"), F.col("mid").alias("rate"), "fetched_at", F.col("no").alias("quote_no")
    )
    latest = quotes.groupBy("quote_date").agg(
        F.max_by(F.col("rate"), F.struct("fetched_at", "quote_no", "rate")).alias("rate")
    )
    s, e = dt.date.fromisoformat(start), dt.date.fromisoformat(end)

    def publish(batch: DataFrame, epoch: int) -> None:
        in_window = batch.where(F.col("quote_date").between(F.lit(s), F.lit(e))).select(F.col("quote_date").alias("d"), "rate")
        filled = fill_forward_backward(date_spine(batch.sparkSession, start, end, "d").join(in_window, "d", "left"), ["rate"], "d")
        filled.select(F.col("d").alias("rate_date"), F.col("rate").cast("decimal(10,6)").alias("rate")).write.mode(
            "overwrite"
        ).parquet(f"{out}/rates/epoch={epoch}")

    run_to_completion(latest.writeStream.outputMode("complete").foreachBatch(publish), f"{out}/_checkpoint_rates")
    return latest_epoch(spark, f"{out}/rates")


# ---------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the final result after the whole extract has streamed in file order.

REVIEW_STREAM_DEDUP_SQL = """
WITH r AS (SELECT *, row_number() OVER () - 1 AS ord FROM reviews)
SELECT review_id, order_id, review_score, review_creation_date FROM r
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ord) = 1"""

LATE_DELIVERY_STREAM_SQL = """
SELECT order_id, CAST(order_purchase_timestamp AS DATE) AS purchase_date,
       CAST(floor(date_diff('microsecond', order_estimated_delivery_date, order_delivered_customer_date) / 86400000000.0) AS INTEGER) AS delay_days
FROM order_headers
WHERE order_status = 'delivered'
  AND floor(date_diff('microsecond', order_estimated_delivery_date, order_delivered_customer_date) / 86400000000.0) > 0"""

ORDER_ITEM_STREAM_DAILY_REVENUE_SQL = """
WITH i AS (SELECT *, row_number() OVER () - 1 AS ord FROM order_items),
firsts AS (SELECT * FROM i QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY ord) = 1)
SELECT CAST(o.order_purchase_timestamp AS DATE) AS purchase_date, count(*) AS lines,
       CAST(sum(CAST(round_even(f.price * 100, 0) / 100 AS DECIMAL(12,2))) AS DECIMAL(22,2)) AS revenue
FROM firsts f JOIN order_headers o ON o.order_id = f.order_id
GROUP BY 1"""

RATE_STREAM_UPSERT_SQL = D.WAREHOUSE_CTES_SQL + "SELECT rate_date, CAST(rate AS DECIMAL(10,6)) AS rate FROM d_fx"
