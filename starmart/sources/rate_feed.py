"""The exchange-rate feed: landed HTTP responses of a daily rate service.

Each landed payload row carries the request window, the fetch time, the HTTP status and the raw body. A
good body is JSON of the form ``{"table", "currency", "code", "rates": [{"no", "effectiveDate", "mid"}]}``.
Parsing stays in the JVM (``from_json`` + ``inline``), so the feed scales with the number of payloads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.series import spine_between

RATE_BODY_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField(
            "rates",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("no", T.StringType()),
                        T.StructField("effectiveDate", T.StringType()),
                        T.StructField("mid", T.DoubleType()),
                    ]
                )
            ),
        ),
    ]
)


def parsed_body(body: Column) -> Column:
    """The body as a struct, or null unless it is exactly one JSON value: text after it makes it unusable.

    The parser stops at the end of the first value, so the body is read as a field with another one behind it.
    """
    schema = T.StructType([T.StructField("body", RATE_BODY_SCHEMA), T.StructField("end", T.IntegerType())])
    whole = F.from_json(F.concat(F.lit('{"body":'), body, F.lit(',"end":1}')), schema, {"mode": "PERMISSIVE"})
    return F.when(whole["end"] == 1, whole["body"])


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """Add ``parsed`` (the body as a struct, or null) and ``reason`` (null for a good payload).

    A payload is good when ``http_status`` is 200 and its body parses as JSON with a ``rates`` list.
    """
    parsed = parsed_body(F.col("body"))
    reason = (
        F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), F.lit("http_status"))
        .when(F.col("_parsed").isNull() | F.col("_parsed.rates").isNull(), F.lit("unparseable_body"))
    )
    return payloads.withColumn("_parsed", parsed).withColumn("reason", reason)


def quarantined_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads that carry no usable quotes, with their window and the reason."""
    return (
        classify_payloads(payloads)
        .where(F.col("reason").isNotNull())
        .select("window_start", "window_end", "fetched_at", "http_status", "reason", "body")
    )


def parse_rate_payloads(payloads: DataFrame) -> DataFrame:
    """All quotes of the good payloads: ``quote_no, quote_date, rate, fetched_at`` (duplicates kept).

    A quote whose rate is missing or not a number is left out, so it never replaces an earlier one.
    """
    good = classify_payloads(payloads).where(F.col("reason").isNull())
    return good.select("fetched_at", F.inline(F.col("_parsed.rates"))).select(
        F.col("no").alias("quote_no"),
        F.to_date(F.col("effectiveDate")).alias("quote_date"),
        F.col("mid").alias("rate"),
        "fetched_at",
    ).where(F.col("rate").isNotNull())


def latest_quotes(payloads: DataFrame) -> DataFrame:
    """One quote per date: the one from the payload fetched last.

    Re-landing the same payloads does not change the result, since equal fetches carry equal quotes.
    Uses an aggregate (``max_by``), which combines map-side, so a date quoted by many payloads costs
    no more than one quoted once.
    """
    quotes = parse_rate_payloads(payloads).where(F.col("quote_date").isNotNull())
    best = F.max_by(F.struct("quote_no", "rate", "fetched_at"), F.struct("fetched_at", "quote_no", "rate"))
    return (
        quotes.groupBy("quote_date")
        .agg(best.alias("q"))
        .select("quote_date", "q.quote_no", "q.rate", "q.fetched_at")
    )


# ---------------------------------------------------------------------------------------------------
# Requesting the feed.

LANDED_SCHEMA = "window_start date, window_end date, fetched_at timestamp_ntz, http_status int, body string"


def request_windows(spark, start: str, end: str, max_days: int = 366):
    """Adjacent request windows of at most ``max_days`` days covering ``[start, end]`` inclusive.

    2016-09-04..2018-10-17 gives windows ending 2017-09-04, 2018-09-05 and 2018-10-17.
    """
    import datetime as dt

    s, e = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    if s > e:
        raise ValueError(f"window start {s} is after end {e}")
    starts = spark.range(1).select(
        F.explode(F.sequence(F.lit(s), F.lit(e), F.expr(f"interval {max_days} days"))).alias("window_start")
    )
    return starts.select("window_start", F.least(F.date_add("window_start", max_days - 1), F.lit(e)).alias("window_end"))


def request_urls(windows, template: str):
    """Add ``url``: ``template`` formatted with the window's ISO start and end dates (``%s`` twice)."""
    return windows.withColumn(
        "url",
        F.format_string(template, F.date_format("window_start", "yyyy-MM-dd"), F.date_format("window_end", "yyyy-MM-dd")),
    )


def missing_windows(purchases: DataFrame, payloads: DataFrame, max_days: int = 366) -> DataFrame:
    """Windows still to request so that every day from the first to the last purchase is covered.

    ``purchases`` has one row per purchase with its ``day``. A day is covered when it lies in the window of a good
    payload, whether or not it has a quote: the feed has none on weekends. Each run of uncovered days is cut into
    windows of at most ``max_days``: ``window_start, window_end, orders``, with the number of purchases that wait for it.
    """
    daily = purchases.groupBy("day").agg(F.count(F.lit(1)).alias("orders"))
    bounds = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    landed = classify_payloads(payloads).where(F.col("reason").isNull() & (F.col("window_start") <= F.col("window_end")))
    covered = landed.select(F.explode(F.sequence("window_start", "window_end")).alias("day"))
    missing = spine_between(bounds, "lo", "hi", "day").join(covered, "day", "left_anti").join(daily, "day", "left")
    # All rows are days of one calendar. In a run of successive days, day minus position stays the same.
    run = F.date_sub("day", F.row_number().over(Window.orderBy("day")))
    first = F.min("day").over(Window.partitionBy("run"))
    windows = missing.withColumn("run", run).withColumn("part", F.floor(F.datediff("day", first) / max_days)).groupBy("run", "part")
    return windows.agg(
        F.min("day").alias("window_start"), F.max("day").alias("window_end"), F.coalesce(F.sum("orders"), F.lit(0)).alias("orders")
    ).drop("run", "part")


def fetch_payloads(windows, fetch):
    """Call ``fetch(window_start, window_end) -> (http_status, body)`` once per window, on the executors.

    The windows are spread over tasks with ``mapInPandas``; each task calls the service for its own
    windows, so requests run in parallel and no payload passes through the driver. The result has the
    landed payload shape and can be appended to the landing table as is.
    """
    import datetime as dt

    import pandas as pd

    def call(batches):
        for pdf in batches:
            out = []
            for ws, we in zip(pdf["window_start"], pdf["window_end"]):
                status, body = fetch(ws, we)
                out.append((ws, we, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), int(status), body))
            yield pd.DataFrame(out, columns=["window_start", "window_end", "fetched_at", "http_status", "body"])

    spread = windows.select("window_start", "window_end").repartition("window_start")
    return spread.mapInPandas(call, LANDED_SCHEMA)
