import datetime as dt

from pyspark.sql import functions as F

from starmart.sources.rate_feed import (
    fetch_payloads,
    latest_quotes,
    missing_windows,
    parse_rate_payloads,
    quarantined_payloads,
    request_urls,
    request_windows,
)
from tests.helpers import rate_body


def test_request_windows_cover_the_span_in_366_day_pieces(spark):
    w = [(r.window_start, r.window_end) for r in request_windows(spark, "2016-09-04", "2018-10-17").orderBy("window_start").collect()]
    assert w == [
        (dt.date(2016, 9, 4), dt.date(2017, 9, 4)),
        (dt.date(2017, 9, 5), dt.date(2018, 9, 5)),
        (dt.date(2018, 9, 6), dt.date(2018, 10, 17)),
    ]


def test_request_urls_format_iso_dates(spark):
    urls = request_urls(request_windows(spark, "2020-01-01", "2020-01-10"), "https://rates.example/%s/%s").collect()
    assert [u.url for u in urls] == ["https://rates.example/2020-01-01/2020-01-10"]


def test_fetch_runs_on_executors_and_lands_parseable_payloads(spark):
    # A made-up feed: one window fails, the others answer with two quotes each.
    def fake_fetch(start, end):
        if start == dt.date(2017, 9, 5):
            return 503, "Service Unavailable"
        return 200, rate_body({start.isoformat(): 1.1, end.isoformat(): 1.2})

    landed = fetch_payloads(request_windows(spark, "2016-09-04", "2018-10-17"), fake_fetch)
    rows = landed.collect()
    assert sorted(r.http_status for r in rows) == [200, 200, 503]
    quotes = parse_rate_payloads(landed)
    assert quotes.count() == 4
    assert quarantined_payloads(landed).select("reason").collect()[0].reason == "http_status"


def test_latest_fetch_wins_and_repeats_change_nothing(spark):
    rows = [
        (dt.date(2017, 1, 1), dt.date(2017, 1, 9), dt.datetime(2019, 1, 1), 200, rate_body({"2017-01-02": 1.0})),
        (dt.date(2017, 1, 1), dt.date(2017, 1, 9), dt.datetime(2019, 1, 2), 200, rate_body({"2017-01-02": 2.0})),
    ]
    df = spark.createDataFrame(rows, "window_start date, window_end date, fetched_at timestamp_ntz, http_status int, body string")
    once = [tuple(r) for r in latest_quotes(df).collect()]
    twice = [tuple(r) for r in latest_quotes(df.unionByName(df)).collect()]
    assert once == twice and once[0][2] == 2.0
    assert latest_quotes(df).where(F.col("quote_date") == dt.date(2017, 1, 2)).count() == 1


def test_text_after_the_json_and_missing_rates_change_nothing(spark):
    good = '{"rates": [{"no": "1", "effectiveDate": "2020-01-02", "mid": 1.5}]}'
    rows = [
        (1, good),
        (2, good.replace("1.5", "2.5") + " and more"),
        (3, good.replace("1.5", "2.5") + "," + good),
        (4, good.replace("1.5", "null")),
        (5, good.replace("1.5", "2.5") + "] junk"),
        (6, good.replace("1.5", "2.5") + "}"),
    ]
    payloads = spark.createDataFrame([(dt.datetime(2020, 1, n), 200, body) for n, body in rows], "fetched_at timestamp_ntz, http_status int, body string")
    payloads = payloads.withColumn("window_start", F.to_date("fetched_at")).withColumn("window_end", F.to_date("fetched_at"))
    assert [q.rate for q in latest_quotes(payloads).collect()] == [1.5]
    assert quarantined_payloads(payloads).count() == 4


def test_planned_requests_cover_what_failed_and_end_once_answered(spark):
    day = dt.date.fromisoformat
    purchases = spark.createDataFrame([(day(d),) for d in ("2016-01-01", "2017-06-01", "2017-06-01", "2018-01-10")], "day date")
    landed = [  # made-up responses: one good window, one that failed
        (day("2017-03-01"), day("2017-03-31"), dt.datetime(2019, 1, 1), 200, rate_body({"2017-03-01": 1.0})),
        (day("2017-04-01"), day("2017-05-01"), dt.datetime(2019, 1, 1), 503, "busy"),
    ]
    payloads = spark.createDataFrame(landed, "window_start date, window_end date, fetched_at timestamp_ntz, http_status int, body string")
    plan = missing_windows(purchases, payloads)
    assert [(str(r.window_start), str(r.window_end), r.orders) for r in plan.orderBy("window_start").collect()] == [
        ("2016-01-01", "2016-12-31", 1), ("2017-01-01", "2017-02-28", 0), ("2017-04-01", "2018-01-10", 3)
    ]
    answered = fetch_payloads(plan, lambda start, end: (200, rate_body({start.isoformat(): 1.1})))
    assert missing_windows(purchases, payloads.unionByName(answered)).count() == 0
