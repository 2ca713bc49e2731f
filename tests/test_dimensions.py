import datetime as dt

from starmart.plans import dimensions as D
from starmart.plans.schema import conform
from starmart.sources import Extracts
from tests.helpers import mini_extracts, rate_body, ts, write_extracts


def _x(spark, **changes):
    tables = mini_extracts()
    tables.update(changes)
    return Extracts(spark, write_extracts(spark, tables))


def test_customer_keys_follow_first_occurrence_and_ignore_person(spark):
    x = _x(spark, customers=[("b", "u1", "01037", "x", "SP"), ("a", "u2", "02000", "y", "RJ"), ("b", "u3", "01037", "x", "SP")])
    got = {r.customer_id: r.customer_sk for r in D.dim_customer(x.customers).collect()}
    assert got == {"b": 1, "a": 2}


def test_customer_records_that_conflict_stay_twice_and_copies_never_add_rows(spark):
    rows = [("c1", "u", "01037", "x", "SP"), ("c1", "u", "01037", "y", "SP"), ("c1", "u", "01037", "x", "SP")]
    x = _x(spark, customers=rows + rows)
    got = sorted((r.customer_sk, r.city) for r in D.dim_customer(x.customers).collect())
    assert got == [(1, "x"), (2, "y")]


def test_status_keys_are_alphabetical_and_nulls_dropped(spark):
    base = mini_extracts()["order_headers"][0]
    orders = [(f"o{i}", "c1", s) + base[3:] for i, s in enumerate(["shipped", None, "delivered", "shipped", "Delivered", "delivered "])]
    x = _x(spark, order_headers=orders)
    got = {r.status: r.status_sk for r in D.dim_order_status(x.order_headers).collect()}
    assert got == {"Delivered": 1, "delivered": 2, "delivered ": 3, "shipped": 4}


def test_calendar_attributes_and_span(spark):
    x = _x(spark, reviews=[("r1", "o1", 5, None, None, ts(2017, 12, 1), None)])
    dd = conform(D.dim_date(x.table("order_headers", False), x.table("reviews", False)), "dim_date")
    rows = {r.cal_date: r for r in dd.collect()}
    assert min(rows) == dt.date(2017, 1, 5) and max(rows) == dt.date(2017, 12, 1)
    assert sorted(r.time_sk for r in rows.values()) == list(range(1, len(rows) + 1))
    r = rows[dt.date(2017, 12, 1)]
    assert (r.day, r.month, r.month_name, r.quarter, r.quarter_label, r.season, r.year) == (1, 12, "Grudzień", 4, "Q4", "Zima", 2017)


def test_product_translation_keeps_null_and_untranslated(spark):
    x = _x(spark, products=[
        ("p1", None, None, None, None, 1.0, 1.0, 1.0, 1.0),
        ("p2", "no_translation", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
        ("p3", "cat_a", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
    ])
    got = {r.product_id: (r.product_sk, r.category_en) for r in D.dim_product(x.products, x.table("category_names", False)).collect()}
    assert got == {"p1": (1, None), "p2": (2, None), "p3": (3, "cat_a_en")}


def test_fx_rate_fills_forward_and_leading_gap_and_takes_latest_fetch(spark):
    payloads = [
        (dt.date(2017, 1, 1), dt.date(2017, 1, 5), ts(2019, 1, 1), 200, rate_body({"2017-01-02": 1.2, "2017-01-04": 1.3})),
        (dt.date(2017, 1, 1), dt.date(2017, 1, 5), ts(2019, 1, 2), 503, "Service Unavailable"),
        (dt.date(2017, 1, 1), dt.date(2017, 1, 5), ts(2019, 1, 3), 200, rate_body({"2017-01-04": 1.35})),
        (dt.date(2017, 1, 1), dt.date(2017, 1, 5), ts(2019, 1, 4), 200, "{not json"),
    ]
    x = _x(spark, rate_payloads=payloads)
    fx = conform(D.dim_fx_rate(x.table("rate_payloads", False), "2017-01-01", "2017-01-05"), "dim_fx_rate")
    got = [(r.fx_sk, r.rate_date.day, float(r.rate)) for r in fx.orderBy("fx_sk").collect()]
    assert got == [(1, 1, 1.2), (2, 2, 1.2), (3, 3, 1.2), (4, 4, 1.35), (5, 5, 1.35)]


def test_price_index_compounds_and_fills_missing_month(spark):
    x = _x(spark, inflation=[("01/2017", 10.0), ("03/2017", 10.0), ("04/2017", -50.0)])
    got = [(r.period.month, r.pct, r.cpi, r.base_cpi) for r in D.monthly_price_index(x.table("inflation", False)).orderBy("period").collect()]
    assert [g[0] for g in got] == [1, 2, 3, 4]
    assert got[1][1] is None and got[1][2] == got[0][2]
    assert abs(got[0][2] - 1.1) < 1e-12 and abs(got[2][2] - 1.21) < 1e-12 and abs(got[3][2] - 0.605) < 1e-12
    assert all(abs(g[3] - 0.605) < 1e-12 for g in got)


def test_location_points_distinct_by_exact_text(spark):
    x = _x(spark, geolocation=[
        ("01037", -23.5, -46.6, "são paulo", "SP"),
        ("01037", -23.5, -46.6, "sao paulo", "SP"),
        ("01037", -23.5, -46.6, "são paulo", "SP"),
        ("01037", -23.6, -46.6, "sao paulo", "SP"),
    ])
    got = sorted((r.geo_sk, r.city, r.latitude) for r in D.dim_location(x.geolocation).collect())
    assert got == [(1, "são paulo", -23.5), (2, "sao paulo", -23.5), (3, "sao paulo", -23.6)]
