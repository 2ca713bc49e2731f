import datetime as dt

from starmart.plans import facts as FF
from starmart.plans.schema import conform
from starmart.sources import Extracts
from tests.helpers import mini_extracts, ts, write_extracts


def _build(spark, **changes):
    tables = mini_extracts()
    tables.update(changes)
    x = Extracts(spark, write_extracts(spark, tables))
    return x, FF.build_dimensions(x)


def _orders(x):
    return x.table("order_headers", positioned=False)


def test_order_line_measures(spark):
    x, dims = _build(spark)
    row = conform(FF.fact_order_item(x.order_items, _orders(x), dims), "fact_order_item").first()
    # purchase 2017-01-05 at rate 1.25; January index 1.005 * 1.01 is the base, so the real price equals the price.
    assert (str(row.price), str(row.price_converted), str(row.price_real), str(row.freight)) == ("100.00", "125.00", "100.00", "10.00")
    assert (row.delay_days, row.is_late, row.is_delivered) == (-1, False, True)
    assert row.order_item_sk == 1


def test_delivery_flags_for_undated_and_shipped_orders(spark):
    base = mini_extracts()["order_headers"][0]
    orders = [
        ("o1", "c1", "delivered", base[3], base[4], base[5], None, base[7]),
        ("o2", "c1", "shipped", base[3], base[4], base[5], ts(2017, 1, 12), base[7]),
    ]
    items = [("o1", 1, "p1", "s1", ts(2017, 1, 8), 1.0, 1.0), ("o2", 1, "p1", "s1", ts(2017, 1, 8), 1.0, 1.0)]
    x, dims = _build(spark, order_headers=orders, order_items=items)
    got = {r.order_id: (r.is_delivered, r.delay_days, r.is_late) for r in FF.fact_order_item(x.order_items, _orders(x), dims).collect()}
    assert got == {"o1": (True, None, False), "o2": (False, None, False)}


def test_real_price_uses_neighbouring_index_for_missing_month(spark):
    base = mini_extracts()["order_headers"][0]
    orders = [("o1", "c1", "delivered", ts(2017, 2, 10, 9)) + base[4:]]
    x, dims = _build(spark, order_headers=orders, inflation=[("01/2017", 10.0), ("03/2017", 10.0)])
    row = conform(FF.fact_order_item(x.order_items, _orders(x), dims), "fact_order_item").first()
    assert str(row.price_real) == "110.00"


def test_first_line_wins_and_location_takes_lowest_key(spark):
    items = [("o1", 1, "p1", "s1", ts(2017, 1, 8), 10.0, 1.0), ("o1", 1, "p1", "s1", ts(2017, 1, 8), 20.0, 1.0)]
    geo = [("01037", -23.5, -46.6, "sao paulo", "SP"), ("01037", -23.7, -46.6, "sao paulo", "SP")]
    x, dims = _build(spark, order_items=items, geolocation=geo)
    rows = FF.fact_order_item(x.order_items, _orders(x), dims).collect()
    assert len(rows) == 1 and rows[0].price == 10.0 and rows[0].geo_sk == 1


def test_unaccented_customer_city_misses_accented_location(spark):
    x, dims = _build(spark, geolocation=[("01037", -23.5, -46.6, "são paulo", "SP")])
    assert FF.fact_order_item(x.order_items, _orders(x), dims).count() == 0
    assert FF.fact_payment(x.payments, _orders(x), dims).count() == 1
    assert FF.fact_review(x.reviews, _orders(x), dims).count() == 1
    rejects = FF.lookup_rejects(x, dims).collect()
    assert [(r.source_table, r.row_index, r.failed_lookup) for r in rejects] == [("order_items", 0, "location")]


def test_equal_vouchers_collapse_unless_kept(spark):
    pays = [("o1", 1, "voucher", 1, 50.0), ("o1", 2, "voucher", 1, 50.0)]
    x, dims = _build(spark, payments=pays)
    assert FF.fact_payment(x.payments, _orders(x), dims).count() == 1
    assert FF.fact_payment(x.payments, _orders(x), dims, dedupe=False).count() == 2


def test_review_count_is_taken_before_review_dedup(spark):
    base = mini_extracts()["order_headers"][0]
    orders = [base, ("o2",) + base[1:]]
    revs = [
        ("r1", "o1", 4, None, None, ts(2017, 1, 12), None),
        ("r1", "o2", 3, None, None, ts(2017, 1, 12), None),
        ("r2", "o2", 2, None, None, ts(2017, 1, 12), ts(2017, 1, 11, 12)),
    ]
    x, dims = _build(spark, order_headers=orders, reviews=revs)
    got = {r.review_id: (r.order_id, r.review_count, r.response_hours) for r in FF.fact_review(x.reviews, _orders(x), dims).collect()}
    assert got == {"r1": ("o1", 1, None), "r2": ("o2", 2, -12.0)}


def test_customer_with_two_located_records(spark):
    customers = [("c1", "u1", "01037", "sao paulo", "SP"), ("c1", "u1", "01037", "santos", "SP")]
    geo = [("01037", -23.5, -46.6, "sao paulo", "SP"), ("01037", -23.9, -46.3, "santos", "SP")]
    x, dims = _build(spark, customers=customers, geolocation=geo)
    assert FF.fact_order_item(x.order_items, _orders(x), dims).count() == 1
    assert FF.fact_payment(x.payments, _orders(x), dims).count() == 2
    reviews = FF.fact_review(x.reviews, _orders(x), dims).collect()
    assert len(reviews) == 1 and reviews[0].review_count == 2 and reviews[0].customer_sk == 1


def test_orders_outside_the_rate_window_are_rejected_on_rate(spark):
    base = mini_extracts()["order_headers"][0]
    orders = [("o1", "c1", "delivered", ts(2018, 11, 2, 9)) + base[4:]]
    x, dims = _build(spark, order_headers=orders)
    rejects = {(r.source_table, r.failed_lookup) for r in FF.lookup_rejects(x, dims).collect()}
    assert rejects == {("order_items", "rate"), ("payments", "rate")}
    assert dt.date(2018, 11, 2) <= max(r.cal_date for r in dims.dim_date.collect())
