"""Histories, backlog, sales cube and price index on small rows made up for the tests."""

import datetime as dt

import pytest

from starmart.plans.backlog import delivery_backlog_daily
from starmart.plans.history import dimension_history, order_status_history
from starmart.plans.sales import like_for_like_price_index, sales_cube
from starmart.plans.schema import ddl

day = dt.date.fromisoformat
at = dt.datetime.fromisoformat


def test_a_returning_address_makes_a_new_version_and_repeats_make_none(spark):
    schema = "customer_id string, extract_date date, customer_zip_code_prefix string, customer_city string, customer_state string, ord long"
    rows = [
        ("a", "2018-03-01", "1", "x", "SP"), ("a", "2018-01-01", "1", "x", "SP"), ("a", "2018-01-01", "1", "x", "SP"),
        ("a", "2018-02-01", "1", None, "SP"), ("a", "2018-02-15", "1", None, "SP"), ("b", "2018-02-01", "01", "y", "RJ"),
    ]
    found = dimension_history(spark.createDataFrame([(c, day(d), *rest, i) for i, (c, d, *rest) in enumerate(rows)], schema)).collect()
    assert sorted(r.customer_sk for r in found) == [1, 2, 3, 4]
    assert sorted((r.customer_id, str(r.valid_from), str(r.valid_to), r.city, r.is_current) for r in found) == [
        ("a", "2018-01-01", "2018-01-31", "x", False),
        ("a", "2018-02-01", "2018-02-28", None, False),
        ("a", "2018-03-01", "None", "x", True),
        ("b", "2018-02-01", "None", "y", True),
    ]


def test_status_changes_compare_with_the_state_just_before(spark):
    statuses = ["created", "shipped", "shipped", None, "shipped"]
    rows = [("o", day(f"2018-01-0{i + 1}"), s, i) for i, s in enumerate(statuses)]
    found = order_status_history(spark.createDataFrame(rows + rows[1:2], "order_id string, extract_date date, order_status string, ord long")).collect()
    assert sorted((r.change_no, r.changed_on.day, r.previous_status, r.status) for r in found) == [
        (1, 1, None, "created"), (2, 2, "created", "shipped"), (3, 4, "shipped", None), (4, 5, None, "shipped"),
    ]


def test_backlog_counts_waiting_and_overdue_days(spark):
    orders = [
        ("a", "shipped", "2018-01-01 10:00", "2018-01-05 09:00", "2018-01-03"),
        ("b", "delivered", "2018-01-06 10:00", None, "2018-01-03"),  # delivered without a date: left out
        ("b", None, "2018-01-06 23:00", None, "2018-01-04"),  # overdue from the start
        ("b", "canceled", "2018-02-01 10:00", None, "2018-02-03"),
        ("c", "delivered", "2018-01-04 10:00", "2018-01-03 10:00", "2018-01-09"),  # delivered before its purchase; no customer
    ]
    schema = "customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz"
    rows = [(c, s, *(t and at(t) for t in times)) for c, s, *times in orders]
    customers = spark.createDataFrame([("a", "SP", 1), ("a", "RJ", 2), ("b", "MG", 3)], "customer_id string, customer_state string, ord long")
    found = {(r.day.day, r.state): (r.placed, r.awaiting, r.overdue) for r in delivery_backlog_daily(spark.createDataFrame(rows, schema), customers).collect()}
    assert len(found) == 6 * 3
    assert [found[d, "SP"] for d in range(1, 7)] == [(1, 1, 0), (0, 1, 0), (0, 1, 0), (0, 1, 1), (0, 0, 0), (0, 0, 0)]
    assert [found[d, "MG"] for d in (5, 6)] == [(0, 0, 0), (1, 1, 1)]
    assert [found[d, None] for d in (3, 4, 5)] == [(0, 0, 0), (1, 0, 0), (0, 0, 0)]
    assert delivery_backlog_daily(spark.createDataFrame([], schema), customers).count() == 0


@pytest.fixture(scope="module")
def star(spark):
    """Two products over four months: ``steady`` misses March, ``once`` is sold in February only."""
    def frame(name, rows):
        names = [c.split()[0] for c in ddl(name).split(", ")]
        return spark.createDataFrame([{**dict.fromkeys(names), **r} for r in rows], ", ".join(f"{c.split()[0]} {'double' if 'decimal' in c else c.split()[1]}" for c in ddl(name).split(", "))).selectExpr(
            *(f"cast({c.split()[0]} as {c.split()[1]})" for c in ddl(name).split(", ")))

    months = [day(f"2017-{m:02d}-10") for m in (1, 2, 4, 5)]
    sold = [(1, 1, 100.0, "o1"), (1, 1, 300.0, "o1"), (2, 1, 100.0, "o2"), (2, 2, 7.0, "o2"), (3, 1, 50.0, "o3"), (4, 1, 100.0, "o4")]
    return {
        "dim_date": frame("dim_date", [{"time_sk": i + 1, "cal_date": d, "year": d.year, "quarter": (d.month + 2) // 3} for i, d in enumerate(months)]),
        "dim_customer": frame("dim_customer", [{"customer_sk": 1, "state": "SP"}]),
        "dim_product": frame("dim_product", [{"product_sk": 1, "product_id": "steady", "category": "a"}, {"product_sk": 2, "product_id": "once", "category": None}]),
        "fact_order_item": frame("fact_order_item", [{"order_id": o, "time_sk": t, "product_sk": p, "customer_sk": 1, "price": x} for t, p, x, o in sold]),
        "price_index": spark.createDataFrame([(day(f"2017-0{m}-01"), 1.0 + m / 10) for m in (1, 2, 3, 4)], "period date, cpi double"),
    }


def test_price_index_of_a_product_with_a_gap_and_one_sold_once(star):
    found = like_for_like_price_index(star).orderBy("month").collect()
    assert [(r.month.month, r.matched) for r in found] == [(1, 0), (2, 1), (3, 0), (4, 0), (5, 1)]
    assert [r.change and round(r.change, 9) for r in found] == [None, 0.5, None, None, 2.0]
    assert [round(r.price_index, 9) for r in found] == [100, 50, 50, 50, 100]
    assert [r.cpi_index and round(r.cpi_index, 6) for r in found] == [100, round(120 / 1.1, 6), round(130 / 1.1, 6), round(140 / 1.1, 6), None]


def test_cube_totals_equal_the_sums_of_their_parts(star):
    cube = sales_cube(star).collect()
    total = next(r for r in cube if r.time_level == "all" and r.all_states and r.all_categories)
    assert (total.lines, total.orders, float(total.revenue)) == (6, 4, 657.0)
    for level in ("quarter", "year", "all"):
        parts = [r for r in cube if r.time_level == level and not r.all_states and not r.all_categories]
        assert (sum(r.lines for r in parts), float(sum(r.revenue for r in parts))) == (6, 657.0)
    categories = {r.category: r.orders for r in cube if r.time_level == "all" and r.all_states and not r.all_categories}
    assert categories == {"a": 4, None: 1}, "an order with two categories counts in both, and once in the total"


def test_cube_deals_lines_by_order_once(star):
    plan = sales_cube(star)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan
    expanded = plan.split("Generate")[0]  # what follows the twelve levels, as plans are read from the top
    assert expanded.count("Exchange hashpartitioning") == 1


def test_cube_takes_more_tasks_for_more_lines(spark, star, monkeypatch):
    whole = sorted(map(str, sales_cube(star).collect()))
    monkeypatch.setattr("starmart.plans.sales._LINES_PER_TASK", 1)
    dealt = sales_cube(star)
    assert f", {star['fact_order_item'].count()})" in dealt._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(str, dealt.collect())) == whole
