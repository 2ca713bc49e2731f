import tempfile

from starmart.plans import facts as FF
from starmart.plans import incremental as I
from starmart.plans.schema import conform
from starmart.sources import Extracts
from tests.helpers import mini_extracts, ts, write_extracts


def test_daily_batches_resume_after_a_stop_and_equal_the_full_fact(spark):
    tables = mini_extracts()
    base = tables["order_headers"][0]
    tables["order_headers"] = [
        ("o1", "c1", "delivered", ts(2017, 1, 5, 10)) + base[4:],
        ("o2", "c1", "delivered", ts(2017, 1, 6, 11)) + base[4:],
        ("o3", "c1", "shipped", ts(2017, 1, 7, 12)) + base[4:],
    ]
    tables["order_items"] = [
        ("o3", 1, "p1", "s1", ts(2017, 1, 8), 30.0, 3.0),
        ("o1", 1, "p1", "s1", ts(2017, 1, 8), 10.0, 1.0),
        ("o2", 1, "p1", "s1", ts(2017, 1, 8), 20.0, 2.0),
        ("o2", 2, "p1", "s1", ts(2017, 1, 8), 21.0, 2.0),
        ("o1", 1, "p1", "s1", ts(2017, 1, 8), 11.0, 1.0),
    ]
    x = Extracts(spark, write_extracts(spark, tables))
    dims = FF.build_dimensions(x)
    orders = x.table("order_headers", positioned=False)
    root = tempfile.mkdtemp(prefix="starmart-daily-")
    cands = I.stage_candidates(x.order_items, orders, dims, root + "/_candidates")
    table = I.DailyFactTable(spark, root + "/fact")

    I.run_daily_batches(table, cands, stop_after=1)
    assert [c[0].day for c in table.commits()] == [5]
    got = I.run_daily_batches(table, cands)
    assert [c[0].day for c in table.commits()] == [5, 6, 7]

    full = conform(FF.fact_order_item(x.order_items, orders, dims), "fact_order_item")
    rest = [c for c in full.columns if c != "order_item_sk"]
    assert sorted(tuple(r) for r in got.select(*rest).collect()) == sorted(tuple(r) for r in full.select(*rest).collect())
    keys = [r.order_item_sk for r in got.collect()]
    assert len(set(keys)) == len(keys) == 4 and min(keys) >= 1
    assert I.run_daily_batches(table, cands).count() == 4


def test_several_days_per_job_commit_each_day(spark):
    tables = mini_extracts()
    base = tables["order_headers"][0]
    tables["order_headers"] = [(f"o{d}", "c1", "delivered", ts(2017, 1, d, 10)) + base[4:] for d in range(2, 9)]
    tables["order_items"] = [(f"o{d}", 1, "p1", "s1", ts(2017, 1, 8), float(d), 1.0) for d in range(2, 9)]
    x = Extracts(spark, write_extracts(spark, tables))
    dims = FF.build_dimensions(x)
    orders = x.table("order_headers", positioned=False)
    root = tempfile.mkdtemp(prefix="starmart-daily-")
    cands = I.stage_candidates(x.order_items, orders, dims, root + "/_candidates")
    table = I.DailyFactTable(spark, root + "/fact")
    I.run_daily_batches(table, cands, stop_after=4, days_per_job=3)
    assert [c[0].day for c in table.commits()] == [2, 3, 4, 5]
    got = I.run_daily_batches(table, cands, days_per_job=3)
    assert [c[0].day for c in table.commits()] == [2, 3, 4, 5, 6, 7, 8]
    assert sorted(r.price for r in got.collect()) == [float(d) for d in range(2, 9)]
    assert len({r.order_item_sk for r in got.collect()}) == 7
