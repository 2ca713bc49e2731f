"""Results stay exact when one order, seller, product and review id carry most of the rows."""

from starmart.plans import facts as FF
from starmart.plans.schema import conform
from starmart.sources import Extracts
from tests.helpers import mini_extracts, ts, write_extracts
from tests.oracle import compare


def _hot_extracts():
    t = mini_extracts()
    base = t["order_headers"][0]
    t["order_headers"] = [base] + [(f"o{i}", "c1", "delivered", ts(2017, 1, 5 + i % 20, 9)) + base[4:] for i in range(2, 40)]
    # The hot order o1 has 3,000 lines reusing line numbers 1..100 with different prices; every line
    # of every order is sold by the same seller and most are the same product.
    items = [("o1", 1 + i % 100, "p1", "s1", ts(2017, 1, 8), float(1000 + i), 1.0) for i in range(3000)]
    items += [(f"o{i}", 1, "p1" if i % 3 else "p2", "s1", ts(2017, 1, 8), float(i), 0.5) for i in range(2, 40)]
    t["order_items"] = items
    t["products"] = t["products"] + [("p2", "cat_a", 1.0, 1.0, 1.0, 2.0, 2.0, 2.0, 2.0)]
    # One review id filed 120 times on the hot order (the per-order count is declared tinyint) and once
    # on another order.
    t["reviews"] = [("r1", "o1", 1 + i % 5, None, None, ts(2017, 1, 12), None) for i in range(120)] + [
        ("r1", "o2", 5, None, None, ts(2017, 1, 13), None),
        ("r2", "o3", 4, None, None, ts(2017, 1, 13), ts(2017, 1, 14)),
    ]
    t["payments"] = [("o1", i, "voucher", 1, 10.0) for i in range(1, 400)] + [("o2", 1, "boleto", 1, 5.0)]
    return t


def test_facts_match_reference_sql_under_hot_keys(spark):
    folder = write_extracts(spark, _hot_extracts())
    x = Extracts(spark, folder)
    dims = FF.build_dimensions(x)
    orders = x.table("order_headers", positioned=False)
    compare(conform(FF.fact_order_item(x.order_items, orders, dims), "fact_order_item"), FF.FACT_ORDER_ITEM_SQL, folder)
    compare(conform(FF.fact_payment(x.payments, orders, dims), "fact_payment"), FF.FACT_PAYMENT_SQL, folder)
    compare(conform(FF.fact_review(x.reviews, orders, dims), "fact_review"), FF.FACT_REVIEW_SQL, folder)
    items = FF.fact_order_item(x.order_items, orders, dims).where("order_id = 'o1'").collect()
    assert len(items) == 100 and min(r.price for r in items) == 1000.0 and max(r.price for r in items) == 1099.0
