import datetime as dt
from decimal import Decimal

from starmart.plans import reports as R


def _tables(spark, lines):
    fact = spark.createDataFrame(
        lines, "time_sk int, product_sk int, seller_sk int, price decimal(12,2), price_real decimal(12,2)"
    )
    dim_date = spark.createDataFrame([(1, dt.date(2017, 1, 5), 2017, 1)], "time_sk int, cal_date date, year smallint, month tinyint")
    dim_product = spark.createDataFrame(
        [(1, "b", "B"), (2, None, None), (3, "a", "A"), (4, "c", "C")], "product_sk int, category string, category_en string"
    )
    dim_seller = spark.createDataFrame([(1, "s2"), (2, "s1"), (3, "s3"), (4, "s1")], "seller_sk int, seller_id string")
    return {"fact_order_item": fact, "dim_date": dim_date, "dim_product": dim_product, "dim_seller": dim_seller}


def test_category_ties_break_by_name_with_null_last_and_ranks_are_dense(spark):
    d = Decimal
    lines = [
        (1, 1, 1, d("10.00"), d("10.00")),
        (1, 2, 1, d("10.00"), d("10.00")),
        (1, 3, 1, d("10.00"), d("10.00")),
        (1, 4, 1, d("5.00"), d("5.00")),
    ]
    got = [(r.rank, r.category) for r in R.category_sales_ranking(_tables(spark, lines), top=3).orderBy("rank").collect()]
    assert got == [(1, "a"), (2, "b"), (3, None)]


def test_top_sellers_merge_rows_of_one_id_and_break_ties_by_id(spark):
    d = Decimal
    lines = [
        (1, 1, 1, d("7.00"), d("7.00")),   # s2
        (1, 1, 2, d("3.00"), d("3.00")),   # s1, first record
        (1, 1, 4, d("4.00"), d("4.00")),   # s1, second record of the same id
        (1, 1, 3, d("1.00"), d("1.00")),   # s3
    ]
    got = [(r.rank, r.seller_id, str(r.revenue), r.lines) for r in R.top_sellers_by_revenue(_tables(spark, lines), top=2).collect()]
    assert sorted(got) == [(1, "s1", "7.00", 2), (2, "s2", "7.00", 1)]
