"""Laws that must hold between reports and the tables they summarise."""

import os

import pytest
from pyspark.sql import functions as F

from starmart.plans import jobs as J
from starmart.plans import warehouse as WH


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_shares_sum_to_one(spark, folder):
    for df in (J.repeat_customer_rate(spark, folder), J.payment_mix_by_installments(spark, folder)):
        assert abs(df.agg(F.sum("share")).first()[0] - 1.0) < 1e-9


def test_cohort_offset_zero_is_the_whole_cohort(spark, folder):
    rows = J.customer_cohort_retention(spark, folder).where("month_offset = 0").collect()
    assert rows and all(r.persons == r.cohort_size for r in rows)


def test_report_totals_equal_fact_rows(spark, folder):
    t = WH.published_tables(spark, folder)
    assert J.payments_by_quarter_type(spark, folder).agg(F.sum("payments")).first()[0] == t["fact_payment"].count()
    assert J.monthly_revenue_by_state(spark, folder).agg(F.sum("lines")).first()[0] == t["fact_order_item"].count()
    running = J.running_revenue_by_month(spark, folder).orderBy(F.col("year").desc(), F.col("month").desc()).first()
    assert running.cumulative == t["fact_order_item"].agg(F.sum("price_converted")).first()[0]


def test_base_month_ratio_is_one_up_to_line_rounding(spark, folder):
    base = J.monthly_price_index(spark, folder).orderBy(F.col("period").desc()).first().period
    row = J.real_vs_nominal_revenue(spark, folder).where(
        (F.col("year") == base.year) & (F.col("month") == base.month)
    ).first()
    if row is not None:
        assert abs(row.ratio - 1.0) < 1e-3


def test_as_of_rate_equals_the_rate_dimension(spark, folder):
    asof = J.order_rate_asof(spark, folder)
    fx = WH.published_tables(spark, folder, ("dim_fx_rate",))["dim_fx_rate"]
    mismatched = asof.join(fx, asof.purchase_date == fx.rate_date).where(asof.rate != fx.rate).count()
    assert asof.count() > 0 and mismatched == 0
