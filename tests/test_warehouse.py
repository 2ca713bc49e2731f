import os
import tempfile

import pytest

from starmart.plans import jobs as J
from starmart.plans import warehouse as WH
from starmart.plans.schema import DIMENSIONS, FACTS, TABLES
from tests.helpers import mini_extracts, write_extracts


def _snapshot(wh):
    return {n: sorted(tuple(r) for r in wh.table(n).collect()) for n in (*DIMENSIONS, *FACTS)}


def test_refresh_publishes_ten_declared_tables_and_keeps_audits(spark):
    root = write_extracts(spark, mini_extracts())
    target = tempfile.mkdtemp(prefix="starmart-wh-")
    report = {r.table_name: r.rows for r in WH.refresh(spark, root, target, run_id="r1").collect()}
    assert set(report) == set(DIMENSIONS) | set(FACTS)
    wh = WH.Warehouse(spark, target)
    for name in report:
        t = wh.table(name)
        assert t.count() == report[name]
        assert [f.dataType.simpleString() for f in t.schema.fields] == [c.type for c in TABLES[name]]
    assert WH.audit_results(spark, target, "r1", "audit_primary_key").count() == 10


def test_restart_after_partial_staging_publishes_the_same_tables(spark):
    root = write_extracts(spark, mini_extracts())
    clean = tempfile.mkdtemp(prefix="starmart-wh-")
    WH.refresh(spark, root, clean, run_id="one")
    resumed = tempfile.mkdtemp(prefix="starmart-wh-")
    wh = WH.Warehouse(spark, resumed)
    # A stopped run: only two dimensions were staged and nothing was published.
    x = WH.Extracts(spark, root)
    for name in ("dim_customer", "dim_date"):
        wh.stage("two", name, lambda name=name: WH.DIMENSION_BUILDERS[name](x, WH.D.FX_WINDOW))
    assert wh.current() == {}
    WH.refresh(spark, root, resumed, run_id="two")
    assert _snapshot(wh) == _snapshot(WH.Warehouse(spark, clean))


def test_a_second_refresh_publishes_a_new_version_without_touching_the_first(spark):
    root = write_extracts(spark, mini_extracts())
    target = tempfile.mkdtemp(prefix="starmart-wh-")
    WH.refresh(spark, root, target, run_id="a", audit=False)
    wh = WH.Warehouse(spark, target)
    first_path = wh.current()["fact_order_item"][0]
    before = _snapshot(wh)
    WH.refresh(spark, root, target, run_id="b", audit=False)
    assert wh.current()["fact_order_item"][0] != first_path
    assert sorted(tuple(r) for r in wh.read(first_path).collect()) == before["fact_order_item"]
    assert _snapshot(wh) == before


def test_published_tables_are_queryable_by_name(spark):
    root = write_extracts(spark, mini_extracts())
    target = tempfile.mkdtemp(prefix="starmart-wh-")
    WH.refresh(spark, root, target, run_id="v", audit=False)
    names = WH.Warehouse(spark, target).register_views()
    assert set(DIMENSIONS) | set(FACTS) <= set(names)
    row = spark.sql(
        "SELECT d.year, sum(f.price) AS revenue FROM fact_order_item f JOIN dim_date d USING (time_sk) GROUP BY d.year"
    ).first()
    assert (row.year, str(row.revenue)) == (2017, "100.00")


def test_a_refresh_with_a_value_out_of_range_publishes_nothing(spark):
    target = tempfile.mkdtemp(prefix="starmart-wh-")
    good = mini_extracts()
    WH.refresh(spark, write_extracts(spark, good), target, run_id="good", audit=False)
    wh = WH.Warehouse(spark, target)
    before = wh.current()
    bad = {**good, "payments": [("o1", 1, "credit_card", 200, 110.0)]}
    with pytest.raises(Exception, match="CAST_OVERFLOW"):
        WH.refresh(spark, write_extracts(spark, bad), target, run_id="bad", audit=False)
    assert WH.Warehouse(spark, target).current() == before


def test_reports_and_audits_after_a_refresh_see_the_new_rows(spark):
    first, later = mini_extracts(), mini_extracts()
    later["payments"] = [*first["payments"], ("o1", 2, "voucher", 1, 5.0)]
    root = write_extracts(spark, first)
    assert J.payments_by_quarter_type(spark, root).count() == 1
    os.replace(f"{write_extracts(spark, later)}/payments.parquet", f"{root}/payments.parquet")
    J.warehouse_refresh(spark, root)
    assert J.payments_by_quarter_type(spark, root).count() == 2
    assert WH.staged_tables(spark, root, names=["fact_payment"])["fact_payment"].count() == 2


def test_reports_publish_what_they_read_without_staged_copies(spark):
    root = write_extracts(spark, mini_extracts())
    assert J.real_vs_nominal_revenue(spark, root).count() == 1
    kinds = {entry[0] for entry in WH.session_warehouse(spark, root)[0].log()}
    assert kinds == {"published"}
