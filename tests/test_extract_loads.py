"""After every order extract, the warehouse equals one built anew from the order states of that day."""

import os
import tempfile

import duckdb
import pytest

from starmart.plans import warehouse as WH
from starmart.plans.extract_loads import ExtractWarehouse
from starmart.plans.schema import DIMENSIONS, FACTS, FOREIGN_KEYS, primary_key
from starmart.sources.extracts import EXTRACT_TABLES, Extracts

COLUMNS = """order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
order_delivered_customer_date, order_estimated_delivery_date"""


def contents(tables):
    """All rows without surrogate keys; a fact's dimension keys are replaced by the rows they name."""
    found = {}
    for name in DIMENSIONS:
        found[name] = sorted(map(str, (tuple(r)[1:] for r in tables[name].collect())))
    for name in FACTS:
        rows = tables[name].drop(primary_key(name))
        for _, key, dim in [f for f in FOREIGN_KEYS if f[0] == name]:
            named = tables[dim]
            rows = rows.join(named.select(key, *(named[c].alias(f"{key}_{c}") for c in named.columns[1:])), key).drop(key)
        found[name] = sorted(str(tuple(r)) for r in rows.select(*sorted(rows.columns)).collect())
        assert len(found[name]) == tables[name].count() == tables[name].select(primary_key(name)).distinct().count()
    return found


@pytest.fixture(scope="module")
def loaded(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    x, wh = Extracts(spark, folder), ExtractWarehouse(spark, tempfile.mkdtemp(prefix="starmart-extracts-"))
    wh.first_load(x, x.table("order_headers", positioned=False).where("order_purchase_timestamp < timestamp_ntz'2018-07-01'"))
    extracts = x.table("order_extracts", positioned=False)
    wh.apply_extracts(x, extracts, stop_after=3)  # a planned stop
    wh.apply_extracts(x, extracts.unionByName(extracts).repartition(3))  # goes on, with every row twice and in another order
    return folder, x, wh


@pytest.mark.parametrize("number", [2, 7])
def test_tables_equal_a_full_refresh(spark, loaded, number):
    folder, _, wh = loaded
    version = wh.versions()[number]
    states = tempfile.mkdtemp(prefix="starmart-states-")
    for name in EXTRACT_TABLES[1:]:
        os.symlink(f"{folder}/{name}.parquet", f"{states}/{name}.parquet")
    duckdb.sql(f"""
        COPY (SELECT {COLUMNS} FROM (
            SELECT DATE '0001-01-01' AS extract_date, * FROM '{folder}/order_headers.parquet' WHERE order_purchase_timestamp < '2018-07-01'
            UNION ALL BY NAME SELECT DISTINCT * FROM '{folder}/order_extracts.parquet' WHERE extract_date <= '{version.extract_date}')
          QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extract_date DESC) = 1)
        TO '{states}/order_headers.parquet'""")
    target = tempfile.mkdtemp(prefix="starmart-anew-")
    WH.refresh(spark, states, target, audit=False)
    anew = WH.Warehouse(spark, target)
    expected = contents({n: anew.table(n) for n in (*DIMENSIONS, *FACTS)})
    for name, rows in contents(wh.tables(version)).items():
        assert rows == expected[name], name


def test_report_tells_the_tables_after_each_extract(loaded):
    _, _, wh = loaded
    report = {r.extract_date: r for r in wh.extract_report().collect()}
    assert len(report) == 7
    for version in (wh.versions()[1], wh.versions()[-1]):
        tables, row = wh.tables(version), report[version.extract_date]
        lines, revenue, late = tables["fact_order_item"].selectExpr("count(*)", "sum(price)", "count_if(is_late)").first()
        assert (row.lines, row.revenue, row.late_lines, row.reviews) == (lines, revenue, late, tables["fact_review"].count())
        assert row.orders_changed == version.orders_changed > 0


def test_an_applied_extract_changes_nothing_again(loaded):
    _, x, wh = loaded
    before = wh.versions()
    wh.first_load(x, x.table("order_headers", positioned=False))
    wh.apply_extracts(x, x.table("order_extracts", positioned=False))
    assert wh.versions() == before
    # Months that no changed order touches keep their folders.
    first, second = before[0].parts["fact_order_item"], before[1].parts["fact_order_item"]
    assert set(first) & set(second)


def test_a_load_writes_only_what_its_orders_touch(spark, loaded):
    _, _, wh = loaded
    first, second = wh.versions()[:2]
    load = second.loads()[-1]
    assert sum(p.rows for p in second.parts["order_states"] if p.load == load) == second.orders_changed
    assert [p[:4] for p in second.parts["fact_payment"] if p.load != load] == [p[:4] for p in first.parts["fact_payment"]]


def test_growing_tables_are_joined_without_sending_them_to_all_executors(spark):
    from starmart.plans.extract_loads import _of

    ids = spark.range(3).selectExpr("cast(id AS string) AS order_id")
    plan = _of(ids, ids, "order_id")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
