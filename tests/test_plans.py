"""Plan shape of the table builders: no Python in the plans, no global sort or single-partition
operator over line-grain rows, and filters and column selection reaching the Parquet scans."""

import contextlib
import io
import os

from pyspark.sql import functions as F

from starmart.plans import facts as FF
from starmart.plans.customers import delivered_hours_by_state
from starmart.sources import Extracts

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_line_grain_pipeline_has_no_python_and_no_single_partition(spark, data_dir):
    x = Extracts(spark, os.path.join(data_dir, "sf0.001"))
    dims = FF.build_dimensions(x)
    orders = x.table("order_headers", positioned=False)
    pre_key = FF.order_item_measures(FF.first_order_item_candidates(FF.order_item_candidates(x.order_items, orders, dims)))
    plan = _plan(pre_key)
    assert not any(node in plan for node in PYTHON_NODES)
    # Single-partition exchanges may only carry bounded tables (bucket counts, the status vocabulary,
    # date bounds, calendar spines), never rows that grow with the data.
    grown = ("order_id", "item_no", "product_id", "seller_id", "customer_id", "ord#")
    sections = plan.split("\n\n")
    for sec in sections:
        if "Arguments: SinglePartition" in sec:
            inputs = [line for line in sec.splitlines() if line.startswith("Input")][0]
            assert not any(g in inputs for g in grown), sec
    assert "WindowGroupLimit" in plan


def test_scans_read_only_needed_columns_and_push_filters(spark, data_dir):
    x = Extracts(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(delivered_hours_by_state(x.table("order_headers", positioned=False), x.customers))
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,delivered)" in plan
    scan = [line for line in plan.splitlines() if line.strip().startswith("ReadSchema") and "order_status" in line][0]
    assert "order_approved_at" not in scan and "order_delivered_carrier_date" not in scan


def test_builders_stay_in_the_jvm(spark, data_dir):
    x = Extracts(spark, os.path.join(data_dir, "sf0.001"))
    dims = FF.build_dimensions(x)
    orders = x.table("order_headers", positioned=False)
    for df in (
        *dims.as_dict().values(),
        dims.price_index,
        FF.fact_order_item(x.order_items, orders, dims),
        FF.fact_payment(x.payments, orders, dims),
        FF.fact_review(x.reviews, orders, dims),
        FF.lookup_rejects(x, dims).where(F.col("row_index") >= 0),
    ):
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES)
