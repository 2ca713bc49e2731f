from pyspark.sql import functions as F

from starmart.operators import audits as A
from starmart.plans import facts as FF
from starmart.plans.schema import DIMENSIONS, FACTS
from starmart.plans.warehouse import build_fact
from starmart.sources import Extracts
from tests.helpers import mini_extracts, write_extracts


def _staged(spark, **changes):
    tables = mini_extracts()
    tables.update(changes)
    x = Extracts(spark, write_extracts(spark, tables))
    dims = FF.build_dimensions(x)
    out = dict(dims.as_dict())
    for name in FACTS:
        out[name] = build_fact(name, x, dims)
    return {n: out[n] for n in (*DIMENSIONS, *FACTS)}


def _violations(df, *keys):
    return {tuple(r[k] for k in keys): r[df.columns[-1]] for r in df.collect()}


def test_clean_tables_report_explicit_zeros(spark):
    t = _staged(spark)
    assert set(_violations(A.audit_not_null(t), "table_name", "column_name").values()) == {0}
    assert set(_violations(A.audit_domain(t), "table_name", "column_name", "rule").values()) == {0}
    pk = A.audit_primary_key(t).collect()
    assert len(pk) == 10 and all(r.null_keys == r.duplicate_keys == r.out_of_range == 0 for r in pk)
    fk = A.audit_foreign_keys(t).collect()
    assert len(fk) == 12 and all(r.orphans == 0 for r in fk)


def test_planted_violations_are_counted_once_each(spark):
    customers = [("c1", "u1", "01037", "sao paulo", "SP"), ("c2", "u2", "01038", None, "SPX")]
    pays = [("o1", 1, "credit_card", 200, 110.0)]
    t = _staged(spark, customers=customers, payments=pays)
    t["dim_seller"] = t["dim_seller"].unionByName(t["dim_seller"])
    t["fact_review"] = t["fact_review"].unionByName(t["fact_review"].withColumn("customer_sk", F.lit(999)).withColumn("review_sk", F.lit(2).cast("long")))

    nn = _violations(A.audit_not_null(t), "table_name", "column_name")
    assert nn[("dim_customer", "city")] == 1 and sum(nn.values()) == 1
    dom = _violations(A.audit_domain(t), "table_name", "column_name", "rule")
    assert dom[("dim_customer", "state", "length")] == 1
    assert dom[("fact_payment", "installments", "range")] == 1
    assert sum(dom.values()) == 2
    pk = {r.table_name: (r.null_keys, r.duplicate_keys, r.out_of_range) for r in A.audit_primary_key(t).collect()}
    assert pk["dim_seller"] == (0, 1, 0) and pk["fact_review"] == (0, 0, 0)
    fk = {(r.fact_table, r.column_name): r.orphans for r in A.audit_foreign_keys(t).collect()}
    assert fk[("fact_review", "customer_sk")] == 1 and sum(fk.values()) == 1


def test_profile_counts_rows_and_non_nulls(spark):
    t = _staged(spark, products=[("p1", None, None, None, None, 1.0, 1.0, 1.0, 1.0)])
    prof = {(r.table_name, r.column_name): (r.ordinal, r.data_type, r.rows, r.non_null) for r in A.table_profile(t).collect()}
    assert prof[("dim_product", "category")] == (3, "string", 1, 0)
    assert prof[("fact_order_item", "price")] == (11, "decimal(12,2)", 1, 1)
