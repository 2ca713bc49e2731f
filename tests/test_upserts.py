from starmart.plans import dimensions as D
from starmart.plans.schema import conform
from starmart.plans.upserts import CUSTOMER_COLUMNS, customer_records, merge_into
from starmart.sources import Extracts
from tests.helpers import mini_extracts, write_extracts


def test_merge_keeps_keys_appends_new_records_and_is_idempotent(spark, tmp_path):
    old = [("c1", "u1", "01037", "x", "SP"), ("c2", "u2", None, "y", "RJ")]
    new = [("c3", "u3", "02000", "z", "MG"), ("c2", "u2", None, "y", "RJ"), ("c1", "u1", "01037", "w", "SP"), ("c3", "u3", "02000", "z", "MG")]
    path = str(tmp_path / "dim_customer")
    conform(D.dim_customer(Extracts(spark, write_extracts(spark, {**mini_extracts(), "customers": old})).customers), "dim_customer").write.parquet(path)
    incoming = customer_records(Extracts(spark, write_extracts(spark, {**mini_extracts(), "customers": old + new})).customers)
    assert merge_into(path, incoming, "customer_sk", CUSTOMER_COLUMNS) == 2
    got = sorted((r.customer_sk, r.customer_id, r.city) for r in spark.read.parquet(path).collect())
    assert got == [(1, "c1", "x"), (2, "c2", "y"), (3, "c3", "z"), (4, "c1", "w")]
    assert merge_into(path, incoming, "customer_sk", CUSTOMER_COLUMNS) == 0
    assert spark.read.parquet(path).count() == 4
