"""A delivery whose growing extracts are empty builds empty tables, and the audits still report."""

from starmart.operators import audits as A
from starmart.plans import facts as FF
from starmart.plans.schema import DIMENSIONS, FACTS
from starmart.plans.warehouse import build_fact
from starmart.sources import Extracts
from tests.helpers import mini_extracts, write_extracts


def test_empty_growing_extracts(spark):
    tables = mini_extracts()
    for name in ("order_headers", "order_items", "payments", "reviews", "customers", "geolocation", "products", "sellers"):
        tables[name] = []
    x = Extracts(spark, write_extracts(spark, tables))
    dims = FF.build_dimensions(x)
    built = dict(dims.as_dict())
    for name in FACTS:
        built[name] = build_fact(name, x, dims)
    counts = {n: built[n].count() for n in (*DIMENSIONS, *FACTS)}
    assert counts["dim_fx_rate"] == 774 and counts["dim_date"] == 0
    assert all(counts[n] == 0 for n in counts if n != "dim_fx_rate")
    pk = A.audit_primary_key({n: built[n] for n in (*DIMENSIONS, *FACTS)}).collect()
    assert len(pk) == 10 and all(r.null_keys == r.duplicate_keys == r.out_of_range == 0 for r in pk)
    assert FF.lookup_rejects(x, dims).count() == 0
