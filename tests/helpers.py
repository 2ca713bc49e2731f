"""Small extract folders written by tests."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

from starmart.sources.schemas import EXTRACT_SCHEMAS


_ARROW_TYPES = {
    "string": "string",
    "int": "int32",
    "double": "float64",
    "date": "date32",
    "timestamp_ntz": "timestamp[us]",
}


def write_extracts(spark: SparkSession, tables: dict[str, list[tuple]], base: str | None = None) -> str:
    """Write each table as one Parquet file (rows in the given order) into a fresh folder."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    root = tempfile.mkdtemp(prefix="starmart-extracts-", dir=base)
    for name, rows in tables.items():
        schema = EXTRACT_SCHEMAS[name]
        fields = [pa.field(f.name, pa.type_for_alias(_ARROW_TYPES[f.dataType.simpleString()])) for f in schema.fields]
        cols = list(zip(*rows)) if rows else [[] for _ in fields]
        arrays = [pa.array(list(c), type=f.type) for c, f in zip(cols, fields)]
        pq.write_table(pa.Table.from_arrays(arrays, schema=pa.schema(fields)), os.path.join(root, f"{name}.parquet"))
    return root


def ts(*parts) -> "dt.datetime":
    import datetime as dt

    return dt.datetime(*parts)


def rate_body(quotes: dict[str, float]) -> str:
    """A feed response body in the landed JSON shape (made-up quote numbers)."""
    import json

    rates = [{"no": f"{i:03d}/A/X", "effectiveDate": d, "mid": m} for i, (d, m) in enumerate(sorted(quotes.items()))]
    return json.dumps({"table": "A", "currency": "real", "code": "BRL", "rates": rates})


def mini_extracts() -> dict[str, list[tuple]]:
    """A tiny consistent delivery: one order of one customer with one line, payment and review."""
    import datetime as dt

    return {
        "order_headers": [
            ("o1", "c1", "delivered", ts(2017, 1, 5, 10), ts(2017, 1, 5, 12), ts(2017, 1, 6), ts(2017, 1, 9, 18), ts(2017, 1, 10)),
        ],
        "order_items": [("o1", 1, "p1", "s1", ts(2017, 1, 8), 100.0, 10.0)],
        "payments": [("o1", 1, "credit_card", 1, 110.0)],
        "reviews": [("r1", "o1", 5, None, None, ts(2017, 1, 12), ts(2017, 1, 13, 6))],
        "customers": [("c1", "u1", "01037", "sao paulo", "SP")],
        "geolocation": [("01037", -23.5, -46.6, "sao paulo", "SP")],
        "products": [("p1", "cat_a", 10.0, 100.0, 2.0, 500.0, 20.0, 10.0, 15.0)],
        "sellers": [("s1", "01037", "sao paulo", "SP")],
        "category_names": [("cat_a", "cat_a_en")],
        "inflation": [("12/2016", 0.5), ("01/2017", 1.0)],
        "rate_payloads": [
            (dt.date(2016, 9, 4), dt.date(2017, 9, 4), ts(2019, 1, 7, 8), 200,
             rate_body({"2017-01-02": 1.2, "2017-01-05": 1.25, "2017-02-01": 1.3})),
        ],
    }
