"""Declared schemas of the ten warehouse tables.

Builders produce *staged* tables with wide types (int, double), so that integrity audits see
out-of-range values instead of overflowing casts. ``conform`` then casts each column to its declared
type for publishing. The first column of every table is its surrogate primary key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Col:
    name: str
    type: str
    nullable: bool = False
    max_length: int | None = None  # characters, for text columns
    int_range: tuple[int, int] | None = None  # inclusive range that the storage type holds
    abs_below: float | None = None  # |value| must stay below this (decimal precision)


ID = 64
TINY = (0, 127)
SMALL = (-32768, 32767)
MONEY = 1e10

TABLES: dict[str, tuple[Col, ...]] = {
    "dim_customer": (
        Col("customer_sk", "int"),
        Col("customer_id", "string", max_length=ID),
        Col("zip", "string", max_length=10),
        Col("city", "string", max_length=100),
        Col("state", "string", max_length=2),
    ),
    "dim_product": (
        Col("product_sk", "int"),
        Col("product_id", "string", max_length=ID),
        Col("category", "string", True, max_length=100),
        Col("category_en", "string", True, max_length=100),
        Col("weight_g", "double", True),
        Col("length_cm", "double", True),
        Col("height_cm", "double", True),
        Col("width_cm", "double", True),
    ),
    "dim_location": (
        Col("geo_sk", "int"),
        Col("zip", "string", max_length=10),
        Col("latitude", "double"),
        Col("longitude", "double"),
        Col("city", "string", max_length=100),
        Col("state", "string", max_length=2),
    ),
    "dim_fx_rate": (
        Col("fx_sk", "int"),
        Col("rate_date", "date"),
        Col("rate", "decimal(10,6)", abs_below=1e4),
    ),
    "dim_date": (
        Col("time_sk", "int"),
        Col("cal_date", "date"),
        Col("day", "tinyint", int_range=TINY),
        Col("month", "tinyint", int_range=TINY),
        Col("month_name", "string", max_length=20),
        Col("quarter", "tinyint", int_range=TINY),
        Col("quarter_label", "string", max_length=10),
        Col("season", "string", max_length=20),
        Col("year", "smallint"),
    ),
    "dim_seller": (
        Col("seller_sk", "int"),
        Col("seller_id", "string", max_length=ID),
        Col("zip", "string", max_length=10),
        Col("city", "string", max_length=100),
        Col("state", "string", max_length=2),
    ),
    "dim_order_status": (
        Col("status_sk", "int"),
        Col("status", "string", max_length=30),
    ),
    "fact_order_item": (
        Col("order_item_sk", "bigint"),
        Col("order_id", "string", max_length=ID),
        Col("item_no", "tinyint", int_range=TINY),
        Col("customer_sk", "int"),
        Col("product_sk", "int"),
        Col("seller_sk", "int"),
        Col("time_sk", "int"),
        Col("geo_sk", "int"),
        Col("fx_sk", "int"),
        Col("status_sk", "int"),
        Col("price", "decimal(12,2)", abs_below=MONEY),
        Col("price_converted", "decimal(12,2)", abs_below=MONEY),
        Col("price_real", "decimal(12,2)", True, abs_below=MONEY),
        Col("freight", "decimal(12,2)", abs_below=MONEY),
        Col("delay_days", "smallint", True, int_range=SMALL),
        Col("is_late", "boolean"),
        Col("is_delivered", "boolean"),
    ),
    "fact_payment": (
        Col("payment_sk", "bigint"),
        Col("order_id", "string", max_length=ID),
        Col("customer_sk", "int"),
        Col("time_sk", "int"),
        Col("fx_sk", "int"),
        Col("payment_type", "string", max_length=30),
        Col("amount", "decimal(12,2)", abs_below=MONEY),
        Col("amount_converted", "decimal(12,2)", abs_below=MONEY),
        Col("installments", "tinyint", int_range=TINY),
    ),
    "fact_review": (
        Col("review_sk", "bigint"),
        Col("review_id", "string", max_length=ID),
        Col("order_id", "string", max_length=ID),
        Col("customer_sk", "int"),
        Col("time_sk", "int"),
        Col("score", "tinyint", int_range=TINY),
        Col("review_count", "tinyint", int_range=TINY),
        Col("response_hours", "decimal(8,2)", True, abs_below=1e6),
    ),
}

DIMENSIONS = (
    "dim_customer",
    "dim_product",
    "dim_location",
    "dim_fx_rate",
    "dim_date",
    "dim_seller",
    "dim_order_status",
)
FACTS = ("fact_order_item", "fact_payment", "fact_review")

# (fact table, column, dimension table); the dimension column is the dimension's surrogate key.
FOREIGN_KEYS: tuple[tuple[str, str, str], ...] = (
    ("fact_order_item", "customer_sk", "dim_customer"),
    ("fact_order_item", "product_sk", "dim_product"),
    ("fact_order_item", "seller_sk", "dim_seller"),
    ("fact_order_item", "time_sk", "dim_date"),
    ("fact_order_item", "geo_sk", "dim_location"),
    ("fact_order_item", "fx_sk", "dim_fx_rate"),
    ("fact_order_item", "status_sk", "dim_order_status"),
    ("fact_payment", "customer_sk", "dim_customer"),
    ("fact_payment", "time_sk", "dim_date"),
    ("fact_payment", "fx_sk", "dim_fx_rate"),
    ("fact_review", "customer_sk", "dim_customer"),
    ("fact_review", "time_sk", "dim_date"),
)


def primary_key(table: str) -> str:
    return TABLES[table][0].name


def ddl(table: str) -> str:
    """Spark DDL string of a table's declared schema."""
    return ", ".join(f"{c.name} {c.type}" for c in TABLES[table])


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns in declared order, cast to their declared types."""
    return df.select(*[F.col(c.name).cast(c.type).alias(c.name) for c in TABLES[table]])
