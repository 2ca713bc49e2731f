"""What changed between two versions of the warehouse: rows added, removed and changed, per table and column.

Surrogate keys may differ between versions. Dimension rows match if all their other values do; facts match by their
natural keys, and a dimension key in a fact stands for the row that it names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.plans.schema import DIMENSIONS, FACTS, FOREIGN_KEYS, TABLES, primary_key
from starmart.plans.warehouse import run_parallel
from starmart.session import written

FACT_KEYS = {
    "fact_order_item": ("order_id", "item_no"),
    "fact_payment": ("order_id", "customer_sk", "payment_type", "amount", "installments"),
    "fact_review": ("review_id",),
}
_NEW = 1 << 40  # added to the keys of rows that only the new version has


def _values(name: str) -> list[str]:
    return [c.name for c in TABLES[name][1:]]


def _dimension(name: str, old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of both versions, with one common key ``named`` for those that are equal."""
    key, equal = primary_key(name), Window.partitionBy(*_values(name))
    both = old.withColumn("in_new", F.lit(False)).unionByName(new.withColumn("in_new", F.lit(True)))
    named = F.min(F.col(key) + F.when(F.col("in_new"), _NEW).otherwise(0)).over(equal)
    return both.select("*", named.alias("named"), (F.min("in_new").over(equal) != F.max("in_new").over(equal)).alias("in_both"))


def _dimension_changes(name: str, rows: DataFrame) -> DataFrame:
    row = F.struct(primary_key(name), *_values(name))
    return rows.where(~F.col("in_both")).select(
        F.when(F.col("in_new"), "added").otherwise("removed").alias("change"),
        F.array().cast("array<string>").alias("columns"),
        F.when(~F.col("in_new"), row).alias("old"),
        F.when(F.col("in_new"), row).alias("new"),
    )


def _renamed(name: str, rows: DataFrame) -> DataFrame:
    """Keys of a dimension that are not the common key of their row; written, so that few are joined as few."""
    key = primary_key(name)
    return written(rows.where(F.col("named") != F.col(key)).select(key, "in_new", "named"), f"renamed-{name}")


def _fact_changes(name: str, old: DataFrame, new: DataFrame, renamed: dict[str, DataFrame]) -> DataFrame:
    keys = FACT_KEYS[name]
    named = {column: dimension for fact, column, dimension in FOREIGN_KEYS if fact == name}

    def side(rows: DataFrame, label: str, is_new: bool) -> DataFrame:
        rows = rows.withColumn(label, F.struct(*rows.columns))
        for column, dimension in named.items():
            of_side = renamed[dimension].where(F.col("in_new") == is_new)
            rows = rows.join(of_side.select(F.col(primary_key(dimension)).alias(column), F.col("named").alias(f"_{column}")), column, "left")
            rows = rows.withColumn(column, F.coalesce(f"_{column}", column)).drop(f"_{column}")
        return rows.select(*keys, label, F.struct(*(c for c in named if c not in keys)).alias(f"{label}_named"))

    def differ(column: str) -> Column:
        of = "_named" if column in named else ""
        return ~F.col(f"old{of}.{column}").eqNullSafe(F.col(f"new{of}.{column}"))

    pairs = side(old, "old", False).join(side(new, "new", True), list(keys), "full_outer")
    differs = [F.when(differ(c), c) for c in _values(name) if c not in keys]
    matched = F.col("old").isNotNull() & F.col("new").isNotNull()
    columns = F.when(matched, F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size("columns") > 0, "changed")
    return pairs.withColumn("columns", columns).select(change.alias("change"), "columns", "old", "new").where(F.col("change").isNotNull())


def compare_versions(old: dict[str, DataFrame], new: dict[str, DataFrame], folder: str) -> DataFrame:
    """Count the differences between two versions of the ten tables: ``table_name, change, column_name, rows``.

    ``change`` is added, removed or, for facts, changed. ``column_name`` is ``*`` for whole rows; changed rows are
    also counted for each column that differs. Zero counts are included. The rows themselves are written to
    ``folder/<table>`` with their old and new values, which must not exist yet.
    """
    spark = next(iter(new.values())).sparkSession
    dimensions = run_parallel({n: (lambda n=n: written(_dimension(n, old[n], new[n]), f"compared-{n}")) for n in DIMENSIONS})
    renamed = run_parallel({n: (lambda n=n: _renamed(n, dimensions[n])) for n in DIMENSIONS})

    def count(name: str) -> list[tuple[str, str, str, int]]:
        changes = _fact_changes(name, old[name], new[name], renamed) if name in FACTS else _dimension_changes(name, dimensions[name])
        changes.write.parquet(f"{folder}/{name}")
        told = spark.read.schema(changes.schema).parquet(f"{folder}/{name}")
        each = told.select("change", F.explode(F.concat(F.array(F.lit("*")), "columns")).alias("column"))
        found = {(r[0], r[1]): r[2] for r in each.groupBy("change", "column").count().collect()}
        kinds = [("added", "*"), ("removed", "*")]
        if name in FACTS:
            kinds += [("changed", c) for c in ("*", *_values(name)) if c not in FACT_KEYS[name]]
        return [(name, *kind, found.get(kind, 0)) for kind in kinds]

    counts = run_parallel({n: (lambda n=n: count(n)) for n in (*DIMENSIONS, *FACTS)})
    return spark.createDataFrame([row for rows in counts.values() for row in rows], "table_name string, change string, column_name string, rows bigint")
