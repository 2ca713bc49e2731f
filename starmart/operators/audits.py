"""Integrity audits of warehouse tables.

Parquet tables enforce neither primary keys nor ``NOT NULL`` nor text lengths, so each declared rule is
checked by a job that returns one row per rule with its violation count (zero rows are kept, so a
clean table reports explicit zeros). Each table is scanned once per audit: all of a table's checks are
one ``agg`` of ``count_if`` expressions, unpivoted afterwards.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans.schema import FOREIGN_KEYS, TABLES, Col


def _unpivot_counts(df: DataFrame, names: list[str], id_cols: dict[str, str], label: str, value: str) -> DataFrame:
    """One row per aggregate column of a one-row frame."""
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias(label), F.col(n).cast("bigint").alias(value)) for n in names])
        ).alias("_s")
    ).select("_s.*")
    return stacked.select(*[F.lit(v).alias(k) for k, v in id_cols.items()], label, value)


def _union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def audit_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Nulls in every required column: ``table_name, column_name, violations``."""
    out = []
    for name, df in tables.items():
        cols = [c.name for c in TABLES[name] if not c.nullable]
        agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        out.append(
            _unpivot_counts(agg, cols, {"table_name": name}, "column_name", "violations").select(
                "table_name", "column_name", "violations"
            )
        )
    return _union_all(out)


def _domain_rules(col: Col) -> list[tuple[str, object]]:
    c = F.col(col.name)
    rules = []
    if col.max_length is not None:
        rules.append(("length", F.length(c) > col.max_length))
    if col.int_range is not None:
        lo, hi = col.int_range
        rules.append(("range", (c < lo) | (c > hi)))
    if col.abs_below is not None:
        rules.append(("range", F.abs(c.cast("double")) >= F.lit(col.abs_below)))
    return rules


def audit_domain(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Values that break declared text lengths, integer ranges or decimal precision.

    Run on staged tables, before narrowing casts, so an out-of-range value is counted rather than
    wrapped or rejected. ``table_name, column_name, rule, violations``; nulls never violate.
    """
    out = []
    for name, df in tables.items():
        checks = [(col.name, rule, cond) for col in TABLES[name] for rule, cond in _domain_rules(col)]
        if not checks:
            continue
        aliases = [f"{c}__{r}" for c, r, _ in checks]
        agg = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(a) for a, (_, _, cond) in zip(aliases, checks)])
        stacked = _unpivot_counts(agg, aliases, {"table_name": name}, "_check", "violations")
        out.append(
            stacked.select(
                "table_name",
                F.split_part(F.col("_check"), F.lit("__"), F.lit(1)).alias("column_name"),
                F.split_part(F.col("_check"), F.lit("__"), F.lit(2)).alias("rule"),
                "violations",
            )
        )
    return _union_all(out)


def audit_primary_key(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Surrogate key checks: nulls, values held by several rows, and values outside 1..row count.

    Keys are first counted per value (an aggregate that combines map-side); the row total enters as a
    scalar subquery.
    """
    out = []
    for name, df in tables.items():
        key = TABLES[name][0].name
        total = df.select(F.count(F.lit(1))).scalar()
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        k = F.col(key)
        out.append(
            per_key.agg(
                F.coalesce(F.sum(F.when(k.isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
                F.count_if(k.isNotNull() & (F.col("_n") > 1)).cast("bigint").alias("duplicate_keys"),
                F.coalesce(F.sum(F.when((k < 1) | (k > total), F.col("_n"))), F.lit(0)).cast("bigint").alias("out_of_range"),
            ).select(
                F.lit(name).alias("table_name"),
                F.lit(key).alias("key_column"),
                "null_keys",
                "duplicate_keys",
                "out_of_range",
            )
        )
    return _union_all(out)


def audit_foreign_keys(tables: Mapping[str, DataFrame], references=FOREIGN_KEYS) -> DataFrame:
    """Fact rows whose non-null dimension key matches no dimension row, for every declared reference."""
    out = []
    for fact, column, dim in references:
        dim_key = TABLES[dim][0].name
        keys = tables[dim].select(F.col(dim_key).alias(column)).distinct()
        orphans = (
            tables[fact]
            .select(column)
            .where(F.col(column).isNotNull())
            .join(keys, column, "left_anti")
            .agg(F.count(F.lit(1)).alias("orphans"))
        )
        out.append(
            orphans.select(
                F.lit(fact).alias("fact_table"),
                F.lit(column).alias("column_name"),
                F.lit(dim).alias("dim_table"),
                F.col("orphans").cast("bigint"),
            )
        )
    return _union_all(out)


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Declared type, row count and non-null count of every column, in one scan per table."""
    out = []
    for name, df in tables.items():
        spec = TABLES[name]
        agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c.name)).alias(c.name) for c in spec])
        meta = F.array(
            *[
                F.struct(
                    F.lit(c.name).alias("column_name"),
                    F.lit(i + 1).alias("ordinal"),
                    F.lit(c.type).alias("data_type"),
                    F.col(c.name).cast("bigint").alias("non_null"),
                )
                for i, c in enumerate(spec)
            ]
        )
        out.append(
            agg.select(F.col("_rows").cast("bigint").alias("rows"), F.explode(meta).alias("_m")).select(
                F.lit(name).alias("table_name"),
                "_m.column_name",
                F.col("_m.ordinal").cast("int").alias("ordinal"),
                "_m.data_type",
                "rows",
                "_m.non_null",
            )
        )
    return _union_all(out)
